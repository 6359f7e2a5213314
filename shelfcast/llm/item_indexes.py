"""Indexes that find candidate item matches in a chunk of texts, with no false negatives.

A chunk is represented by the term IDs of all its words and the word count of each text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

from shelfcast.llm.words import ODD_MULTIPLIER, offsets, places

_HITS_AT_ONCE = 1 << 18
_POSITION = 0xFFFFFFFF
_ROUNDING = 1e-6


class RareWordIndex:
    """Finds every text window that contains a minimum fraction of an item's term weight.

    An item's lowest-weight terms, up to half of the threshold, are assumed to always match. These
    are the most frequent terms, so few words of a text need to be looked up.

    Args:
        weights: Term weights for each item, summing to 1.
        window_sizes: Window length for each item.
        threshold: The minimum weight that a window must contain.
        size: The number of terms in the vocabulary.
    """

    def __init__(
        self,
        weights: Sequence[Mapping[int, float]],
        window_sizes: Sequence[int],
        threshold: float,
        size: int,
    ) -> None:
        self.widths = np.array(window_sizes)
        self.needed = np.full(len(weights), threshold - _ROUNDING)
        entries = []
        for item_id, term_weights in enumerate(weights):
            assumed_weight = 0.0
            for term in sorted(term_weights, key=term_weights.get):
                if assumed_weight + term_weights[term] < threshold / 2:
                    assumed_weight += term_weights[term]
                else:
                    entries.append((item_id, term, term_weights[term]))
            self.needed[item_id] -= assumed_weight
        self.items, self.terms, self.weights = map(np.array, zip(*entries))
        self.listed = np.bincount(self.terms, minlength=size) > 0

    def find(self, terms: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield (text, item, first word, last word) spans. Every matching window overlaps one."""
        text_offsets = offsets(lengths)
        for keys, weights in self._hits(terms):
            item_ids = keys >> 32
            prefix_sums = np.append(0, np.cumsum(weights))
            window_weights = (
                prefix_sums[np.searchsorted(keys, keys + self.widths[item_ids])]
                - prefix_sums[:-1]
            )
            keys = keys[window_weights >= self.needed[item_ids]]
            item_ids, positions = keys >> 32, keys & _POSITION
            text_ids = np.searchsorted(text_offsets, positions, "right") - 1
            has_gap = np.diff(keys, prepend=0) > self.widths[item_ids]
            span_starts = np.flatnonzero(has_gap | (np.diff(text_ids, prepend=-1) != 0))
            word_indices = positions - text_offsets[text_ids]
            yield from zip(
                text_ids[span_starts].tolist(),
                item_ids[span_starts].tolist(),
                word_indices[span_starts].tolist(),
                np.maximum.reduceat(word_indices, span_starts).tolist(),
            )

    def _hits(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted, packed (item, position) keys and their weights for each batch of items."""
        hit_positions = np.flatnonzero(self.listed[terms])
        postings = np.sort(terms[hit_positions] << 32 | hit_positions) & _POSITION
        term_counts = np.bincount(terms[hit_positions], minlength=len(self.listed))
        starts = offsets(term_counts)[self.terms]
        hit_counts = term_counts[self.terms]
        batch_ids = (offsets(np.bincount(self.items, hit_counts)) // _HITS_AT_ONCE)[
            self.items
        ]
        for entries in np.split(
            np.arange(len(hit_counts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            entry_ids = np.repeat(entries, hit_counts[entries])
            keys = (
                self.items[entry_ids] << 32
                | postings[starts[entry_ids] + places(hit_counts[entries])]
            )
            order = np.argsort(keys)
            yield keys[order], self.weights[entry_ids[order]]


class QuoteIndex:
    """Finds every run of at least ``length`` consecutive words that a text shares with an item.

    Candidates are looked up by n-gram hash and then verified by exact comparison.
    """

    def __init__(self, terms: np.ndarray, lengths: np.ndarray, length: int) -> None:
        self.terms, self.length = terms, length
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.flatnonzero(places(lengths) + length <= lengths[self.owner])
        hashes = _ngram_hashes(terms, length)[starts]
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self.hashes = pd.Index(unique_hashes)
        self.bounds = np.append(0, np.cumsum(counts))
        self.starts = starts[np.argsort(hashes)]

    def find(self, terms: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield the text index, item index and word range of each quote."""
        hash_ids = self.hashes.get_indexer(_ngram_hashes(terms, self.length))
        hit_positions = np.flatnonzero(hash_ids >= 0)
        text_offsets = offsets(lengths)
        text_ids = np.searchsorted(text_offsets, hit_positions, "right") - 1
        for text_id in np.unique(text_ids).tolist():
            text_slice = slice(
                text_offsets[text_id], text_offsets[text_id] + lengths[text_id]
            )
            for quote in self._quotes(terms[text_slice], hash_ids[text_slice]):
                yield text_id, *quote

    def _quotes(self, terms: np.ndarray, hash_ids: np.ndarray) -> Iterator[tuple]:
        open_spans: dict[int, tuple[int, int]] = {}
        for start in np.flatnonzero(
            hash_ids[: max(0, len(terms) - self.length + 1)] >= 0
        ).tolist():
            end = start + self.length
            candidates = self.starts[
                self.bounds[hash_ids[start]] : self.bounds[hash_ids[start] + 1]
            ]
            ngrams = self.terms[candidates[:, None] + np.arange(self.length)]
            for item_id in set(
                self.owner[candidates[(ngrams == terms[start:end]).all(1)]].tolist()
            ):
                span_start, span_end = open_spans.get(item_id, (start, end))
                if span_end <= start:
                    yield item_id, span_start, span_end
                    span_start = start
                open_spans[item_id] = span_start, end
        for item_id, (span_start, span_end) in open_spans.items():
            yield item_id, span_start, span_end


def _ngram_hashes(terms: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` terms, in order of start position."""
    values = terms.astype(np.uint64)
    hashes = np.zeros(max(0, len(terms) - length + 1), np.uint64)
    for shift in range(length):
        hashes += values[shift : shift + len(hashes)]
        hashes *= ODD_MULTIPLIER
    return hashes

"""Detect copied or paraphrased benchmark items in documents.

Each document is split into overlapping passages, which are compared with the items by cosine
similarity in a latent semantic space. Candidate matches are verified using the word-level longest
common subsequence (LCS) and the presence of the item's answer.

Surrounding text can dilute the cosine similarity of a short item, so verification also runs on any
window, sized to the item, that contains enough of its rare words to pass. The result is equivalent
to checking every item against every window. In addition, a long contiguous quote counts as a leak
regardless of the fraction of the item it covers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import to_valid_utf8, unpack_rows
from shelfcast.llm.item_indexes import QuoteIndex, RareWordIndex
from shelfcast.llm.latent_space import (
    Vocabulary,
    fit_latent_space,
    to_padded_rows,
    sum_vectors,
)
from shelfcast.llm.runtime import annotate_texts
from shelfcast.llm.words import offsets, places
from shelfcast.operators.joins import union_batches
from shelfcast.sources.workspace import materialize

_SIMILARITY_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakSettings:
    """Search parameters and thresholds for leak detection.

    Attributes:
        passage_words: Passage length in words. Must be even; the stride is half this length.
        rank: Number of dimensions in the latent space.
        iterations: Number of power iterations in the randomised SVD. Each scans the corpus once.
        min_cosine: Cosine similarity at which a passage is verified regardless of word overlap.
        copy_share: Fraction of an item's words that must match in order for a leak without the
            answer.
        paraphrase_share: Fraction required when the item's answer appears nearby.
        rare_word_share: Fraction of an item's IDF weight required in both cases, so that stop
            words alone cannot trigger a match.
        min_item_words: Shorter items are scored as if they had this length, unless the document is
            equally short. This avoids false positives from a few words in a longer text.
        excerpt_words: Longer items are also checked in overlapping excerpts of this length, each
            scored independently, to detect partial quotes of a long reading passage.
        closing_words: Number of trailing words used as the answer when an item has none.
        block_bytes: Approximate amount of benchmark text per broadcast. Larger benchmarks are
            processed one block at a time.
        seed: Seed for the random projection.
        quote_words: Number of consecutive matching words that counts as a leak for any item length.
    """

    passage_words: int = 32
    rank: int = 128
    iterations: int = 1
    min_cosine: float = 0.55
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    rare_word_share: float = 0.45
    min_item_words: int = 8
    excerpt_words: int = 64
    closing_words: int = 3
    block_bytes: int = 1 << 20
    seed: int = 0
    quote_words: int = 16

    def __post_init__(self) -> None:
        if self.passage_words < 2 or self.passage_words % 2:
            raise ValueError("passage_words must be even and positive")
        if min(self.rank, self.iterations, self.excerpt_words, self.closing_words) < 1:
            raise ValueError(
                "rank, iterations, excerpt_words and closing_words must be at least 1"
            )
        if self.quote_words < 1:
            raise ValueError("quote_words must be at least 1")


class _Leak(NamedTuple):
    lcs_share: float
    answer_found: bool
    cosine: float
    item_id: Any


class _Item(NamedTuple):
    """A full benchmark item or an excerpt of a long item."""

    id: Any
    terms: list[int]
    answer: list[int]
    positions: dict[int, int]
    weights: dict[int, float]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Add a ``leaks`` array of matched items, best match first, and a ``contaminated`` flag.

    Each leak contains ``lcs_share``, ``answer_found``, ``cosine`` and ``item_id``. Long items
    report their best-matching excerpt. ``cosine`` is the similarity of the closest passage at the
    match and may be below ``min_cosine``. Matching ignores case, punctuation and whitespace. The
    texts are not shuffled if the benchmark fits in one block.

    Null and empty texts are never flagged, and long texts are searched in full. Items without words
    never match, duplicate items count once, and duplicate documents get the same result. An empty
    benchmark flags nothing, and empty input produces empty output. Existing columns with the same
    names as the output columns are overwritten.
    """
    answer = F.col(answer_col).cast("string") if answer_col else F.lit("")
    items = benchmark.select(
        item_id_col, to_valid_utf8(item_text_col), to_valid_utf8(answer)
    )
    items = items.toDF("id", "text", "answer").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat("text", "answer")) + 16)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / settings.block_bytes)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    first_block, *remaining_blocks = (
        items.filter(block_id == i) for i in range(num_blocks)
    )

    texts = docs.select(
        to_valid_utf8(text_col).alias("text"), F.struct("*").alias("row")
    )
    result = _with_leaks(texts, first_block, settings)
    if remaining_blocks:
        extra_leaks = _find_leaks_by_digest(
            texts.select("text"), remaining_blocks, settings
        )
        result = result.join(
            extra_leaks, F.sha2("text", 256) == F.col("digest"), "left"
        )
        result = result.withColumn(
            "leaks", F.concat("leaks", F.coalesce("further", F.array()))
        )
    return unpack_rows(
        result,
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array("leaks", asc=False).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    *,
    text_col: str = "text",
    **benchmark_columns: str,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated and return the rest unchanged."""
    rows = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text"))
    annotated = find_leaks(rows, benchmark, settings, **benchmark_columns)
    return annotated.filter(~F.col("contaminated")).select("document.*")


def _with_leaks(
    texts: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    detector = _LeakDetector(
        items.orderBy(items.columns).collect(), texts.select("text"), settings
    )
    detector_bc = texts.sparkSession.sparkContext.broadcast(detector)
    id_type = items.schema["id"].dataType.simpleString()
    leak_type = f"struct<lcs_share: double, answer_found: boolean, cosine: double, item_id: {id_type}>"
    return annotate_texts(
        texts,
        F.col("text"),
        lambda batch: zip(detector_bc.value.leaks(batch)),
        f"leaks array<{leak_type}>",
    )


def _find_leaks_by_digest(
    texts: DataFrame, blocks: Sequence[DataFrame], settings: LeakSettings
) -> DataFrame:
    """Process item blocks sequentially, materializing only the matches, keyed by text digest."""

    def search_block(items: DataFrame) -> DataFrame:
        matches = _with_leaks(texts, items, settings).filter(F.size("leaks") > 0)
        deduplicated = matches.groupBy(F.sha2("text", 256).alias("digest")).agg(
            F.max("leaks").alias("leaks")
        )
        return materialize(deduplicated, "block-leaks")

    merged_leaks = F.flatten(F.collect_list("leaks")).alias("further")
    return materialize(
        union_batches(map(search_block, blocks)).groupBy("digest").agg(merged_leaks),
        "leaks",
    )


def term_position_masks(terms: Sequence[int]) -> dict[int, int]:
    """Map each term to a bitmask of its positions in the sequence."""
    masks: dict[int, int] = {}
    for position, term in enumerate(terms):
        masks[term] = masks.get(term, 0) | 1 << position
    return masks


def lcs_length(
    position_masks: dict[int, int], length: int, other_terms: Iterable[int]
) -> int:
    """Compute the LCS length with a bit-parallel algorithm that packs a DP row into one integer."""
    full_mask = unmatched = (1 << length) - 1
    for term_mask in filter(None, map(position_masks.get, other_terms)):
        matches = unmatched & term_mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return length - unmatched.bit_count()


class _LeakDetector:
    """Detector for one block of items, using a latent space fitted to them and the full corpus."""

    def __init__(
        self, rows: Sequence[Any], corpus: DataFrame, settings: LeakSettings
    ) -> None:
        self.settings = settings
        self.items: list[list[_Item]] = []
        questions = [row.text for row in rows]
        answers = [row.answer for row in rows]
        self.vocabulary = Vocabulary(questions + answers)
        terms, lengths = self.vocabulary.encode(questions)
        if not len(terms):
            return

        queries, self.query_item = _split_into_passages(
            terms, lengths, settings.passage_words * 3 // 2
        )
        space = fit_latent_space(
            corpus,
            self.vocabulary,
            queries,
            passage_words=settings.passage_words,
            rank=settings.rank,
            iterations=settings.iterations,
            seed=settings.seed,
        )
        self.vectors = space.term_vectors()
        self.queries = _l2_normalize(sum_vectors(self.vectors, queries))
        answer_terms = _as_lists(*self.vocabulary.encode(answers))
        for row, words, answer in zip(rows, _as_lists(terms, lengths), answer_terms):
            answer = answer or words[-settings.closing_words :]
            parts = [words, *_split_into_excerpts(words, settings.excerpt_words)]
            self.items.append(
                [
                    _build_weighted_item(row.id, part, answer, space.idf)
                    for part in parts
                ]
            )
        self.parts = [
            (item_idx, part)
            for item_idx, parts in enumerate(self.items)
            for part in parts
        ]
        self.rare_words = RareWordIndex(
            [part.weights for _, part in self.parts],
            [2 * len(part.terms) for _, part in self.parts],
            settings.rare_word_share,
            self.vocabulary.size,
        )
        self.quotes = QuoteIndex(terms, lengths, settings.quote_words)

    def leaks(self, texts: Sequence[str]) -> list[list[_Leak]]:
        best_leaks: list[dict[int, _Leak]] = [{} for _ in texts]
        if self.items:
            for doc_idx, item_idx, leak in self._matches(
                *self.vocabulary.encode(texts)
            ):
                if (
                    item_idx not in best_leaks[doc_idx]
                    or leak[:3] > best_leaks[doc_idx][item_idx][:3]
                ):
                    best_leaks[doc_idx][item_idx] = leak
        return [list(leaks.values()) for leaks in best_leaks]

    def _matches(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, _Leak]]:
        """Yield ``(doc_idx, item_idx, leak)`` for each match, possibly with duplicates."""
        doc_words = np.split(terms, np.cumsum(lengths))
        for doc_idx, item_idx, start, end, cosine in self._candidates(terms, lengths):
            for part in self.items[item_idx]:
                if best := max(
                    self._check(part, doc_words[doc_idx], start, end), default=None
                ):
                    yield doc_idx, item_idx, _Leak(*best, cosine, part.id)

        for doc_idx, part_idx, first, last in self.rare_words.find(terms, lengths):
            (item_idx, part), words = self.parts[part_idx], doc_words[doc_idx]
            start = first - len(part.terms)
            end = last + len(part.terms)
            if best := max(self._check(part, words, start, end), default=None):
                yield doc_idx, item_idx, _Leak(
                    *best, self._cosine(item_idx, words, first, end), part.id
                )

        for doc_idx, item_idx, start, end in self.quotes.find(terms, lengths):
            cosine = self._cosine(item_idx, doc_words[doc_idx], start, end)
            for part in self.items[item_idx]:
                best = max(
                    self._check(part, doc_words[doc_idx], start, end, quoted=True)
                )
                yield doc_idx, item_idx, _Leak(*best, cosine, part.id)

    def _candidates(self, terms: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Return ``(doc_idx, item_idx, start, end, max_cosine)`` per run of similar passages."""
        stride = self.settings.passage_words // 2
        # Pad each document with an empty half-passage so that no passage spans two documents.
        rows_per_doc = -(-lengths // stride) + 1
        half_vectors = sum_vectors(
            self.vectors, to_padded_rows(terms, lengths, rows_per_doc, stride)
        )
        batch_size = max(1, _SIMILARITY_BATCH_SIZE // len(self.queries))
        key_batches = [np.empty(0, np.int64)]
        score_batches = [np.empty(0, np.float32)]
        for batch_start in range(0, len(half_vectors) - 1, batch_size):
            batch = half_vectors[batch_start : batch_start + batch_size + 1]
            cosines = (_l2_normalize(batch[:-1] + batch[1:]) @ self.queries.T).ravel()
            hits = np.flatnonzero(cosines >= self.settings.min_cosine)
            passage_idx, query_idx = np.divmod(hits, len(self.queries))
            key_batches.append(
                self.query_item[query_idx] * len(half_vectors)
                + batch_start
                + passage_idx
                + 1
            )
            score_batches.append(cosines[hits])

        order = np.argsort(np.concatenate(key_batches))
        keys = np.concatenate(key_batches)[order]
        scores = np.concatenate(score_batches)[order]
        item_idx, second_half_idx = np.divmod(keys, len(half_vectors))
        doc_idx = np.repeat(np.arange(len(rows_per_doc)), rows_per_doc)[second_half_idx]
        midpoints = places(rows_per_doc)[second_half_idx] * stride
        run_starts = np.flatnonzero(
            (np.diff(keys, prepend=-2) > 1) | (np.diff(doc_idx, prepend=-1) != 0)
        )
        return zip(
            doc_idx[run_starts].tolist(),
            item_idx[run_starts].tolist(),
            (midpoints[run_starts] - stride).tolist(),
            (np.maximum.reduceat(midpoints, run_starts) + stride).tolist(),
            np.maximum.reduceat(scores, run_starts).astype(float).round(3).tolist(),
        )

    def _cosine(self, item_idx: int, words: np.ndarray, start: int, end: int) -> float:
        """Return the item's highest cosine similarity to any passage overlapping the word range."""
        stride = self.settings.passage_words // 2
        passage_starts = range(
            max(0, start // stride - 1) * stride, min(end, len(words)), stride
        )
        passages = np.array(
            [self.vectors[words[i : i + 2 * stride]].sum(0) for i in passage_starts]
        )
        queries = self.queries[self.query_item == item_idx]
        return round(float((_l2_normalize(passages) @ queries.T).max()), 3)

    def _check(
        self, item: _Item, words: np.ndarray, start: int, end: int, quoted: bool = False
    ) -> Iterator[tuple[float, bool]]:
        """Verify a candidate match using sliding windows of twice the item's length.

        Yields ``(lcs_share, answer_found)`` for each window that qualifies as a leak. Windows are
        aligned to the start of the document, so they do not depend on the candidate's offset.
        If ``quoted`` is true, the leak is already confirmed and every window qualifies.
        """
        settings, length = self.settings, len(item.terms)
        scan_start = max(0, start - length)
        scan_end = min(len(words), end + length)
        if not (
            quoted or self._has_rare_words(item, words[scan_start:scan_end].tolist())
        ):
            return
        effective_length = max(length, min(len(words), settings.min_item_words))
        margin = length + len(item.answer)
        stride = max(1, length // 2)
        for offset in range(scan_start - scan_start % stride, scan_end, stride):
            window = words[offset : offset + 2 * length].tolist()
            lcs_share = lcs_length(item.positions, length, window) / effective_length
            if (
                quoted
                or lcs_share >= settings.paraphrase_share
                and self._has_rare_words(item, window)
            ):
                context = words[
                    max(0, offset - margin) : offset + 2 * length + margin
                ].tolist()
                answer_found = _contains_phrase(context, item.answer)
                if quoted or answer_found or lcs_share >= settings.copy_share:
                    yield lcs_share, answer_found

    def _has_rare_words(self, item: _Item, words: list[int]) -> bool:
        matched_terms = item.weights.keys() & words
        return (
            sum(map(item.weights.get, matched_terms)) >= self.settings.rare_word_share
        )


def _split_into_excerpts(words: list[int], length: int) -> list[list[int]]:
    """Return excerpts with a quarter-length stride, or an empty list if the text fits in one."""
    last_start = len(words) - length
    starts = (
        [*range(0, last_start, max(1, length // 4)), last_start]
        if last_start > 0
        else []
    )
    return [words[start : start + length] for start in starts]


def _build_weighted_item(
    item_id: Any, words: list[int], answer: list[int], idf: np.ndarray
) -> _Item:
    position_masks = term_position_masks(words)
    term_idf = idf[list(position_masks)]
    weights = dict(zip(position_masks, (term_idf / term_idf.sum()).tolist()))
    return _Item(item_id, words, answer, position_masks, weights)


def _split_into_passages(
    terms: np.ndarray, lengths: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly sized passages of at most ``max_words`` words and their source text indices."""
    passage_counts = -(-lengths // max_words)
    text_idx = np.repeat(np.arange(len(lengths)), passage_counts)
    sizes = (lengths[text_idx] + places(passage_counts)) // passage_counts[text_idx]
    return to_padded_rows(terms, sizes, np.ones_like(sizes), max_words), text_idx


def _as_lists(terms: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(terms, offsets(lengths)[1:])]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    )


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    starts = (position for position, word in enumerate(words) if word == phrase[0])
    return any(words[start : start + len(phrase)] == phrase for start in starts)

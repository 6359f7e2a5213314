"""Latent semantic analysis of TF-IDF passage vectors, using a distributed randomised SVD.

The matrix has a row for every corpus or query passage and a column for every query term; other
terms cannot contribute to a match. It is never materialized. Each task multiplies its passages by
a tall-and-skinny matrix, and only sums of that size are collected. See Halko, Martinsson and
Tropp, "Finding Structure with Randomness" (2011).

A passage is a row of term IDs, where 0 represents padding or an out-of-vocabulary word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm.runtime import ship_package, sum_over_rows, text_chunks
from shelfcast.llm.words import offsets, split_words
from shelfcast.sources.workspace import materialize

_OVERSAMPLING = 8
_GATHER_BATCH_ROWS = 1024
_OCCURRENCES_PER_SUM = 16
_BLOCKS_PER_TASK = 128


class Vocabulary:
    """Maps the distinct words of the given texts to term IDs, starting at 1."""

    def __init__(self, texts: Sequence[str]) -> None:
        self._digests = pd.Index(np.unique(split_words(texts).digest))
        self.size = len(self._digests) + 1

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the term IDs of all words in the texts, and the word count of each text."""
        words = split_words(texts)
        return self._digests.get_indexer(words.digest) + 1, words.per_text()


class LatentSpace(NamedTuple):
    """Passage-level IDF weights by term, and the leading right singular vectors as columns."""

    idf: np.ndarray
    basis: np.ndarray

    def term_vectors(self) -> np.ndarray:
        """Return one embedding per term. A passage's embedding is the sum over its words."""
        return (self.idf[:, None] * self.basis).astype(np.float32)


def to_padded_rows(
    values: np.ndarray, lengths: np.ndarray, row_counts: np.ndarray, width: int
) -> np.ndarray:
    """Reshape concatenated sequences into zero-padded rows, with ``row_counts`` rows for each."""
    padded = np.zeros(row_counts.sum() * width, np.int32)
    shifts = np.repeat(offsets(row_counts) * width - offsets(lengths), lengths)
    padded[np.arange(len(values)) + shifts] = values
    return padded.reshape(-1, width)


def sum_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``."""
    sums = np.empty((len(indices), vectors.shape[1]), vectors.dtype)
    ones = np.ones(indices.shape[1], vectors.dtype)
    batch_size = max(1, _GATHER_BATCH_ROWS // indices.shape[1])
    for start in range(0, len(indices), batch_size):
        batch_slice = slice(start, start + batch_size)
        np.matmul(
            ones, vectors.take(indices[batch_slice], axis=0), out=sums[batch_slice]
        )
    return sums


def fit_latent_space(
    texts: DataFrame,
    vocabulary: Vocabulary,
    queries: np.ndarray,
    *,
    passage_words: int,
    rank: int,
    iterations: int,
    seed: int,
) -> LatentSpace:
    """Fit a truncated SVD to the unit-length TF-IDF vectors of all ``text`` and query passages.

    The queries are upweighted to match the total weight of the corpus; otherwise a large corpus
    would leave no dimension for the rare terms that distinguish them. The passages are materialized
    once and then read ``iterations + 2`` times.
    """
    sc = texts.sparkSession.sparkContext
    blocks = _store_passages(texts, vocabulary, passage_words)
    queries = np.sort(queries, axis=1)

    def aggregate_corpus(
        stat_fn: Callable[..., np.ndarray], *args: np.ndarray
    ) -> np.ndarray:
        broadcast_args = sc.broadcast(args)

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for block in batch["passages"]:
                terms = np.frombuffer(zstandard.decompress(block.as_buffer()), np.int32)
                acc += stat_fn(terms.reshape(-1, passage_words), *broadcast_args.value)

        total = sum_over_rows(blocks, accumulate, stat_fn(queries[:1], *args).shape)
        broadcast_args.destroy()
        return total

    vocab_size = np.array(vocabulary.size)
    corpus_frequencies = aggregate_corpus(_passage_frequencies, vocab_size)
    frequencies = corpus_frequencies + _passage_frequencies(queries, vocab_size)
    idf = np.log((1 + frequencies[0]) / (1 + frequencies)) + 1
    idf[0] = 0
    query_weight = max(1.0, corpus_frequencies[0] / len(queries))

    def aggregate_all(
        stat_fn: Callable[..., np.ndarray], basis: np.ndarray
    ) -> np.ndarray:
        args = idf.astype(np.float32), LatentSpace(idf, basis).term_vectors()
        return aggregate_corpus(stat_fn, *args) + query_weight * stat_fn(queries, *args)

    basis = np.random.default_rng(seed).standard_normal(
        (vocabulary.size, rank + _OVERSAMPLING)
    )
    for _ in range(iterations):
        basis = np.linalg.qr(
            idf[:, None] * aggregate_all(_sum_projections_by_term, basis)
        ).Q
    rotation = np.linalg.eigh(aggregate_all(_second_moments, basis)).eigenvectors
    return LatentSpace(idf, basis @ rotation[:, ::-1][:, :rank])


def _store_passages(texts: DataFrame, vocabulary: Vocabulary, width: int) -> DataFrame:
    """Materialize compressed blocks of consecutive passages, each with its term IDs sorted."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in text_chunks(batch["text"]):
                terms, lengths = vocabulary.encode(chunk)
                if len(terms):
                    passages = np.sort(
                        to_padded_rows(terms, lengths, -(-lengths // width), width),
                        axis=1,
                    )
                    yield pa.record_batch(
                        {"passages": [zstandard.compress(passages.tobytes(), 1)]}
                    )

    spark = texts.sparkSession
    ship_package(spark)
    blocks = materialize(
        texts.mapInArrow(encode_batches, "passages binary"), "passages"
    )
    # Each task returns a full tall-and-skinny matrix, so give it enough passages to amortize that.
    num_partitions = math.ceil(blocks.count() / _BLOCKS_PER_TASK)
    return blocks.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))


def _first_occurrences(passages: np.ndarray) -> np.ndarray:
    is_first = np.ones(passages.shape, bool)
    is_first[:, 1:] = passages[:, 1:] != passages[:, :-1]
    return np.flatnonzero(is_first)


def _passage_frequencies(passages: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""
    counts = np.bincount(
        passages.ravel()[_first_occurrences(passages)], minlength=int(size)
    )
    counts[0] = len(passages)
    return counts


def _squared_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared TF-IDF norms as a column vector; 1 for a passage with no known terms."""
    run_starts = _first_occurrences(passages)
    tfidf = (
        np.diff(run_starts, append=passages.size) * idf[passages.ravel()[run_starts]]
    )
    squared_norms = np.bincount(run_starts // passages.shape[1], tfidf**2)
    return squared_norms.clip(1).astype(np.float32)[:, None]


def _second_moments(
    passages: np.ndarray, idf: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    projected = sum_vectors(vectors, passages) / np.sqrt(_squared_norms(passages, idf))
    return projected.T @ projected


def _sum_projections_by_term(
    passages: np.ndarray, idf: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Sum the scaled passage projections over each term's occurrences."""
    projected = np.zeros((len(passages) + 1, vectors.shape[1]), np.float32)
    np.divide(
        sum_vectors(vectors, passages), _squared_norms(passages, idf), out=projected[1:]
    )

    term_positions = np.flatnonzero(passages != 0)
    terms = passages.ravel()[term_positions].astype(np.int64)
    postings = (
        np.sort((terms << 32) + term_positions // passages.shape[1] + 1) & 0xFFFFFFFF
    )
    counts = np.bincount(terms)
    unique_terms = np.flatnonzero(counts)
    row_counts = -(-counts[unique_terms] // _OCCURRENCES_PER_SUM)
    occurrences = to_padded_rows(
        postings, counts[unique_terms], row_counts, _OCCURRENCES_PER_SUM
    )

    sums = np.zeros_like(vectors)
    sums[unique_terms] = np.add.reduceat(
        sum_vectors(projected, occurrences), offsets(row_counts)
    )
    return sums

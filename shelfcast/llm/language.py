"""Span-level language identification.

A word's script determines its candidate languages, which are scored with character n-grams. The
Viterbi algorithm then finds the best label sequence, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import to_valid_utf8
from shelfcast.llm.runtime import annotate_texts, sum_over_rows, text_chunks
from shelfcast.llm.words import (
    DIGITS,
    ODD_MULTIPLIER,
    SCRIPTS,
    Words,
    offsets,
    places,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_NGRAM_LENGTH = 4
_NGRAM_BITS = 16
_NGRAM_BUCKETS = 1 << _NGRAM_BITS
# Probability mass that each language spreads uniformly to account for unseen n-grams.
_SMOOTHING = 0.01
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Cap one word's evidence against a language, so that a proper name cannot start a new span.
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e4
_PIECE_WORDS = 64
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by ``train_language_model``: 256 KB per language, regardless of corpus size.

    Attributes:
        languages: The labels, in descending order of word count.
        gram_scores: Log probabilities of hashed character n-grams, by bucket and language.
        candidates: Whether a language is written in a script, by script and language.
    """

    languages: Sequence[str]
    gram_scores: np.ndarray
    candidates: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model on script and character n-gram counts from the full text of labelled rows.

    Rows with a null text or label are skipped, and duplicate rows are counted each time. To bound
    the model size, more than ``MAX_LANGUAGES`` distinct labels raise a ``ValueError``.
    """
    examples = labelled_docs.select(
        to_valid_utf8(text_col), F.col(lang_col).cast("string")
    )
    examples = examples.toDF("text", "lang").dropna(subset="lang")
    label_rows = examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    languages = sorted(row.lang for row in label_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} different labels")

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        batch_labels = batch["lang"].to_numpy(zero_copy_only=False)
        for language in set(batch_labels):
            for _, texts in text_chunks(batch["text"].filter(batch_labels == language)):
                acc[languages.index(language)] += _count_features(
                    _split_alphabetic_words(texts)
                )

    counts = sum_over_rows(
        examples, accumulate_counts, (len(languages), len(SCRIPTS) + _NGRAM_BUCKETS)
    )
    order = np.argsort(-counts[:, : len(SCRIPTS)].sum(axis=1), kind="stable")
    script_freqs, ngram_freqs = (
        part / part.sum(axis=0).clip(1)
        for part in np.split(counts[order].T, [len(SCRIPTS)])
    )
    probabilities = (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NGRAM_BUCKETS
    return LanguageModel(
        [languages[index] for index in order],
        np.ascontiguousarray(np.log(probabilities), np.float32),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 12.0,
    text_col: str = "text",
) -> DataFrame:
    """Identify the languages of each document from its text alone, without a shuffle.

    Adds ``spans``, the single-language ranges as end-exclusive code point offsets; ``lang_pred``,
    the language covering the most letters; and ``score``, its fraction of the letters times its
    probability on those words. Ties go to the more common language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. A text entirely in unknown scripts gets the most common language with score 0. Long
    texts are not truncated, identical texts get identical results, and empty input gives empty
    output. Existing columns with the output names are overwritten.

    Args:
        switch_penalty: The cost of a language switch, in natural-log units of probability.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate_texts(
        docs,
        to_valid_utf8(text_col),
        lambda texts: _predict_languages(texts, broadcast_model.value, switch_penalty),
        _RESULT_SCHEMA,
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``."""
    packed_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_languages(packed_df, model).filter(is_identified).select("row.*")


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's Viterbi label, given word-by-label scores and each text's word count.

    Decoding is vectorized across all segments of all texts. Words are laid out in time-major order,
    longest segment first, so the segments still active at a step form one contiguous slice.
    """
    scores, lengths = _split_at_confident_runs(scores, lengths, switch_penalty)
    steps = places(lengths)
    active_counts = np.bincount(steps)
    step_offsets = offsets(active_counts)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = step_offsets[steps] + np.repeat(length_ranks, lengths)
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, positions] = scores.T

    transitions = list(
        zip(
            step_offsets[:-1].tolist(),
            step_offsets[1:].tolist(),
            active_counts[1:].tolist(),
        )
    )
    for prev, curr, count in transitions:
        prev_scores = trellis[:, prev : prev + count]
        trellis[:, curr : curr + count] += np.maximum(
            prev_scores - prev_scores.max(0), -switch_penalty
        )

    labels = trellis.argmax(0)
    within_penalty = trellis >= trellis.max(0) - switch_penalty
    for prev, curr, count in reversed(transitions):
        curr_labels = labels[curr : curr + count]
        keep_label = within_penalty[curr_labels, np.arange(prev, prev + count)]
        np.copyto(labels[prev : prev + count], curr_labels, where=keep_label)
    return labels[positions]


def _split_at_confident_runs(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into short segments that can be decoded independently without losing optimality.

    If a run of words shares a top label, with a total margin above two switch penalties, some
    optimal path assigns that label to the whole run. The run can then be split anywhere, with the
    label fixed on both sides.
    """
    top_labels = scores.argmax(axis=1)
    positions = places(lengths)
    is_other_label = np.arange(scores.shape[1]) != top_labels[:, None]
    margins = scores.max(axis=1) - np.where(is_other_label, scores, -np.inf).max(axis=1)
    is_run_start = (positions == 0) | (np.diff(top_labels, prepend=-1) != 0)
    run_ids = np.cumsum(is_run_start) - 1
    is_confident = (np.bincount(run_ids, margins) > 2 * switch_penalty)[run_ids]
    is_split = is_confident & ~is_run_start & (positions % _PIECE_WORDS == 0)
    masked_scores = np.where(
        (is_split | np.roll(is_split, -1))[:, None] & is_other_label, -np.inf, scores
    )
    return masked_scores, np.diff(
        np.flatnonzero(is_split | (positions == 0)), append=len(scores)
    )


def _split_alphabetic_words(texts: Sequence[str]) -> Words:
    words = split_words(texts)
    return words.take(words.script != DIGITS)


def _deduplicate_words(words: Words) -> tuple[Words, np.ndarray]:
    """Return the unique words and the inverse indices that map each input word to them."""
    encoded = pa.array(words.digest).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return words.take(unique_indices), inverse


def _hash_ngrams(words: Words) -> Iterator[np.ndarray]:
    """For each n, yield the buckets of n-grams ending at each letter and just after each word."""
    lengths = words.end - words.start + 1
    positions = places(lengths)
    letters = words.letters[np.repeat(words.start, lengths) + positions]
    letters[np.cumsum(lengths) - 1] = 0
    hashes = np.zeros_like(letters)
    for lag in range(_NGRAM_LENGTH):
        hashes = (
            hashes + np.roll(letters, lag) * (positions >= lag) + np.uint64(1)
        ) * ODD_MULTIPLIER
        yield (hashes >> np.uint64(64 - _NGRAM_BITS)).astype(np.intp)


def _count_features(words: Words) -> np.ndarray:
    unique_words, inverse = _deduplicate_words(words)
    weights = np.repeat(np.bincount(inverse), unique_words.end - unique_words.start + 1)
    ngram_counts = sum(
        np.bincount(buckets, weights, _NGRAM_BUCKETS)
        for buckets in _hash_ngrams(unique_words)
    )
    return np.concatenate(
        [np.bincount(words.script, minlength=len(SCRIPTS)), ngram_counts]
    )


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return each word's log odds by language, relative to its best; all 0 for unknown scripts."""
    unique_words, inverse = _deduplicate_words(words)
    char_scores = sum(
        model.gram_scores.take(buckets, axis=0)
        for buckets in _hash_ngrams(unique_words)
    )
    scores = (
        np.add.reduceat(char_scores, offsets(unique_words.end - unique_words.start + 1))
        / _NGRAM_LENGTH
    )
    is_candidate = model.candidates[unique_words.script]
    max_scores = scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate,
        np.maximum(scores - max_scores, -_MAX_WORD_EVIDENCE),
        _EXCLUDED_SCORE,
    )
    scores[~is_candidate.any(axis=1)] = 0
    return scores.take(inverse, axis=0)


def _predict_languages(
    texts: Sequence[str], model: LanguageModel, switch_penalty: float
) -> list[tuple]:
    undetermined = (UNDETERMINED, 0.0, [])
    words = _split_alphabetic_words(texts)
    if not model.languages or not len(words.text):
        return [undetermined] * len(texts)
    scores = _score_words(words, model)
    labels = viterbi_decode(scores, words.per_text(), switch_penalty)

    first_indices = np.flatnonzero(
        np.diff(words.text * len(model.languages) + labels, prepend=-1)
    )
    last_indices = np.append(first_indices[1:], len(labels)) - 1
    span_text_ids = words.text[first_indices]
    span_labels = labels[first_indices]
    word_lengths = words.end - words.start
    known_script_lengths = word_lengths * model.candidates.any(axis=1)[words.script]

    coverage = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        coverage,
        (span_text_ids, span_labels),
        np.add.reduceat(known_script_lengths, first_indices),
    )
    primary_labels = coverage.argmax(axis=1)
    coverage_ratio = coverage.max(axis=1) / np.bincount(
        words.text, word_lengths, len(texts)
    ).clip(1)

    log_odds = np.zeros_like(coverage)
    is_primary = span_labels == primary_labels[span_text_ids]
    np.add.at(
        log_odds,
        span_text_ids[is_primary],
        np.add.reduceat(scores, first_indices)[is_primary],
    )
    odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    confidence = (
        coverage_ratio * odds[np.arange(len(texts)), primary_labels] / odds.sum(axis=1)
    )

    spans: list[list[tuple]] = [[] for _ in texts]
    text_offsets = words.text_start[span_text_ids]
    bounds = zip(
        (words.start[first_indices] - text_offsets).tolist(),
        (words.end[last_indices] - text_offsets).tolist(),
    )
    for text_id, label, (start, end) in zip(
        span_text_ids.tolist(), span_labels.tolist(), bounds
    ):
        spans[text_id].append((start, end, model.languages[label]))
    return [
        (
            (model.languages[label], score, text_spans)
            if any(map(str.isalpha, text))
            else undetermined
        )
        for text, label, score, text_spans in zip(
            texts, primary_labels.tolist(), confidence.tolist(), spans
        )
    ]

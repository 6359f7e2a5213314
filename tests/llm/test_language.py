"""Test Viterbi decoding against brute force, mixed-language spans, and held-out accuracy."""

from __future__ import annotations

from functools import partial
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.language import (
    viterbi_decode,
    identify_languages,
    keep_identified,
    train_language_model,
)
from shelfcast.llm.words import SCRIPTS, split_words
from tests.comparison import collect_sorted_rows

# Synthetic test sentences.
ENGLISH = "the weather was nice and they walked through the town with their children"
GERMAN = "das wetter war schön und sie gingen mit ihren kindern durch die stadt"
RUSSIAN = "погода была хорошая и они гуляли по городу"
CHINESE = "天气很好他们在城里散步"


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (CHINESE, "zh"),
    ]
    return train_language_model(
        table("text string, lang string", *rows, (None, "xx"), ("a", None))
    )


def collect_language_predictions(df, model):
    return identify_languages(df, model).orderBy("doc_id").collect()


def test_splits_words_at_punctuation_digits_and_script_changes():
    words = split_words(["Élan, élan42мир", "", "天气 ÉLAN"])
    assert words.per_text().tolist() == [4, 0, 3]
    assert [
        SCRIPTS[n] for n in words.script
    ] == "Latin Latin Digits Cyrillic Han Han Latin".split()
    assert (
        words.digest[0] == words.digest[1] == words.digest[6]
        and len(set(words.digest)) == 5
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_finds_optimal_path_for_each_text(penalty, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.language._PIECE_WORDS", 1)
    lengths = np.array([3, 0, 7, 1, 5, 7])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))

    def score_path(text_scores, path):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(row[label] for row, label in zip(text_scores, path))
            - penalty * switches
        )

    paths = np.split(viterbi_decode(scores, lengths, penalty), np.cumsum(lengths))
    for text_scores, path in zip(np.split(scores, np.cumsum(lengths)), paths):
        best = max(
            score_path(text_scores, candidate)
            for candidate in product(range(3), repeat=len(text_scores))
        )
        assert score_path(text_scores, path) == pytest.approx(best)


def test_chunking_long_texts_preserves_labels(monkeypatch):
    rng = np.random.default_rng(1)
    languages = np.repeat(rng.integers(0, 3, 300), rng.integers(1, 30, 300))
    scores = rng.normal(size=(len(languages), 3)) + 2 * np.eye(3)[languages]
    paths = []
    for chunk_size in (3, len(scores)):
        monkeypatch.setattr("shelfcast.llm.language._PIECE_WORDS", chunk_size)
        paths.append(
            viterbi_decode(scores, np.array([1000, len(scores) - 1000]), 4.0).tolist()
        )
    assert paths[0] == paths[1]


def test_splits_mixed_text_at_language_boundaries(docs, model):
    text = f"😀 {ENGLISH}. {GERMAN}! {RUSSIAN} 1984 {CHINESE}。{ENGLISH}"
    [row] = collect_language_predictions(docs(text), model)
    assert [(text[start:end], lang) for start, end, lang in row.spans] == [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (CHINESE, "zh"),
        (ENGLISH, "en"),
    ]
    assert row.lang_pred == "en" and 0.5 < row.score < 0.6


def test_single_foreign_word_starts_span_only_if_script_differs(docs, model):
    rows = collect_language_predictions(
        docs(f"{ENGLISH} schön {ENGLISH}", f"{ENGLISH} щука {ENGLISH}"), model
    )
    assert [[span.lang for span in row.spans] for row in rows] == [
        ["en"],
        ["en", "ru", "en"],
    ]


def test_handles_edge_case_texts(docs, model):
    long_text = f"{ENGLISH} " * 2000 + f"{GERMAN} " * 6000
    df = docs(None, "", "12 + 3!", "\u0301", "καλημέρα", GERMAN, GERMAN, long_text)
    actual = [
        (row.lang_pred, round(row.score, 1))
        for row in collect_language_predictions(df, model)
    ]
    assert actual == [("und", 0)] * 4 + [("en", 0), ("de", 1), ("de", 1), ("de", 0.7)]
    assert collect_sorted_rows(keep_identified(df, model), "doc_id") == [
        (5,),
        (6,),
        (7,),
    ]


def test_empty_tables_and_extra_columns(table, docs, model, assert_columns_pass):
    empty_model = train_language_model(table("text string, lang string"))
    assert (
        collect_language_predictions(docs(ENGLISH), empty_model)[0].lang_pred == "und"
    )
    assert collect_language_predictions(docs(), model) == []
    identify = partial(identify_languages, model=model)
    assert_columns_pass(identify, docs(ENGLISH), "lang_pred", "score", "spans")
    assert_columns_pass(partial(keep_identified, model=model), docs(ENGLISH))


def test_training_rejects_too_many_labels(table):
    with pytest.raises(ValueError, match="different labels"):
        train_language_model(
            table("text string, lang int", *(("a", n) for n in range(300)))
        )


def test_held_out_accuracy_meets_threshold(spark, sample_dir, sample_rows):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_rows("documents")}
    report = queries.document_languages(spark, sample_dir).collect()
    assert len(report) == len(labels) and all(0 <= row.score <= 1 for row in report)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in report)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.95
    )

"""Test randomised SVD against exact SVD, and leak detection against known leaks and brute force."""

from __future__ import annotations

import random
import re
from functools import partial
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import item_indexes, queries
from shelfcast.llm.decontamination import (
    LeakSettings,
    lcs_length,
    drop_contaminated,
    find_leaks,
    term_position_masks,
)
from shelfcast.llm.latent_space import Vocabulary, fit_latent_space
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import prose, generate_words

SEQUENCES = st.lists(st.integers(0, 4), max_size=25)
BENCHMARK_ITEMS = [generate_words(12 + 3 * n, 100 + n) for n in range(40)]


@pytest.fixture(scope="module")
def benchmark(table):
    return table(
        "item_id long, text string", *enumerate(map(" ".join, BENCHMARK_ITEMS))
    )


def find_leaked_item_ids(df, benchmark, *settings, **columns):
    result = find_leaks(df, benchmark, *settings, **columns).orderBy("doc_id").collect()
    assert all(row.contaminated == bool(row.leaks) for row in result)
    return [sorted(leak.item_id for leak in row.leaks) for row in result]


def embed_in_prose(passage, seed):
    return f"{prose(50 + 7 * seed, seed)} {' '.join(passage)} {prose(300, 1000 + seed)}"


def make_chunk(texts):
    return np.array(sum(texts, []), np.int64), np.array(list(map(len, texts)))


def perturb_words(item, fraction, seed):
    """Return the item with the given fraction of its words replaced at random."""
    changed = random.Random(seed).sample(range(len(item)), int(fraction * len(item)))
    return [f"other{'x' * n}" if n in changed else word for n, word in enumerate(item)]


@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for value in left:
        prev_row, row = row, [0]
        for n, other in enumerate(right):
            row.append(
                prev_row[n] + 1 if value == other else max(prev_row[n + 1], row[n])
            )
    assert lcs_length(term_position_masks(left), len(left), right) == row[-1]


def test_latent_basis_matches_exact_singular_values(docs):
    topics = [generate_words(6, seed) for seed in range(5)]
    texts = [" ".join(random.Random(n).choices(topics[n % 5], k=8)) for n in range(200)]
    vocabulary = Vocabulary(texts)
    passages = vocabulary.encode(texts)[0].reshape(-1, 8)
    options = {"passage_words": 8, "rank": 5, "iterations": 3, "seed": 0}
    corpus = docs(*texts[10:]).select("text").repartition(3)
    space = fit_latent_space(corpus, vocabulary, passages[:10], **options)

    counts = np.array([np.bincount(row, minlength=vocabulary.size) for row in passages])
    np.testing.assert_allclose(
        space.idf[1:], np.log(201 / (1 + (counts > 0).sum(0)))[1:] + 1
    )
    matrix = counts * space.idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[:10] *= np.sqrt(190 / 10)
    expected = np.linalg.svd(matrix, compute_uv=False)[:5]
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ space.basis, axis=0), expected, rtol=1e-3
    )


@pytest.mark.parametrize("settings", [LeakSettings(), LeakSettings(block_bytes=10_000)])
def test_flags_copies_and_paraphrases_but_not_clean_texts(docs, benchmark, settings):
    copies = [
        embed_in_prose([f"{word.upper()},\n" for word in item], n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrases = [
        embed_in_prose(perturb_words(item, 0.25, n), n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    reversed_texts = [
        embed_in_prose(item[::-1], n) for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    actual = find_leaked_item_ids(
        docs(*copies, *paraphrases, *reversed_texts), benchmark, settings
    )
    assert actual == [[n] for n in range(40)] * 2 + [[]] * 40


def test_detects_embedded_short_items_from_large_benchmark(table, docs):
    items = [generate_words(8 + n % 13, 5000 + n) for n in range(3000)]
    benchmark = table("item_id long, text string", *enumerate(map(" ".join, items)))
    copies = [embed_in_prose(item, n % 50) for n, item in enumerate(items[:150])]
    # Insert filler words so that none of the original trigrams remain.
    padded = [
        [f"{word} other" if k % 2 else word for k, word in enumerate(item)]
        for item in items
    ]
    paraphrases = [embed_in_prose(item, n % 50) for n, item in enumerate(padded[:150])]
    assert (
        find_leaked_item_ids(docs(*copies, *paraphrases), benchmark)
        == [[n] for n in range(150)] * 2
    )


@given(
    st.lists(SEQUENCES, min_size=1, max_size=4), st.floats(0.01, 1), st.integers(1, 50)
)
def test_rare_word_index_finds_all_windows_meeting_threshold(
    texts, threshold, batch_size
):
    weights = [{1: 0.1, 2: 0.3, 3: 0.6}, {}, {3: 0.2, 4: 0.8}]
    widths = [6, 0, 3]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(item_indexes, "_HITS_AT_ONCE", batch_size)
        hits = list(
            item_indexes.RareWordIndex(weights, widths, threshold, 5).find(
                *make_chunk(texts)
            )
        )
    for (n, text), (item, width) in product(enumerate(texts), enumerate(widths)):
        spans = [hit[2:] for hit in hits if hit[:2] == (n, item)]
        for start in range(len(text)):
            if (
                sum(
                    weights[item].get(term, 0)
                    for term in set(text[start : start + width])
                )
                >= threshold
            ):
                assert any(first - width < start <= last for first, last in spans)


def test_loose_paraphrase_is_flagged_only_with_matching_answer(table, docs):
    items_df = table(
        "item_id string, text string, answer int",
        ("q", " ".join(BENCHMARK_ITEMS[9]), 4711),
    )
    paraphrase = perturb_words(BENCHMARK_ITEMS[9], 0.4, 0)
    df = docs(
        embed_in_prose([*paraphrase, "4711"], 1),
        embed_in_prose([*paraphrase, "815"], 1),
        embed_in_prose(["4711"], 2),
    )
    assert find_leaked_item_ids(df, items_df, answer_col="answer") == [["q"], [], []]


def test_flags_excerpts_of_long_item_but_not_short_phrases(table, docs, benchmark):
    long_item = generate_words(600, 77)
    items_df = benchmark.union(
        table("item_id long, text string", (99, " ".join(long_item)))
    )
    starts = range(0, 540, 53)
    copies = [embed_in_prose(long_item[n : n + 64], n % 50) for n in starts]
    paraphrases = [
        embed_in_prose(perturb_words(long_item[n : n + 120], 0.2, n), n % 50)
        for n in starts[:-1]
    ]
    phrases = [embed_in_prose(long_item[n : n + 15], n % 50) for n in starts]
    actual = find_leaked_item_ids(
        docs(embed_in_prose(long_item, 1), *copies, *paraphrases, *phrases), items_df
    )
    assert actual == [[99]] * (1 + len(copies) + len(paraphrases)) + [[]] * len(phrases)


def test_flags_long_quotes_regardless_of_item_length(table, docs):
    question = generate_words(59, 76)
    long_item = generate_words(600, 77)
    items_df = table(
        "item_id long, text string", (1, " ".join(question)), (2, " ".join(long_item))
    )
    quotes = [
        question[:30],
        question[-16:],
        long_item[280:320],
        long_item[99:115],
        long_item[99:114],
    ]
    df = docs(
        *(
            embed_in_prose(["other", *quote, "other"], n)
            for n, quote in enumerate(quotes)
        )
    )
    assert find_leaked_item_ids(df, items_df) == [[1], [1], [2], [2], []]
    assert collect_sorted_rows(drop_contaminated(df, items_df), "doc_id") == [(4,)]


@given(*[st.lists(SEQUENCES, min_size=1, max_size=4)] * 2, st.integers(1, 4))
def test_quote_index_covers_exactly_the_shared_ngrams(items, texts, length):
    hits = item_indexes.QuoteIndex(*make_chunk(items), length).find(*make_chunk(texts))
    assert {
        (n, k, position) for n, k, start, end in hits for position in range(start, end)
    } == {
        (n, k, position)
        for (n, text), (k, item) in product(enumerate(texts), enumerate(items))
        for start, item_start in product(
            range(len(text) - length + 1), range(len(item))
        )
        if text[start : start + length] == item[item_start : item_start + length]
        for position in range(start, start + length)
    }


def test_handles_edge_case_documents_and_items(table, docs):
    item = " ".join(BENCHMARK_ITEMS[5])
    rows = [
        (1, item),
        (1, item),
        (2, None),
        (3, "?!"),
        (4, "ba ko"),
        (5, " ".join(BENCHMARK_ITEMS[6])),
    ]
    items_df = table("item_id long, text string", *rows)
    rows = docs(
        None,
        "",
        item,
        item,
        f"{prose(200_000, 1)} {item}",
        "Ba, ko!",
        embed_in_prose(BENCHMARK_ITEMS[6], 3),
    )
    assert find_leaked_item_ids(rows, items_df) == [[], [], [1], [1], [1], [4], [5]]
    assert collect_sorted_rows(drop_contaminated(rows, items_df)) == [
        (0, None),
        (1, ""),
    ]


def test_empty_tables_and_extra_columns(table, docs, benchmark, assert_columns_pass):
    assert find_leaked_item_ids(docs(), benchmark) == []
    assert find_leaked_item_ids(docs("a text"), benchmark.limit(0)) == [[]]
    assert find_leaked_item_ids(
        docs("a text"), table("item_id long, text string", (None, None))
    ) == [[]]
    detect_leaks = partial(find_leaks, benchmark=benchmark)
    assert_columns_pass(detect_leaks, docs("a"), "leaks", "contaminated")


def test_report_flags_exactly_the_documents_quoting_an_item(
    spark, sample_dir, sample_rows
):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, sample_rows("benchmark")))
    texts = {doc["doc_id"]: normalize_text(doc) for doc in sample_rows("documents")}
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )

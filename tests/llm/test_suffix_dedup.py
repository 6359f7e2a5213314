"""Test string sorting against ``sorted`` and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries, string_sort, suffix_dedup
from shelfcast.llm.string_sort import (
    RangePartitioner,
    merge_runs,
    merge_sort,
    pack_run,
    unpack_run,
)
from shelfcast.llm.suffix_dedup import remove_repeats
from tests.llm.failures import unreliable
from tests.llm.made_up import prose

RUNS = st.lists(
    st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1), min_size=1
)


def pack_and_merge_runs(runs):
    packed = [
        pack_run([(string, string[::-1]) for string in sorted(run)]) for run in runs
    ]
    return list(merge_runs(list(map(unpack_run, packed))))


def brute_force_dedup(texts, window):
    """Return the removed spans and remaining bytes for each text by counting every window."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if window_counts[content[start : start + window]] > 1:
                removal_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, masked in zip(content, removal_mask) if not masked
                ),
            )
        )
    return results


def assert_matches_brute_force(df, window, **options):
    result = remove_repeats(df, min_length=window, **options).collect()
    actual = [
        ([tuple(span) for span in row.removed], bytes(row.kept)) for row in result
    ]
    assert len(result) == df.count()
    assert actual == brute_force_dedup([row.text for row in result], window)


@given(RUNS)
def test_merge_returns_sorted_strings_with_payloads_and_prefix_lengths(runs):
    strings = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert pack_and_merge_runs(runs) == [
        (n, string, string[::-1]) for n, string in zip(lcp_lengths, strings)
    ]


def test_common_prefix_is_compared_once_per_run(monkeypatch):
    runs = [
        [(b"p" * 500 + b"%04d" % n, b"") for n in range(run, 800, 8)]
        for run in range(8)
    ]
    packed = list(map(pack_run, runs))
    bytes_compared = []
    compare = string_sort.common_prefix

    def count_compared_bytes(left, right, known=0):
        bytes_compared.append(compare(left, right, known) - known)
        return bytes_compared[-1] + known

    monkeypatch.setattr(string_sort, "common_prefix", count_compared_bytes)
    assert len(list(merge_runs(list(map(unpack_run, packed))))) == 800
    assert sum(bytes_compared) <= 7 * 500 + 4 * 800


@pytest.fixture
def comparisons(monkeypatch):
    """Record every pair of strings passed to ``common_prefix``."""
    pairs, compare = [], string_sort.common_prefix

    def record_comparison(left, right, known=0):
        pairs.append((left, right))
        return compare(left, right, known)

    for module in (string_sort, suffix_dedup):
        monkeypatch.setattr(module, "common_prefix", record_comparison)
    return pairs


def test_pack_and_merge_skip_prefix_comparison_when_next_byte_differs(comparisons):
    strings = [bytes([first_byte]) + b"rest" for first_byte in range(256)]
    assert [
        entry[1]
        for entry in pack_and_merge_runs([strings[run::16] for run in range(16)])
    ] == strings
    assert not comparisons


def test_duplicate_suffixes_are_compared_with_other_suffixes_once(comparisons):
    text = prose(100, 1).encode()[:300]
    contents = [text] * 500 + [text[:250] + b"!" * 50]
    zeros = [0] * len(contents)
    batch = pa.record_batch(
        {
            "doc": range(501),
            "checksum": zeros,
            "start": zeros,
            "end": zeros,
            "content": contents,
        }
    )
    run = pack_run(sorted(suffix_dedup._generate_suffixes([batch], 200, 169)))
    comparisons.clear()
    repeats = suffix_dedup._find_repeats(
        unpack_run(run), RangePartitioner(32, [], 1, frozenset()), 200
    )
    assert repeats.to_pandas().groupby("doc")["end"].max().tolist() == [300] * 500 + [
        250
    ]
    assert len(comparisons) < 10


def test_suffix_sample_has_expected_size_and_no_duplicates():
    content = [prose(40_000, 1).encode()]
    batch = pa.record_batch(
        {"doc": [1], "checksum": [2], "start": [3], "content": content}
    )
    suffixes = set(suffix_dedup._generate_suffixes([batch], 200, 169))
    sample = list(suffix_dedup._sample_suffixes([batch], 10, 200, 169))
    assert len(suffixes.intersection(sample)) == len(sample)
    assert len(sample) == pytest.approx(len(suffixes) / 10, abs=10)


def test_only_hot_keys_span_multiple_partitions():
    run = sorted((b"%02d%d" % (n % 50, n), b"%d" % n) for n in range(5000))
    partitioner = RangePartitioner(2, [b"15", b"30"], 3, frozenset([b"30", b"zz"]))
    partitions_by_key = {}
    for (string, _), partition in zip(run, partitioner.of(run).tolist()):
        partitions_by_key.setdefault(int(string[:2]), set()).add(partition)
    assert (
        partitions_by_key.pop(30)
        == set(range(9))
        == set.union(*partitions_by_key.values())
    )
    assert all(
        partition // 3 == min(key // 15, 2)
        for key, (partition,) in partitions_by_key.items()
    )


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_single_and_multi_level_sorts_produce_ordered_ranges(docs, fan_out):
    def generate_entries(batches):
        return (
            (text.encode(), b"")
            for batch in batches
            for text in batch["text"].to_pylist()
        )

    def run_to_row(run, partitioner):
        return pa.table({"strings": [[string for _, string, _ in run]]})

    texts = [prose(4, seed) for seed in range(2000)]
    options = {"key_length": 30, "range_size": 128, "fan_out": fan_out}
    df = docs(*texts).repartition(3)
    result = merge_sort(
        df, generate_entries, run_to_row, "strings array<binary>", **options
    )
    ranges = sorted(row.strings for row in result.collect())
    assert [string.decode() for strings in ranges for string in strings] == sorted(
        texts
    )
    assert max(map(len, ranges)) < 2 * 128


@pytest.mark.parametrize(
    "window, range_size", [(1, 100_000), (9, 100_000), (14, 40), (40, 24)]
)
def test_binary_alphabet_texts_match_brute_force(docs, window, range_size):
    rng = random.Random(window)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(12)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(40)]
    assert_matches_brute_force(
        docs(*texts, "abc").repartition(3), window, range_size=range_size
    )


def test_frequent_passages_in_different_contexts_match_brute_force(docs):
    passages = [prose(100, 1)[:length] for length in (60, 190, 199)] + [
        prose(100, 2)[:200]
    ]
    texts = [
        prose(40, n) + passages[n % 4] + prose(40, 500 + n) for n in range(10, 170)
    ]
    assert_matches_brute_force(
        docs(*texts, *[prose(90, 3)] * 80).repartition(3), 200, range_size=40
    )


def test_ignores_short_and_boundary_spanning_repeats(docs):
    df = docs("xabcdey", "zabcdew", "1fghi2", "3fghi4", "klm", "no", "klmno")
    deduplicated = [
        row.kept for row in remove_repeats(df, min_length=5).orderBy("doc_id").collect()
    ]
    assert deduplicated == [b"xy", b"zw", b"1fghi2", b"3fghi4", b"klm", b"no", b"klmno"]


def test_edge_case_rows_match_brute_force(table):
    long_text = prose(40_000, 4)
    duplicate_text = prose(60, 5)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text[65_400:65_700]),
        (5, "é" * 3000 + "è"),
    ]
    rows += [
        (6, duplicate_text),
        (6, duplicate_text),
        (6, prose(60, 6)),
        (None, long_text[:250] + "!"),
        (None, "own"),
    ]
    assert_matches_brute_force(table("doc_id long, text string", *rows), 200)


def test_handles_empty_input_and_preserves_extra_columns(docs, assert_columns_pass):
    assert remove_repeats(docs()).count() == 0
    assert_columns_pass(remove_repeats, docs(prose(80, 1)), "removed", "kept")


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    documents = sample_rows("documents")
    expected = {}
    for doc, (spans, remaining) in zip(
        documents, brute_force_dedup([d["text"] for d in documents], 200)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected[doc["doc_id"]] = (size, size - len(remaining), len(spans), digest)
    report = queries.repeated_passages(spark, sample_dir).collect()
    assert {row[0]: row[1:] for row in report} == expected


def test_task_retries_do_not_change_results(docs):
    texts = [
        f"{prose(20, n)} {prose(30, 100 + n % 9)} {prose(20, 200 + n)}"
        for n in range(16)
    ]
    assert_matches_brute_force(unreliable(docs(*texts)), 40)

"""Test SimHash fingerprints, the Gray-order index and grouping against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.gray_index import GrayIndex, gray_rank, find_hamming_edges
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import prose

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(codes, max_distance):
    """Map each key in ``codes`` to the smallest key in its connected component."""
    labels = {key: key for key in codes}
    for a, b in combinations(codes, 2):
        if ((codes[a] ^ codes[b]) & ALL_BITS).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def generate_clustered_codes(count, num_clusters, seed):
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        codes.append(rng.choice(codes) ^ flip_mask)
    return np.unique(np.array(codes, np.uint64))


@given(st.text("aAzÉé \t\n\x0b\x0c\r\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) & ALL_BITS == reference_fingerprint(text)


def test_fingerprint_counts_all_shingles_in_long_text():
    assert fingerprint(b"a " * 70_000 + b"b " * 80_000) == fingerprint(b"b b b")


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 1 << 63, ALL_BITS], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize(
    "count, distance", [(1, 2), (2, 4), (17, 3), (600, 0), (600, 2), (600, 9)]
)
def test_index_finds_each_near_pair_once(count, distance):
    index = GrayIndex(generate_clustered_codes(count, 1 + count // 50, seed=count))
    actual = [
        pair
        for later, earlier in index.near_pairs(distance)
        for pair in zip(earlier, later)
    ]
    codes = index.codes.tolist()
    pairs = combinations(range(len(codes)), 2)
    expected = [
        (a, b) for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= distance
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("index_size", [12, 10_000])
def test_splitting_oversized_buckets_preserves_components(table, index_size):
    codes = generate_clustered_codes(500, 3, seed=1).view(np.int64).tolist()
    edges = find_hamming_edges(table("code long", *zip(codes)), 2, index_size)
    roots = reference_components(dict(zip(codes, codes)), 2)
    expected = sorted((code, root) for code, root in roots.items() if code != root)
    assert collect_sorted_rows(connected_components(edges)) == expected


def test_bucketing_plan_has_no_join(table):
    edges = find_hamming_edges(table("code long", (1,), (3,), (-1,)), 2, index_size=100)
    assert "Join" not in edges._jdf.queryExecution().executedPlan().toString()


def test_path_and_star_graphs_each_form_one_component(table, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(2000, n) for n in range(1000, 1300)]
        + [(7, 7)]
    )
    roots = dict(connected_components(table("node long, root long", *edges)).collect())
    assert roots == {
        n: 0 if n < 1000 else 1000 for n in [*range(1, 61), *range(1001, 1300), 2000]
    }


def test_groups_and_deduplicates_edge_case_rows(table):
    text = prose(3000, 1)
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (7, text),
        (7, text),
        (8, text.upper() + " more"),
    ]
    rows += [
        (7, "another text"),
        (None, text),
        (None, "all alone"),
        (9, prose(90_000, 2)),
    ]
    rows = table("doc_id long, text string", *rows)
    assert collect_sorted_rows(
        near_duplicate_groups(rows), "doc_id", "component_id"
    ) == [
        (None, None),
        (None, 7),
        (4, 4),
        (5, 4),
        (6, 4),
        (7, 7),
        (7, 7),
        (7, 7),
        (8, 7),
        (9, 9),
    ]
    deduplicated = [
        (doc_id, text[:12])
        for doc_id, text in collect_sorted_rows(drop_near_duplicates(rows))
    ]
    assert deduplicated[:4] == [
        (None, "all alone"),
        (4, ""),
        (7, "another text"),
        (7, text[:12]),
    ]
    assert len(deduplicated) == 5


def test_handles_empty_input_and_preserves_extra_columns(docs, assert_columns_pass):
    assert near_duplicate_groups(docs()).count() == 0
    assert_columns_pass(drop_near_duplicates, docs("a text"))


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    codes = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in sample_rows("documents")
    }
    labels = reference_components(codes, 2)
    expected = sorted(
        (doc_id, f"{code:016x}", labels[doc_id]) for doc_id, code in codes.items()
    )
    assert (
        collect_sorted_rows(queries.simhash_components(spark, sample_dir)) == expected
    )

"""Test Merkle trees against a reference implementation, and their use in locating edits."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.merkle import (
    add_merkle_trees,
    edited_range,
    dice_similarity,
    locate_edits,
)
from tests.comparison import collect_sorted_rows

LINES = [f"paragraph {n}" for n in range(60)]


def plain_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(hash_node("paragraph", paragraph))
        if sections[-1][-1][0] in "01" or paragraph in ("", "\r"):
            sections.append([])
    return hash_node(
        "document", " ".join(hash_node("section", " ".join(s)) for s in sections if s)
    )


def test_roots_match_reference_and_differ_for_distinct_texts(docs):
    texts = [
        None,
        "",
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "\na",
        "a ",
        "a\r\n\r\nb",
        "a\nb",
        "b\na",
    ]
    texts.append("\n".join(map(str, range(50_000))))
    roots = [
        root
        for _, root in collect_sorted_rows(
            add_merkle_trees(docs(*texts)), "doc_id", "tree.root"
        )
    ]
    assert roots == list(map(plain_root, texts))
    assert len(set(roots)) == len(texts) - 2


def test_dice_similarity_and_edited_range_match_paragraph_comparison(table):
    rng = random.Random(0)
    pairs = [(LINES, LINES), (["a"] * 5, ["a"] * 9), ([""], ["b"])]
    for _ in range(60):
        start, end = sorted(rng.choices(range(len(LINES)), k=2))
        pairs.append(
            (LINES, LINES[:start] + rng.choices(["", "new"], k=end % 3) + LINES[end:])
        )
    rows = [(n, "\n".join(old), "\n".join(new)) for n, (old, new) in enumerate(pairs)]
    trees_df = add_merkle_trees(table("n int, text string, edited string", *rows))
    tree_cols = F.col("tree"), F.col("other")
    pairs_df = add_merkle_trees(trees_df, "edited", "other").orderBy("n")
    results = pairs_df.select(
        dice_similarity(*tree_cols), edited_range(*tree_cols)
    ).collect()
    for (old, new), (similarity, edit) in zip(pairs, results):
        assert similarity == pytest.approx(
            2 * len({*old} & {*new}) / (len({*old}) + len({*new}))
        )
        start = len(os.path.commonprefix([old, new]))
        suffix_length = len(
            os.path.commonprefix([old[start:][::-1], new[start:][::-1]])
        )
        assert edit == (None if old == new else (start, len(old) - suffix_length))


def test_insertion_changes_only_its_own_section(docs):
    trees_df = add_merkle_trees(docs("\n".join(LINES), "\n".join(["new", *LINES])))
    (_, old), (_, new) = collect_sorted_rows(trees_df, "doc_id", "tree.sections.hash")
    assert len(old) > 4 and len(set(old) - set(new)) <= 1


def test_snapshot_diff_reports_exactly_the_edited_paragraphs(table):
    def make_snapshot(*rows):
        return add_merkle_trees(table("doc_id long, text string", *rows))

    text = "\n".join(LINES)
    edited = "\n".join([*LINES[:5], "new", *LINES[5:40], *LINES[41:]])
    before = make_snapshot(
        (1, text), (1, text), (2, text), (3, "gone"), (4, None), (None, "a")
    )
    after = make_snapshot((1, edited), (2, text), (4, ""), (None, "a"))
    assert collect_sorted_rows(
        locate_edits(before, after), "doc_id", "change", "paragraph"
    ) == [
        (None, "added", 0),
        (None, "removed", 0),
        (1, "added", 5),
        (1, "removed", 40),
        (3, "removed", 0),
    ]


def test_empty_tables_and_extra_columns(docs, assert_columns_pass):
    empty_df = add_merkle_trees(docs())
    assert locate_edits(empty_df, empty_df).count() == 0
    assert_columns_pass(add_merkle_trees, docs("a"), "tree")

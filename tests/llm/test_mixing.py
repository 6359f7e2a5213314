"""Test source targets against iterative reallocation, and sampling against its probabilities."""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.mixing import plan_mix, prose_quality, explode_epochs, word_count
from tests.comparison import assert_matches_sql, collect_sorted_rows

SCHEMA = "doc_id long, source string, size long, quality double"


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, remaining = {}, set(sizes)
    while remaining:
        scale = (budget - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        capped = {
            name
            for name in remaining
            if scale * weights[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | {name: scale * weights[name] for name in remaining}
        targets |= {name: max_epochs * sizes[name] for name in capped}
        remaining -= capped
    return targets


def assert_meets_targets(rows, weights, ratio, max_epochs):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        size = max(row.size or 0, 0)
        sizes[row.source] += size
        sampled_sizes[row.source] += size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], size)
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_expected_targets(
        sizes, dict(zip(names, cycle(weights))), ratio * sizes.total(), max_epochs
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1


@pytest.mark.parametrize("ratio", [0.3, 1.5, 5.0])
def test_sources_meet_targets_using_full_epochs_first(table, ratio):
    sources = ["hot"] * 300 + ["a"] * 5 + ["B"] * 90 + ["é"] * 40 + [None] * 60
    df = table(
        SCHEMA, *((n, name, 1 + n % 17, 1.0 + n % 3) for n, name in enumerate(sources))
    )
    plan = plan_mix(
        df, (3, 1, 2), budget_ratio=ratio, max_epochs=2, quality_col="quality"
    )
    assert_meets_targets(plan.collect(), (3, 1, 2), ratio, 2)


def test_first_sample_probability_is_proportional_to_quality(table):
    df = table(
        SCHEMA, *((n, str(n // 3), 1, (1.0, 3.0, 6.0)[n % 3]) for n in range(9000))
    )
    sampled_df = plan_mix(df, [1], budget=3000, quality_col="quality").filter(
        "copies = 1"
    )
    counts = [
        count for _, count in collect_sorted_rows(sampled_df.groupBy("quality").count())
    ]
    assert sum(counts) == 3000 and counts == pytest.approx([300, 900, 1800], abs=90)


def test_sampling_depends_on_seed_but_not_partitioning(table):
    df = table(SCHEMA, *((n, "a", 5, 1.0) for n in range(200)))
    mix = partial(plan_mix, weights=[1], budget_ratio=0.5)
    assert (
        collect_sorted_rows(mix(df.repartition(7)))
        == collect_sorted_rows(mix(df))
        != collect_sorted_rows(mix(df, seed=1))
    )


def test_named_weights_determine_exploded_epochs(table):
    df = table(SCHEMA, (1, "a", 10, 1.0), (2, None, 10, 1.0), (3, "unnamed", 10, 1.0))
    mixed_df = explode_epochs(plan_mix(df, {"a": 3, None: 1, "absent": 9}, budget=40))
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
    ]


def test_handles_edge_case_rows(table):
    rows = [(None, "copies", 4, None)] * 100 + [
        (1, "empty", None, 1.0),
        (2, "empty", -5, 1.0),
    ]
    qualities = [0.0, -1.0, float("nan"), float("inf"), None, 1.0]
    rows += [(10 + n, "odd", 100, quality) for n, quality in enumerate(qualities)]
    plan = plan_mix(
        table(SCHEMA, *rows), [1], budget_ratio=0.6, quality_col="quality"
    ).collect()
    assert len(plan) == len(rows)
    assert_meets_targets(plan, [1], 0.6, 4)
    assert sorted(row.doc_id for row in plan if row.source == "odd" and row.copies) == [
        13,
        14,
        15,
    ]


def test_word_count_and_prose_quality_handle_edge_case_texts(docs):
    df = docs(None, "", "a\xa0b \x0b c", "#$% 12", "word " * 200_000)
    metrics_df = df.select(
        "doc_id", word_count("text"), F.round(prose_quality("text"), 3)
    )
    assert collect_sorted_rows(metrics_df) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 1),
        (3, 2, 0),
        (4, 200_000, 1),
    ]


def test_empty_tables_and_extra_columns(table, assert_columns_pass):
    mix = partial(plan_mix, weights=[1])
    assert mix(table(SCHEMA)).count() == 0
    assert_columns_pass(
        mix, table(SCHEMA, (1, "a", 3, 1.0)), "source_size", "target", "copies"
    )


def test_report_meets_source_targets(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir)
    assert_meets_targets(report.collect(), (3, 1, 2), 1.5, 2)
    sizes_df = report.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes_df, queries_sql.DOCUMENT_AND_SOURCE_SIZES, sample_dir)


def test_document_is_sampled_once_budget_exceeds_its_midpoint(table):
    df = table(SCHEMA, *((n, "a", 10, 1.0 + n % 5) for n in range(400)))

    def sample_ids(budget):
        return set(
            collect_sorted_rows(
                plan_mix(df, [1], budget=budget).filter("copies = 1"), "doc_id"
            )
        )

    smaller_sample = sample_ids(2005)
    larger_sample = sample_ids(2006)
    assert smaller_sample < larger_sample and (
        len(sample_ids(5)),
        len(smaller_sample),
        len(larger_sample),
    ) == (0, 200, 201)


def test_physical_plan_has_no_shuffle_or_sort(table):
    plan = plan_mix(
        table(SCHEMA, *((n, "a", 5, 1.0) for n in range(50))), [1], budget_ratio=0.5
    )
    physical_plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "partitioning" not in physical_plan and "Sort" not in physical_plan

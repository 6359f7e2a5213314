"""Test time series analysis, statistics, sampling and the report jobs."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.operators import statistics
from shelfcast.operators.ordering import sample_n
from shelfcast.plans import assortment
from shelfcast.plans.quality import run_quality_report
from shelfcast.plans.rollups import sales_measures
from shelfcast.queries import exploration, exploration_sql, quality, quality_sql, steps
from shelfcast.queries.cleaning_sql import CLEAN_SALES_KEEP_RETURNS, TYPED_SALES
from shelfcast.sources.sinks import SUPERSEDED_DIR
from tests.comparison import assert_matches_sql, connect_duckdb, collect_sorted_rows


@pytest.fixture
def series(table):
    def build_series(**values_by_key):
        rows = [
            (key, t, x) for key, xs in values_by_key.items() for t, x in enumerate(xs)
        ]
        return table("key string, position int, x double", *rows)

    return build_series


def collect_column(df, column, order_by="position"):
    return [value for *_, value in collect_sorted_rows(df, "key", order_by, column)]


def test_correlation_and_slope_are_null_when_column_is_constant_in_complete_pairs(
    table,
):
    df = table(
        "x double, y double", *((0.1, y) for y in range(30)), (5.0, None)
    ).repartition(4)
    assert collect_sorted_rows(statistics.correlation_matrix(df, ["x", "y"])) == [
        ("x", "x", 1),
        ("x", "y", None),
        ("y", "x", None),
        ("y", "y", 1),
    ]
    assert collect_sorted_rows(statistics.linear_fit(df, "x", "y")) == [
        (30, None, None)
    ]


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(40_000).selectExpr("int(id % 40) AS block", "id div 40 AS item")
    sampled_rows = collect_sorted_rows(sample_n(df, df.columns))
    assert len(set(sampled_rows)) == 5000
    assert collect_sorted_rows(sample_n(df.repartition(7), df.columns)) == sampled_rows
    assert collect_sorted_rows(sample_n(df, df.columns, seed=1)) != sampled_rows
    for values, cardinality in zip(zip(*sampled_rows), (40, 1000)):
        ecdf = np.cumsum(np.bincount(values, minlength=cardinality)) / 5000
        np.testing.assert_allclose(
            ecdf, np.arange(1, cardinality + 1) / cardinality, atol=0.03
        )


def test_sampling_preserves_row_values(spark, sample_dir, awkward_dir):
    full_sample_df = exploration.price_volume_sample(spark, awkward_dir)
    assert_matches_sql(
        full_sample_df, exploration_sql.ITEM_MONTH_PRICE_VOLUME, awkward_dir
    )
    sampled_rows = set(collect_sorted_rows(steps.sample_n(spark, sample_dir)))
    assert len(sampled_rows) == 5000 and sampled_rows < set(
        connect_duckdb(sample_dir).sql(TYPED_SALES).fetchall()
    )


def test_wide_matrix_matches_long_format(awkward):
    measures_df = sales_measures(awkward.sales)
    wide_df = assortment.category_shop_matrix(measures_df, awkward.dimensions)
    cells = [
        (category, shop, units)
        for category, *row in wide_df.collect()
        for shop, units in zip(wide_df.columns[1:], row)
    ]
    assert sorted(cells) == collect_sorted_rows(
        assortment.category_shop_pivot(measures_df, awkward.dimensions)
    )


def test_exploration_reports_match_reference_sql_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        exploration.exploration_report(spark, awkward_dir, tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == {
        *exploration_sql.REPORTS,
        SUPERSEDED_DIR,
    }
    for name, query in exploration_sql.REPORTS.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), query, awkward_dir)


def test_max_returns_is_zero_for_sales_without_returns(raw_sales, dimensions, tmp_path):
    raw_df = raw_sales(*[("1.2.2013", 1, 5, 1, 9.0, 1.0)] * 3)
    summary_df = run_quality_report(raw_df, dimensions, tmp_path)
    assert collect_sorted_rows(
        summary_df, "duplicate_rows", "repaired_rows", "max_returns"
    ) == [(2, 1, 0)]


def test_quality_reports_match_reference_sql(spark, awkward_dir, tmp_path):
    quality.data_quality_report(spark, awkward_dir, tmp_path)
    reference_queries = {
        "null_counts": quality_sql.NULL_COUNTS,
        "rows_with_nulls": quality_sql.ROWS_WITH_NULLS,
        "duplicate_rows": quality_sql.DUPLICATE_ROWS,
        "box_stats": quality_sql.BOX_STATS,
        "extreme_rows": quality_sql.ROWS_AT_MAX,
        "returns": f'FROM ({CLEAN_SALES_KEEP_RETURNS}) WHERE "returns" > 0',
    }
    for name, query in reference_queries.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), query, awkward_dir)

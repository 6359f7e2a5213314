"""Tests that disk usage and per-task memory stay bounded as the sales and catalog tables grow."""

from __future__ import annotations

import gzip
import importlib
import math
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast import Dimensions
from shelfcast.columns import BLOCK, MONTH_UNITS, lag_name, median_name
from shelfcast.config import FeatureConfig
from shelfcast.operators import axes, profiling, shaping
from shelfcast.operators.dense_grid import count_cells
from shelfcast.plans.cleaning import clean_sales, clean_sales_keep_returns, repair_sales
from shelfcast.plans.dense_features import (
    DenseHistory,
    build_dense_history,
    build_dense_grid,
    run_dense_features,
)
from shelfcast.plans.incremental import FeatureStore
from shelfcast.queries import (
    cleaning,
    cleaning_sql,
    dense_sql,
    features,
    features_sql,
    forecasts,
)
from shelfcast.queries.catalog import available_queries
from tests.comparison import assert_matches_sql, assert_same_rows, count_written_rows
from tests.test_scaling import get_final_plan

SEVEN_PARTITIONS_PATTERN = r"hashpartitioning\(.*shop_id.*, 7\), REPARTITION_BY_NUM"


@pytest.fixture
def plans(spark):
    """Return a function that lists the physical plans executed since the test started."""

    def get_status_store():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore()

    def get_executed_plans():
        executions = map(get_status_store().execution, range(start_id, start_id + 100))
        return [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]

    spark.range(1).count()
    start_id = get_status_store().executionsList().last().executionId() + 1
    return get_executed_plans


@pytest.fixture
def large_catalog(awkward, set_conf):
    """Simulate a large item catalog by broadcasting only the category and shop dimensions."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Dimensions(
        awkward.items, F.broadcast(awkward.categories), F.broadcast(awkward.shops)
    )


def test_csv_feature_table_is_compressed(spark, awkward_dir, tmp_path):
    features.build_features_legacy(spark, awkward_dir, tmp_path)
    compressed = [file.read_bytes() for file in (tmp_path / "features").glob("part-*")]
    decompressed = list(map(gzip.decompress, compressed))
    assert all(
        content.startswith(b"shop_id,item_id,date_block_num,")
        for content in decompressed
    )
    assert 5 * sum(map(len, compressed)) < sum(map(len, decompressed))


@pytest.mark.parametrize(
    "listed_values", [512, 2], ids=["listed shops", "stored shops"]
)
def test_history_does_not_materialize_inactive_cells(
    raw_sales, tmp_path, monkeypatch, listed_values
):
    monkeypatch.setattr(axes, "MAX_LISTED_VALUES", listed_values)
    regular_sales = [("", block, 7, 1, 5.0 + block % 3, 2.0) for block in range(14)]
    sparse_sales = [("", n, n, 1 + n % 2, 9.0 + n % 5, n % 4 - 1.0) for n in range(20)]
    daily_df = raw_sales(*regular_sales, *sparse_sales)
    config = FeatureConfig(lags=(4,), windows=(2,))
    history = DenseHistory.save(daily_df, tmp_path, config)
    expected_df = build_dense_history(build_dense_grid(daily_df), config)
    assert_same_rows(history.cells.select(*expected_df.columns), expected_df)
    assert 4 * count_written_rows(tmp_path) < 20 * 20 * 2


def test_training_cells_are_never_shuffled_or_sorted(
    awkward, large_catalog, tmp_path, plans
):
    run_dense_features(repair_sales(awkward.sales), large_catalog, tmp_path)
    after_explode, before_explode = plans()[-1].split("Generate", 1)
    assert "WriteFiles" in after_explode and "SortMergeJoin" in before_explode
    assert not re.search(r"\bExchange|Sort", after_explode)


def count_write_tasks(output_dir):
    return len({file.name.split("-")[1] for file in output_dir.rglob("part-*")})


def test_feature_store_sorts_in_small_partitions_and_reads_without_shuffle(
    spark, awkward, large_catalog, tmp_path, monkeypatch, plans
):
    monkeypatch.setattr(shaping, "_SORTED_ROWS_PER_TASK", 200)
    store = FeatureStore(spark, tmp_path)
    store.create(clean_sales(awkward.sales), large_catalog)
    assert count_write_tasks(tmp_path / "features") > shaping.get_max_partitions(spark)
    assert_matches_sql(store.read(), features_sql.BUILD_FEATURES, awkward.folder)
    assert not re.search(r"\bExchange|Sort", plans()[-1])

    monkeypatch.setattr("shelfcast.plans.incremental.MAX_BROADCAST_ITEMS", 1)
    assert_matches_sql(store.read(), features_sql.BUILD_FEATURES, awkward.folder)
    assert "Broadcast" not in plans()[-1]


@pytest.fixture
def large_sales(awkward_dir, monkeypatch):
    """Return the data directory, with bytes per task lowered so its sales need seven tasks."""
    size_bytes = Path(awkward_dir, "sales_train.parquet").stat().st_size
    monkeypatch.setattr(shaping, "_INPUT_BYTES_PER_TASK", math.ceil(size_bytes / 7))
    return awkward_dir


@pytest.mark.parametrize(
    "name",
    [
        "repeated_sale_keys",
        "checkpoint_table",
        "dense_grid",
        "dense_history_features",
        "dense_price_features",
        "dedup_by_key",
        "monthly_sales",
        "clean_sales_keep_returns",
        "data_quality_report",
        "duplicate_rows",
        "merge_duplicate_sales",
        "latest_item_state",
        "daily_sales",
        "undefined_log_counts",
        "cleaning_variants_compared",
    ],
)
def test_large_sales_are_grouped_in_bounded_partitions(spark, large_sales, plans, name):
    query = available_queries()[name]
    expected_sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper()
    )
    assert_matches_sql(query(spark, large_sales), expected_sql, large_sales)
    assert re.search(SEVEN_PARTITIONS_PATTERN, "".join(plans()))


def test_lag_forecast_cleans_large_sales_in_bounded_partitions(
    spark, large_sales, plans
):
    forecasts.linear_lag_forecast(spark, large_sales)
    assert re.search(SEVEN_PARTITIONS_PATTERN, plans()[0])


def test_training_examples_are_counted_without_expanding_inactive_cells(
    awkward, tmp_path
):
    daily_df = repair_sales(awkward.sales)
    group_cols = [BLOCK, MONTH_UNITS, lag_name(12), median_name(6)]
    history = DenseHistory.save(daily_df, tmp_path)
    expected_df = (
        build_dense_history(build_dense_grid(daily_df)).groupBy(*group_cols).count()
    )
    assert_same_rows(
        count_cells(history.runs, history.own_columns, group_cols), expected_df
    )


def test_cleaning_variant_comparison_shuffles_each_side_once(spark, large_sales):
    plan = get_final_plan(cleaning.cleaning_variants_compared(spark, large_sales))
    assert re.findall(r"Exchange hashpartitioning\(date#.*, (\d+)\)", plan) == [
        "7",
        "7",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "dense_grid",
        "dense_history_features",
        "dense_price_features",
        "latest_item_state",
    ],
)
def test_partition_count_scales_with_monthly_row_count(
    spark, awkward, monkeypatch, plans, name
):
    row_count = build_dense_grid(repair_sales(awkward.sales)).monthly.count()
    num_partitions = 3 * shaping.get_max_partitions(spark)
    monkeypatch.setattr(
        shaping, "_SORTED_ROWS_PER_TASK", row_count / (num_partitions - 0.5)
    )
    result_df = available_queries()[name](spark, awkward.folder)
    assert_matches_sql(result_df, getattr(dense_sql, name.upper()), awkward.folder)
    assert re.search(rf"hashpartitioning\(item_id#\w+, {num_partitions}\)", plans()[-1])


def test_large_catalog_uses_shuffled_hash_join_without_sorting(
    awkward, large_catalog, plans
):
    enriched_df = clean_sales_keep_returns(awkward.sales, large_catalog)
    assert_matches_sql(
        enriched_df, cleaning_sql.CLEAN_SALES_KEEP_RETURNS, awkward.folder
    )
    assert "ShuffledHashJoin" in plans()[-1] and "Sort" not in plans()[-1]


def test_hash_join_hint_is_skipped_for_small_and_oversized_catalogs(
    awkward, set_conf, monkeypatch
):
    assert shaping.hint_hash_join(awkward.items) is awkward.items
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(shaping, "_HASHED_BYTES_PER_TASK", 1)
    assert shaping.hint_hash_join(awkward.items) is awkward.items


def test_duplicate_detection_uses_bounded_partitions(spark, large_sales, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(available_queries()["duplicate_rows"](spark, large_sales))
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)) == {"7"}


def test_duplicate_detection_matches_nulls_nans_and_signed_zeros(table):
    values = [None, None, math.nan, math.nan, 0.0, -0.0, 1.0]
    duplicates_df = profiling.duplicate_rows(
        table("line_no long, x double", *enumerate(values))
    )
    assert dict(duplicates_df.select("line_no", "first_line_no").collect()) == {
        1: 0,
        3: 2,
        5: 4,
    }

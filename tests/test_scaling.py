"""Check that query plans scale to large and skewed datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, joins
from shelfcast.operators.ordering import with_row_position
from shelfcast.plans.delivered_files import read_lines
from shelfcast.queries import dense, exploration, features, features_sql
from shelfcast.queries.catalog import available_queries
from shelfcast.sources.tables import SALES_FILES
from tests.comparison import assert_matches_sql, collect_sorted_rows

ROWS = 60_000


def get_final_plan(df):
    """Execute the query and return its final physical plan, with the last operator first."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, set_conf):
    """Return rows where a third share one key, with auto-broadcast and AQE coalescing disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "id AS line_no", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_features",
        "dense_history_features",
        "category_shop_pivot",
        "assortment_gap",
    ],
)
def test_grid_queries_avoid_nested_loop_joins_and_python_udfs(spark, awkward_dir, name):
    plan = get_final_plan(available_queries()[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [features.build_features, dense.dense_history_features, dense.dense_price_features],
)
def test_exploded_rows_are_not_shuffled_or_sorted(spark, awkward_dir, set_conf, query):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    after_explode, _ = get_final_plan(query(spark, awkward_dir)).rsplit(
        "Generate explode", 1
    )
    assert not re.search(r"Exchange|Sort \[|Join|Window", after_explode)


def test_features_match_sql_with_broadcast_disabled(spark, awkward_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    features_df = features.build_features(spark, awkward_dir)
    assert "Broadcast" not in get_final_plan(features_df)
    assert_matches_sql(features_df, features_sql.BUILD_FEATURES, awkward_dir)


def test_item_arrays_stay_in_one_codegen_stage_to_avoid_copies(spark, awkward_dir):
    plan = get_final_plan(dense.dense_history_features(spark, awkward_dir))
    after_explode = plan[: plan.rindex("Generate explode")].splitlines()
    stages = [
        re.search(r"\*\(\d+\)|$", line)[0]
        for line in after_explode
        if "_units#" in line
    ]
    assert len(set(stages)) == 1 and all(stages)


def test_reports_prune_unused_columns(spark, awkward_dir):
    plan = get_final_plan(exploration.top_categories(spark, awkward_dir))
    assert "ReadSchema: struct<item_id:bigint,item_cnt_day:double>" in plan


def test_dates_are_parsed_once_and_other_filters_are_pushed_down(awkward):
    parsed_df = cleaning.filter_year_range(cleaning.parse_dates(awkward.sales))
    plan = get_final_plan(cleaning.filter_positive(parsed_df))
    assert plan.count("try_cast(") == plan.count("concat_ws(") == 1
    assert "GreaterThan(item_price,0.0)" in plan


def test_dedup_uses_partial_aggregation_before_shuffle(skewed):
    plan = get_final_plan(
        cleaning.dedup_by_key(skewed.selectExpr("*", "-line_no AS x"), ["key"])
    )
    assert plan.index("Exchange") < plan.index("partial_min_by") and "Sort" not in plan


def test_group_aggregate_join_splits_skewed_groups(skewed):
    aggregates = [F.min("line_no").alias("first")]
    joined_df = joins.join_group_aggregates(
        skewed, ["key"], aggregates, rows_per_piece=500
    )
    assert "ReusedExchange" in get_final_plan(joined_df)
    assert joined_df.where("first = key").count() == joined_df.count() == ROWS
    assert largest_partition_fraction(joined_df) < 0.12


def test_group_aggregate_join_handles_groups_beyond_broadcast_limit(
    skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SPLIT_GROUPS", 2)
    df = skewed.withColumn("key", F.nullif(F.col("line_no") % 5, F.lit(0)))
    aggregates = [F.count("*").alias("size")]
    joined_df = joins.join_group_aggregates(df, ["key"], aggregates, rows_per_piece=500)
    assert collect_sorted_rows(joined_df.groupBy("size").count()) == [(ROWS / 5, ROWS)]


def test_aggregate_lookup_uses_aqe_skew_join(skewed, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined_df = joins.lookup_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)


def test_row_numbering_spreads_skewed_key_across_partitions(skewed):
    numbered_df = with_row_position(skewed, [F.desc("key"), "line_no"])
    expected = sorted(collect_sorted_rows(skewed), key=lambda row: (-row[1], row[0]))
    assert collect_sorted_rows(numbered_df) == [
        (i, *row) for i, row in enumerate(expected)
    ]
    ranges_df = skewed.sparkSession.read.parquet(*numbered_df.inputFiles())
    assert (
        ranges_df.groupBy("_range").count().agg(F.max("count")).first()[0] < 0.12 * ROWS
    )


def test_large_file_is_parsed_in_parallel(skewed, table):
    header = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"
    files_df = table(
        SALES_FILES.schema, (1, "a.csv", header + "\n1.2.2013,1,5,7,9.5,1" * ROWS)
    )
    assert largest_partition_fraction(read_lines(files_df)) < 0.2

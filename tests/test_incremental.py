"""Tests that incremental updates give the same result when batched, replayed or interrupted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, UPLOAD_LINE
from shelfcast.plans.cleaning import clean_sales, clean_sales_legacy
from shelfcast.plans.features import build_features
from shelfcast.plans.incremental import DailySalesStore, FeatureStore, MonthlySalesStore
from shelfcast.queries import features, features_sql, incremental, incremental_sql
from shelfcast.sources.csv_files import scan_csv
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    count_written_rows,
)


def test_merge_uploads_handles_overlapping_batches(spark, awkward, tmp_path):
    store = DailySalesStore(spark, tmp_path / "daily")
    store.create(clean_sales_legacy(awkward.sales))
    first_batch_df = awkward.uploads.filter(F.col(UPLOAD_LINE) < 30_000_000)
    for batch_df in (first_batch_df, awkward.uploads, awkward.uploads):
        store.merge_uploads(batch_df, tmp_path / "unusable")
    assert_matches_sql(
        store.read(), incremental_sql.MERGE_UPLOADS_INTO_SALES, awkward.folder
    )

    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unusable"), UPLOAD_LINE, "reason"
    )
    assert len(dict(rejected_rows)) == len(rejected_rows)
    reasons = {
        "unreadable date",
        "unreadable item_price",
        "negative_or_missing",
        "outside_years",
    }
    assert reasons <= set(dict(rejected_rows).values())


def test_overlapping_upserts_do_not_double_count(spark, awkward_dir, tmp_path):
    daily_df = incremental.merge_uploads_into_sales(spark, awkward_dir)
    line_no = F.col(UPLOAD_LINE)
    late_df = daily_df.filter(line_no.isNotNull())
    store = MonthlySalesStore(spark, tmp_path)
    store.create(daily_df.filter(line_no.isNull()))
    for batch_df in (
        late_df.filter(line_no % 2 == 0),
        late_df.union(late_df),
        late_df.filter(line_no % 3 == 0),
    ):
        store.upsert(batch_df)
    assert_matches_sql(store.read(), incremental_sql.MONTHLY_SALES_UPSERT, awkward_dir)
    assert set(collect_sorted_rows(store.read(), "origin")) == {
        ("stored",),
        ("inserted",),
        ("updated",),
    }


def test_small_upserts_write_only_deltas_until_compaction(spark, table, tmp_path):
    def make_daily_sales(*item_ids):
        schema = f"shop_id int, item_id int, {BLOCK} int, item_cnt_day double, item_price double"
        return table(
            f"{schema}, {UPLOAD_LINE} long", *((5, n, 0, 1.0, 9.0, n) for n in item_ids)
        )

    store = MonthlySalesStore(spark, tmp_path)
    store.create(make_daily_sales(*range(400)))
    for item_id in range(4):
        store.upsert(make_daily_sales(item_id))
    assert count_written_rows(tmp_path) == 400 + 4
    for _ in range(2):
        store.upsert(make_daily_sales(*range(150)))
        assert count_written_rows(tmp_path) == 2 * 400 + 150
        assert collect_sorted_rows(store.read().groupBy("day_count").count()) == [
            (1, 250),
            (2, 150),
        ]


def test_refresh_preserves_earlier_blocks_and_supports_backfill(
    spark, awkward, tmp_path
):
    daily_df = clean_sales(awkward.sales)
    block = F.col(BLOCK)
    store = FeatureStore(spark, tmp_path)
    store.create(daily_df.filter((block < 32) & (block != 3)), awkward.dimensions)
    initial_files = set(store.features.read().inputFiles())
    for batch_filter in (block == 32, block > 32):
        store.refresh(daily_df.filter(batch_filter), awkward.dimensions)
    assert initial_files < set(store.features.read().inputFiles())
    assert count_written_rows(tmp_path / "features") == store.read().count()
    assert_same_rows(
        store.read(), build_features(daily_df.filter(block != 3), awkward.dimensions)
    )

    store.refresh(daily_df.filter(block == 3), awkward.dimensions)
    assert_matches_sql(store.read(), features_sql.BUILD_FEATURES, awkward.folder)


def test_interrupted_refresh_leaves_table_consistent(
    spark, awkward, tmp_path, monkeypatch
):
    daily_df = clean_sales(awkward.sales)
    block = F.col(BLOCK)
    store = FeatureStore(spark, tmp_path)
    store.create(daily_df.filter(block < 30), awkward.dimensions)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.features, "replace", raise_interrupted)
        store.refresh(daily_df.filter(block == 30), awkward.dimensions)
    assert_same_rows(
        store.read(), build_features(daily_df.filter(block < 30), awkward.dimensions)
    )

    # The next refresh also recovers the interrupted batch.
    for _ in range(2):
        FeatureStore(spark, tmp_path).refresh(
            daily_df.filter(block > 30), awkward.dimensions
        )
        assert_matches_sql(store.read(), features_sql.BUILD_FEATURES, awkward.folder)


@pytest.mark.parametrize(
    "newest_block", [-9, 999], ids=["nothing stored", "nothing new"]
)
def test_refresh_handles_empty_store_or_empty_batch(spark, awkward_dir, newest_block):
    refreshed_df = incremental.features_monthly_refresh(
        spark, awkward_dir, newest_block=newest_block
    )
    assert_matches_sql(refreshed_df, features_sql.BUILD_FEATURES, awkward_dir)


def test_csv_feature_table_round_trips(spark, awkward_dir, tmp_path):
    df = features.build_features_legacy(spark, awkward_dir, tmp_path)
    assert collect_sorted_rows(
        scan_csv(spark, tmp_path / "features", df.schema)
    ) == collect_sorted_rows(df)

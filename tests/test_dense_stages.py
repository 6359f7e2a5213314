"""Test the repair, dense history and scoring stages, including resuming from checkpoints."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import CleaningConfig
from shelfcast.cli import main
from shelfcast.columns import BLOCK, lag_name, median_name
from shelfcast.operators.scoring import latest_item_state
from shelfcast.plans.cleaning import repair_sales
from shelfcast.plans.dense_features import (
    DenseHistory,
    build_dense_features,
    build_scoring_features,
    run_dense_features,
)
from shelfcast.queries import dense_sql
from shelfcast.sources import tables
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def history(awkward, tmp_path_factory):
    return DenseHistory.save(
        repair_sales(awkward.sales), tmp_path_factory.mktemp("dense")
    )


def test_builds_training_features_without_saving_history(awkward):
    features_df = build_dense_features(repair_sales(awkward.sales), awkward.dimensions)
    assert_matches_sql(features_df, dense_sql.BUILD_DENSE_FEATURES, awkward.folder)


def test_scoring_features_match_hand_computed_values(
    table, raw_sales, dimensions, tmp_path
):
    sales = [(0, 57, 49_999.98, 2.0), (2, 57, 49_999.99, 5.0), (4, 57, 49_999.97, 1.0)]
    sales.append((5, 5, 1.0, 9.0))
    daily_df = raw_sales(
        *(("", block, shop, 1, price, units) for block, shop, price, units in sales)
    )
    schema = "shop_id bigint, item_id bigint, `note 1.` string, season double"
    pairs_df = table(
        schema, (57, 1, "known", 0.1), (9, 1, "new shop", 0.1), (57, 2, "new item", 0.1)
    )
    features_df = build_scoring_features(
        pairs_df, DenseHistory.save(daily_df, tmp_path), dimensions, period=5
    )

    window_columns = [lag_name(1), lag_name(2), lag_name(3), median_name(3)]
    price_columns = ["item_price", "item_max_price", "price_range"]
    expected_prices = np.float32([49_999.97, 49_999.99, 49_999.99 - 49_999.97]).tolist()
    assert collect_sorted_rows(
        features_df,
        "`note 1.`",
        "given_season",
        "season",
        *window_columns,
        *price_columns,
    ) == [
        ("known", 0.1, "Лето", 1, 0, 5, 3, *expected_prices),
        ("new item", 0.1, "Лето", 0, 0, 0, 0, None, None, None),
        ("new shop", 0.1, "Лето", 0, 0, 0, 0, *expected_prices),
    ]


@pytest.mark.parametrize("period", [-5, 0, 18, 1000])
def test_item_state_from_single_block_matches_full_history(history, period):
    assert_same_rows(
        history.item_state(period), latest_item_state(history.cells, period)
    )


def test_scoring_prunes_unused_block_partitions(awkward, history, capsys):
    build_scoring_features(awkward.scoring_pairs, history, awkward.dimensions).explain(
        "formatted"
    )
    filters = re.findall(r"PartitionFilters: \[(.*)\]", capsys.readouterr().out)
    blocks = sorted(re.findall(r"(?<![#\d])\d+", condition) for condition in filters)
    assert blocks == [["22", "28", "29", "30", "31", "32", "33"], ["33"]]


def test_reuses_checkpoint_only_when_complete_and_input_unchanged(awkward, tmp_path):
    def save_history(sales_df, **config_options):
        DenseHistory.save(
            repair_sales(sales_df, CleaningConfig(**config_options)), tmp_path
        )
        return set((tmp_path / "history").rglob("part-*"))

    subset_files = save_history(awkward.sales.filter(F.col(BLOCK) < 12))
    features_df = run_dense_features(
        repair_sales(awkward.sales), awkward.dimensions, tmp_path
    )
    assert_matches_sql(features_df, dense_sql.BUILD_DENSE_FEATURES, awkward.folder)
    checkpoint_files = set((tmp_path / "history").rglob("part-*"))
    assert not checkpoint_files & subset_files
    assert (
        save_history(tables.Tables(awkward.spark.newSession(), awkward.folder).sales)
        == checkpoint_files
    )

    (tmp_path / "history" / "_COMPLETE").unlink()
    rebuilt_files = save_history(awkward.sales)
    assert not rebuilt_files & checkpoint_files
    assert not save_history(awkward.sales, price_cap=100) & rebuilt_files


def test_stages_run_separately_and_propagate_pair_ids_to_submission(
    spark, awkward_dir, tmp_path, caplog
):
    no_sales_dir = tmp_path / "labels"
    no_sales_dir.mkdir()
    for spec in (tables.ITEMS, tables.CATEGORIES, tables.SHOPS):
        rows = made_up.generate_edge_case_tables()[spec]
        made_up.write_table(no_sales_dir / f"{spec.name}.parquet", spec, rows)
    (no_sales_dir / "test.csv").write_text(
        "ID,shop_id,item_id,note\n900,57,7,007\n17,58,7,\n"
    )

    def run_stage(name, data_dir, output_name, *options):
        return main(
            [
                "dense-stages",
                str(data_dir),
                f"{tmp_path}/{output_name}",
                "--stage",
                name,
                *options,
            ]
        )

    assert (
        run_stage("dense", no_sales_dir, "first")
        == run_stage("scoring", no_sales_dir, "first")
        == 1
    )
    assert "no complete table" in caplog.text
    assert run_stage("repaired", awkward_dir, "first") == 0
    assert (
        run_stage("dense", no_sales_dir, "second", "--from", f"{tmp_path}/first") == 0
    )
    assert run_stage("scoring", no_sales_dir, "second", "--period", "20") == 0
    scoring_df = spark.read.parquet(f"{tmp_path}/second/scoring")
    assert collect_sorted_rows(scoring_df, "pair_id", "note", BLOCK) == [
        (17, None, 20),
        (900, "007", 20),
    ]

    options = [
        "--dense-dir",
        f"{tmp_path}/second/dense",
        "--output",
        f"{tmp_path}/third",
    ]
    assert main(["query", "forecast_submission", str(no_sales_dir), *options]) == 0
    submission_df = spark.read.csv(f"{tmp_path}/third/submission", header=True)
    assert collect_sorted_rows(submission_df, "ID", "shop_id") == [
        ("17", "58"),
        ("900", "57"),
    ]

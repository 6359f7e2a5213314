"""Tests that fitted models match NumPy, beat the naive baseline and do not leak future data."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, PANEL_KEY, lag_name
from shelfcast.config import DUPLICATE_SHOP_IDS
from shelfcast.operators.aggregates import monthly_sales
from shelfcast.operators.statistics import LinearModel, fit_least_squares, fit_robust
from shelfcast.plans import demand
from shelfcast.plans.cleaning import clean_sales
from shelfcast.plans.dense_features import build_scoring_features
from shelfcast.queries import features_sql, forecasts
from shelfcast.queries.dense import load_or_build_history
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import scan_csv
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import materialize
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

LAGS = (1, 2, 3, 12)


def compute_rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def monthly(spark, sample_dir):
    return materialize(
        monthly_sales(clean_sales(Tables(spark, sample_dir).sales)), "monthly"
    )


@pytest.mark.parametrize("count", [1, 2, 200])
def test_least_squares_returns_minimum_norm_solution(table, count):
    a, b, noise = np.random.default_rng(count).normal(size=(3, count))
    features = np.column_stack([a, 1000 * b, 2 * a + 1, 0 * a])
    target = 3 + a - b + noise
    rows = np.column_stack([features, target]).tolist()
    df = table("a double, b double, c double, d double, y double", *rows)
    model = fit_least_squares(df, "abcd", "y")
    expected = np.linalg.lstsq(np.column_stack([np.ones(count), features]), target)[0]
    np.testing.assert_allclose(
        [model.intercept, *model.weights.values()], expected, atol=1e-8
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_lag_forecasts_match_reference_implementation(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    conn = connect_duckdb(data_dir)
    history = {}
    grid = sorted(conn.sql(features_sql.ACTIVE_PAIR_GRID).fetchall())
    for shop, item, block, units, _ in grid:
        if block < 34:
            history.setdefault((shop, item), {})[block] = units
    series = [list(units_by_block.values()) for units_by_block in history.values()]
    design_matrix = [
        [1, *(units[t - k] if t >= k else 0 for k in LAGS)]
        for units in series
        for t in range(len(units))
    ]
    weights = np.linalg.lstsq(np.array(design_matrix), np.concatenate(series))[0]

    pairs = conn.sql("FROM scoring_pairs ORDER BY pair_id").fetchall()
    expected = []
    for pair_id, shop, item in pairs:
        units_by_block = dict(
            history.get((DUPLICATE_SHOP_IDS.get(shop, shop), item), {})
        )
        for block in range(34, 46):
            units_by_block[block] = weights @ [
                1,
                *(units_by_block.get(block - k, 0) for k in LAGS),
            ]
            expected.append((pair_id, block, units_by_block[block]))

    recursive_forecast = collect_sorted_rows(
        forecasts.recursive_lag_forecast(spark, data_dir)
    )
    np.testing.assert_allclose(recursive_forecast, expected, rtol=1e-9)
    one_step_forecast = collect_sorted_rows(
        forecasts.linear_lag_forecast(spark, data_dir, tmp_path)
    )
    assert [row[:3] for row in one_step_forecast] == pairs
    np.testing.assert_allclose(
        [row[3] for row in one_step_forecast], np.array(expected)[::12, 2], rtol=1e-9
    )
    saved_model = LinearModel.load(spark, f"{tmp_path}/coefficients")
    np.testing.assert_allclose(
        [saved_model.intercept, *saved_model.weights.values()], weights, rtol=1e-9
    )


def test_holdout_model_beats_mean_and_naive_baselines(spark, sample_dir, tmp_path):
    holdout_pdf = forecasts.forecast_holdout(spark, sample_dir, tmp_path).toPandas()
    rmse = compute_rmse(holdout_pdf.predicted - holdout_pdf.actual)
    assert holdout_pdf.predicted.min() >= 0
    assert rmse < holdout_pdf.actual.std(ddof=0)
    assert rmse < 0.95 * compute_rmse(holdout_pdf.naive - holdout_pdf.actual)
    seasonal_factors = demand.DemandModel.load(
        spark, f"{tmp_path}/model"
    ).season.factors
    assert max(seasonal_factors, key=seasonal_factors.get) == 12


def test_holdout_covers_last_six_months_excluding_first_row_per_pair(
    spark, awkward_dir
):
    expected_sql = f"""
    SELECT shop_id, item_id, date_block_num, item_cnt_month AS actual,
           lag(item_cnt_month) OVER pair AS naive, true AS usable
    FROM ({features_sql.ACTIVE_PAIR_GRID}) {features_sql.PAIR_WINDOW}
    QUALIFY naive IS NOT NULL AND date_block_num BETWEEN 28 AND 33
    """
    holdout_df = forecasts.forecast_holdout(spark, awkward_dir)
    flagged_df = holdout_df.withColumn(
        "usable", F.col("predicted").between(0, 1e6)
    ).drop("predicted")
    assert_matches_sql(flagged_df, expected_sql, awkward_dir)


def test_predictions_do_not_leak_current_or_future_sales(monthly, tmp_path):
    def collect_predictions(sales_df):
        holdout_df = demand.run_holdout(sales_df, tmp_path).where(F.col(BLOCK) <= 30)
        return collect_sorted_rows(holdout_df, *PANEL_KEY, "predicted")

    future_df = monthly.where(F.col(BLOCK) >= 30).withColumn(
        "item_cnt_month", F.lit(50.0)
    )
    new_shops_df = future_df.withColumn("shop_id", F.col("shop_id") + 1000)
    perturbed_df = monthly.where(F.col(BLOCK) < 30).union(future_df).union(new_shops_df)
    assert collect_predictions(perturbed_df.repartition(5)) == collect_predictions(
        monthly
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    return tables, load_or_build_history(tables)


def test_submission_model_beats_baselines_in_unclipped_six_month_backtest(sample):
    tables, history = sample

    def backtest_period(period):
        cells_df = history.cells.where(F.col(BLOCK) == period)
        pairs_df = cells_df.selectExpr("shop_id", "item_id", "item_cnt_month AS actual")
        model = demand.fit_dense_model(history, period)
        scored_df = demand.score_pairs(
            model, pairs_df, history, tables.dimensions, period
        )
        return scored_df.select("actual", "predicted", lag_name(1)).collect()

    results = run_concurrently(
        tables.spark, *(partial(backtest_period, period) for period in range(28, 34))
    )
    actual, predicted, naive = np.concatenate(results).T
    assert compute_rmse(predicted - actual) < min(
        actual.std(), compute_rmse(naive - actual)
    )


def test_submission_uses_scoring_features(sample, tmp_path):
    tables, history = sample
    pairs_df = tables.scoring_pairs.where(~F.col("shop_id").isin(*DUPLICATE_SHOP_IDS))
    demand.run_submission(history, pairs_df, tables.dimensions, tmp_path)
    expected_df = build_scoring_features(pairs_df, history, tables.dimensions).drop(
        "pair_id"
    )
    assert_same_rows(
        tables.spark.read.parquet(f"{tmp_path}/scored")[expected_df.columns],
        expected_df,
    )


def test_robust_fit_tolerates_target_and_feature_outliers(table):
    rows = [(float(x), 2.0 * x + 1) for x in range(50)] * 10 + [(3.0, 1e6), (1e6, 0.0)]
    df = table("x double, y double", *rows)
    assert fit_least_squares(df, ["x"], "y").intercept > 1000
    model = fit_robust(df, ["x"], "y", 1 + F.col("x"), F.lit(1))
    assert [model.intercept, model.weights["x"]] == pytest.approx([1, 2], abs=0.1)


def test_submission_has_one_valid_forecast_per_requested_pair(spark, awkward, tmp_path):
    submission_df = forecasts.forecast_submission(spark, awkward.folder, tmp_path)
    rows = collect_sorted_rows(submission_df)
    assert [row[:3] for row in rows] == collect_sorted_rows(awkward.scoring_pairs)
    assert (
        collect_sorted_rows(
            scan_csv(spark, tmp_path / "submission", submission_df.schema)
        )
        == rows
    )
    predictions_by_pair = {}
    for _, shop, item, predicted in rows:
        assert 0 <= predicted < 1e6
        assert (
            predictions_by_pair.setdefault(
                (DUPLICATE_SHOP_IDS.get(shop, shop), item), predicted
            )
            == predicted
        )

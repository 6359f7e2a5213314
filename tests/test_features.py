"""Tests for active-pair, dense-grid and scoring features."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfcast import FeatureConfig
from shelfcast.columns import BLOCK, PANEL_KEY, lag_name, median_name
from shelfcast.config import COMPACT_IDS
from shelfcast.operators import axes, dense_grid, scoring, windows
from shelfcast.operators.aggregates import monthly_sales
from shelfcast.operators.dense_grid import DenseGrid
from shelfcast.operators.pair_series import (
    active_pair_grid,
    add_history_features,
    add_price_change,
    build_pair_series,
)
from shelfcast.plans.cleaning import repair_sales
from shelfcast.plans.features import build_features
from shelfcast.sources.workspace import materialize
from shelfcast.validation import features_contract, validate
from tests.comparison import assert_same_rows, collect_sorted_rows

LAGS, WINDOWS = (1, 5, 40), (1, 2, 7)


@pytest.fixture(scope="module")
def daily(table):
    """Daily sales for one item in two shops, with no sales in block 3."""
    sales = [
        (0, 57, 100, 2),
        (0, 57, 200, 1),
        (1, 5, 120, 4),
        (2, 57, 180, 5),
        (4, 57, 90, 1),
    ]
    schema = (
        "date_block_num int, shop_id bigint, item_price double, item_cnt_day double"
    )
    return table(f"{schema}, item_id bigint", *((*sale, 1) for sale in sales))


@pytest.fixture(scope="module")
def monthly(awkward):
    return materialize(monthly_sales(repair_sales(awkward.sales)), "monthly")


def test_features_match_hand_computed_values(daily, dimensions):
    features_df = build_features(daily, dimensions)
    history_cols = [
        "item_cnt_month",
        "item_price",
        lag_name(1),
        lag_name(2),
        median_name(3),
    ]
    assert collect_sorted_rows(
        features_df, "shop_id", BLOCK, *history_cols, "price_change", "price_increasing"
    ) == [
        (5, 1, 4, 120, 0, 0, 0, 0, False),
        (5, 2, 0, 0, 4, 0, 0, -120, False),
        (5, 4, 0, 0, 0, 4, 0, 0, False),
        (57, 0, 3, 150, 0, 0, 0, 0, False),
        (57, 1, 0, 0, 3, 0, 0, -150, False),
        (57, 2, 5, 180, 0, 3, 0, 180, True),
        (57, 4, 1, 90, 5, 0, 3, -90, False),
    ]
    static_cols = [
        "item_avg_sales_month_lag1",
        "item_min_price",
        "price_range",
        "item_name",
    ]
    assert set(
        collect_sorted_rows(features_df, *static_cols, "city", "type_of_shop")
    ) == {
        (2, 0, 180, "чайник xl", "Online", "unknown"),
        (2, 0, 180, "чайник xl", "Омск", "ТЦ"),
    }


def test_custom_config_output_satisfies_contract(daily, dimensions):
    config = FeatureConfig(lags=(2, 6), windows=(2,), id_types=COMPACT_IDS)
    features_df = validate(
        build_features(daily, dimensions, config), features_contract(config)
    )
    assert features_df.dtypes[:2] == [("shop_id", "tinyint"), ("item_id", "smallint")]
    assert lag_name(6) in features_df.columns and lag_name(1) not in features_df.columns


def test_pair_series_features_match_window_operators(monthly):
    expected_df = (
        active_pair_grid(monthly)
        .transform(windows.add_lags, lags=LAGS, fill=0.0)
        .transform(windows.rolling_median, windows=WINDOWS)
        .transform(windows.pair_price_change)
        .transform(windows.item_shifted_mean)
        .transform(windows.item_price_range)
    )
    panel_df = add_price_change(build_pair_series(monthly).with_item_features().rows())
    assert_same_rows(
        add_history_features(panel_df, LAGS, WINDOWS).select(*expected_df.columns),
        expected_df,
    )


def test_history_features_do_not_leak_future_sales(monthly):
    def build_history(sales_df):
        history_df = add_history_features(
            build_pair_series(sales_df).rows(), LAGS, WINDOWS
        ).filter(F.col(BLOCK) <= 20)
        return history_df.select(
            *PANEL_KEY, *map(lag_name, LAGS), *map(median_name, WINDOWS)
        )

    perturbed_units = F.when(F.col(BLOCK) < 20, F.col("item_cnt_month")).otherwise(
        999.0
    )
    assert_same_rows(
        build_history(monthly.withColumn("item_cnt_month", perturbed_units)),
        build_history(monthly),
    )


def test_dense_prices_are_filled_across_shops(daily):
    cells = collect_sorted_rows(dense_grid.dense_grid(monthly_sales(daily)))
    assert [price for *_, price in cells] == [150, 150, 120, 120, 120, 180, 180, 90]


def test_table_backed_axes_produce_same_grids(monthly, monkeypatch):
    dense_df = DenseGrid.over(monthly).features(LAGS, WINDOWS)
    active_df = build_pair_series(monthly).rows(30)
    monkeypatch.setattr(axes, "MAX_LISTED_VALUES", 3)
    assert isinstance(DenseGrid.over(monthly).shops, axes.TableAxis)
    assert_same_rows(DenseGrid.over(monthly).features(LAGS, WINDOWS), dense_df)
    columns = [*PANEL_KEY, "item_cnt_month"]
    assert_same_rows(
        build_pair_series(monthly).rows(30).select(*columns), active_df.select(*columns)
    )


@pytest.mark.parametrize("months", [2, 3, 99])
def test_dense_features_match_window_operators(monthly, months):
    grid = DenseGrid.over(monthly.filter(F.col(BLOCK).between(1, months)))
    expected_df = (
        grid.cells()
        .transform(windows.add_lags, lags=LAGS, fill=0.0)
        .transform(windows.rolling_median_partial, windows=WINDOWS)
        .transform(windows.pair_median_lag)
        .transform(windows.item_month_median_lag)
    )
    assert_same_rows(
        grid.features(LAGS, WINDOWS).select(*expected_df.columns), expected_df
    )


def test_fills_and_medians_treat_nan_as_null(table):
    values = [math.nan, 5.0, math.nan, 7.0, 1.0, None]
    rows = [(1, 1, block, value) for block, value in enumerate(values)] + [
        (1, 2, 9, None)
    ]
    panel_df = table(
        f"shop_id int, item_id int, {BLOCK} int, item_cnt_month double", *rows
    )

    def collect_series(df, column="item_cnt_month"):
        return [value for _, value in collect_sorted_rows(df, BLOCK, column)]

    fill_args = (panel_df, ["item_id"], "item_cnt_month", [BLOCK])
    assert collect_series(windows.forward_fill(*fill_args)) == [
        None,
        5,
        5,
        7,
        1,
        1,
        None,
    ]
    assert collect_series(windows.backward_fill(*fill_args)) == [
        5,
        5,
        7,
        7,
        1,
        None,
        None,
    ]
    assert collect_series(windows.rolling_median_partial(panel_df), median_name(3)) == [
        0,
        0,
        5,
        5,
        6,
        4,
        0,
    ]
    assert collect_series(
        windows.rolling_median(panel_df, windows=[2]), median_name(2)
    ) == [0] * 5 + [4, 0]


@pytest.mark.parametrize("period", [-5, 0, 18, 1000])
def test_item_state_from_price_points_matches_full_grid(monthly, period):
    grid = DenseGrid.over(monthly)
    assert_same_rows(
        scoring.latest_item_state(grid.price_points(period), period),
        scoring.latest_item_state(grid.cells(), period),
    )


def test_scoring_history_matches_training_history_for_contiguous_months(monthly):
    config = FeatureConfig()
    panel_df = materialize(
        DenseGrid.over(monthly).features(config.lags, config.windows), "panel"
    )
    training_df = panel_df.filter(F.col(BLOCK) == 15)
    scoring_df = scoring.history_at_period(
        training_df.select("shop_id", "item_id"), panel_df, 15
    )
    assert_same_rows(scoring_df, training_df.select(*scoring_df.columns))

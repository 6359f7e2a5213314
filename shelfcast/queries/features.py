"""Queries for the active shop-item pair feature table and its individual feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    ITEM,
    ITEM_AVERAGE,
    LOG_LAG,
    PAIR_AVERAGE,
    PANEL_KEY,
    PRICE,
    PRICE_CHANGE,
    PRICE_RANGE_COLUMNS,
    PRICE_INCREASE,
    lag_name,
    median_name,
)
from shelfcast.config import FeatureConfig
from shelfcast.operators import pair_series
from shelfcast.operators.pair_series import PairSeries, build_pair_series
from shelfcast.operators.sketches import grid_size_estimates
from shelfcast.plans import cleaning, features
from shelfcast.queries.cleaning import monthly_sales
from shelfcast.sources.sinks import write_csv
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir, materialize
from shelfcast.validation import failure_cases


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales and build the 29 monthly features for each active shop-item pair."""
    tables = Tables(spark, data_dir)
    return features.build_features(
        cleaning.clean_sales(tables.sales), tables.dimensions
    )


def build_features_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the features using legacy cleaning followed by outlier clipping, and write them as CSV.

    The output is gzipped because dimension attributes repeat in every monthly row of a pair.
    """
    tables = Tables(spark, data_dir)
    daily_df = cleaning.clean_sales_legacy(tables.sales)
    features_df = materialize(
        features.build_features_legacy(daily_df, tables.dimensions), "features"
    )
    write_csv(
        features_df,
        f"{resolve_output_dir(spark, 'legacy-features', output_dir)}/features",
        "gzip",
    )
    return features_df


def features_contract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the feature table."""
    monthly_df = materialize(monthly_sales(spark, data_dir), "monthly-sales")
    features_df, contract = features.build_features_with_contract(
        monthly_df, Tables(spark, data_dir).dimensions
    )
    return failure_cases(features_df, contract, PANEL_KEY).drop("failure_case")


def approx_grid_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item and pair counts per month to size the grids before building them."""
    return grid_size_estimates(Tables(spark, data_dir).sales)


def active_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair and observed month from its first sale onward, zero-filling gaps."""
    return pair_series.active_pair_grid(monthly_sales(spark, data_dir))


def panel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the grid with normalized names, city, shop type, season and month sine/cosine."""
    pairs = features.enrich_pairs(
        _load_pair_series(spark, data_dir), Tables(spark, data_dir).dimensions
    )
    return features.build_calendar_panel(pairs).select(
        *PANEL_KEY, *features.LABEL_COLUMNS
    )


def pair_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling medians and the log-transformed lag of monthly units per pair."""
    config = FeatureConfig()
    history_columns = [*map(lag_name, config.lags), *map(median_name, config.windows)]
    features_df = features.add_unit_features(
        _load_pair_series(spark, data_dir).rows(), config
    )
    return features_df.select(*PANEL_KEY, *history_columns, PAIR_AVERAGE, LOG_LAG)


def long_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags of 1 to 12 months and rolling medians over 3 to 12 months per pair."""
    lags, windows = range(1, 13), range(3, 13)
    features_df = pair_series.add_history_features(
        _load_pair_series(spark, data_dir).rows(), lags, windows
    )
    return features_df.select(
        *PANEL_KEY, *map(lag_name, lags), *map(median_name, windows)
    )


def pair_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price change per pair and the all-time price range per item."""
    features_df = pair_series.add_price_change(
        _load_pair_series(spark, data_dir).with_item_features().rows()
    )
    return features_df.select(
        *PANEL_KEY,
        lag_name(1, PRICE),
        PRICE_CHANGE,
        PRICE_INCREASE,
        *PRICE_RANGE_COLUMNS,
    )


def item_shifted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean monthly units, excluding its last grid row."""
    return _load_pair_series(spark, data_dir).item_features().select(ITEM, ITEM_AVERAGE)


def _load_pair_series(spark: SparkSession, data_dir: str) -> PairSeries:
    return build_pair_series(monthly_sales(spark, data_dir))

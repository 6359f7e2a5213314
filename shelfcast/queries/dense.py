"""Queries for dense grid features and the forecast month's scoring features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import GRID_KEY, MONTH_UNITS
from shelfcast.config import FORECAST_BLOCK
from shelfcast.operators import dense_grid as grids
from shelfcast.operators import scoring
from shelfcast.operators.aggregates import monthly_sales
from shelfcast.plans import dense_features
from shelfcast.plans.cleaning import repair_sales
from shelfcast.plans.dense_features import DenseHistory
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir


def build_dense_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save training features for every month, shop and item, including returns.

    An interrupted run resumes from its checkpoint when given the same ``output_dir``.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, "dense-features", output_dir)
    return dense_features.run_dense_features(
        repair_sales(tables.sales), tables.dimensions, output_path
    )


def build_scoring_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: int = FORECAST_BLOCK,
    dense_dir: str | None = None,
) -> DataFrame:
    """Build scoring features for the forecast month from the saved dense history."""
    tables = Tables(spark, data_dir)
    history = load_or_build_history(tables, dense_dir, output_dir, period)
    return dense_features.build_scoring_features(
        tables.scoring_pairs, history, tables.dimensions, period
    )


def training_scoring_skew(
    spark: SparkSession,
    data_dir: str,
    period: int = FORECAST_BLOCK - 1,
    dense_dir: str | None = None,
) -> DataFrame:
    """Compare scoring and training features for a historical month (the latest by default)."""
    history = load_or_build_history(Tables(spark, data_dir), dense_dir, period=period)
    return dense_features.training_scoring_skew(history, period)


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand repaired sales to every month, shop and item, forward- then back-filling prices."""
    return grids.dense_grid(monthly_sales(repair_sales(Tables(spark, data_dir).sales)))


def dense_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, partial-window rolling medians, lag-1 medians and log lag per grid cell."""
    history_df = dense_features.build_dense_history(
        build_repaired_grid(Tables(spark, data_dir))
    )
    return history_df.select(*GRID_KEY, *dense_features.get_history_column_names())


def dense_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price increases between each item's consecutive grid cells and add its price range."""
    return build_repaired_grid(Tables(spark, data_dir)).cells().drop(MONTH_UNITS)


def undefined_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lag values whose logarithm is undefined because returns exceeded sales."""
    return dense_features.undefined_log_counts(
        repair_sales(Tables(spark, data_dir).sales)
    )


def scoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the lags and rolling medians for the scoring pairs."""
    tables = Tables(spark, data_dir)
    monthly_df = monthly_sales(repair_sales(tables.sales))
    return scoring.history_from_sold_months(tables.scoring_pairs, monthly_df)


def latest_item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest price, increase flag and price range before the forecast month."""
    price_points_df = build_repaired_grid(Tables(spark, data_dir)).price_points(
        FORECAST_BLOCK
    )
    return scoring.latest_item_state(price_points_df, FORECAST_BLOCK)


def scoring_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scoring pair, flag whether the shop, the item and the pair have sales history."""
    tables = Tables(spark, data_dir)
    return dense_features.pair_coverage(tables.scoring_pairs, tables.sales)


def build_repaired_grid(tables: Tables) -> grids.DenseGrid:
    """Build the dense grid from the repaired sales."""
    return dense_features.build_dense_grid(repair_sales(tables.sales))


def load_or_build_history(
    tables: Tables,
    dense_dir: str | None = None,
    output_dir: str | None = None,
    period: int | None = None,
) -> DenseHistory:
    """Load the history that ``build_dense_features`` saved in ``dense_dir``, or build a new one.

    Without an ``output_dir``, a history built for ``period`` contains only the blocks needed to
    score that period.
    """
    if dense_dir:
        return DenseHistory.read(tables.spark, dense_dir)
    output_path = resolve_output_dir(tables.spark, "dense-features", output_dir)
    only_for_period = None if output_dir else period
    return DenseHistory.save(
        repair_sales(tables.sales), output_path, only_for_period=only_for_period
    )

"""Backtests and forecasts of monthly units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import BLOCK, SHOP_ITEM_KEY
from shelfcast.config import FORECAST_BLOCK
from shelfcast.functions.calendar import MONTHS_PER_YEAR
from shelfcast.plans import demand, forecast
from shelfcast.queries.cleaning import monthly_sales
from shelfcast.queries.dense import load_or_build_history
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir, materialize


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly RMSE of the lag and rolling median baselines."""
    return forecast.baseline_backtest(monthly_sales(spark, data_dir))


def linear_lag_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model on four lags, save it, and predict next month for the scoring pairs."""
    return _run_lag_forecast(spark, data_dir, output_dir, horizon=1).drop(BLOCK)


def recursive_lag_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast 12 months with the linear lag model, feeding each prediction back in as a lag."""
    return _run_lag_forecast(spark, data_dir, output_dir, horizon=MONTHS_PER_YEAR).drop(
        *SHOP_ITEM_KEY
    )


def forecast_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the demand model, and evaluate it one month ahead on the last six months."""
    monthly_df = materialize(monthly_sales(spark, data_dir), "monthly-sales")
    return demand.run_holdout(
        monthly_df, resolve_output_dir(spark, "holdout", output_dir)
    )


def forecast_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: int = FORECAST_BLOCK,
    dense_dir: str | None = None,
) -> DataFrame:
    """Train on the dense features and write next month's forecast for every scoring pair."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, "submission", output_dir)
    history = load_or_build_history(tables, dense_dir, output_path)
    return demand.run_submission(
        history, tables.scoring_pairs, tables.dimensions, output_path, period
    )


def _run_lag_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None, horizon: int
) -> DataFrame:
    monthly_df = materialize(monthly_sales(spark, data_dir), "monthly-sales")
    model = forecast.fit_lag_model(monthly_df)
    model.save(
        spark, f"{resolve_output_dir(spark, 'lag-model', output_dir)}/coefficients"
    )
    pairs_df = Tables(spark, data_dir).scoring_pairs
    return forecast.lag_forecast(pairs_df, monthly_df, model, horizon=horizon)

"""Simple forecasts of monthly units that measure the predictive value of the history features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, MONTH_UNITS, SHOP, lag_name, median_name
from shelfcast.config import FORECAST_BLOCK, CleaningConfig, FeatureConfig
from shelfcast.functions.series import array_literal
from shelfcast.operators.cleaning import remap_ids
from shelfcast.operators.pair_series import add_history_features, build_pair_series
from shelfcast.operators.scoring import lags_at_period
from shelfcast.operators.statistics import LinearModel, fit_least_squares

PREDICTED = "predicted"


def baseline_backtest(
    monthly: DataFrame, lags: Sequence[int] = (1, 12), windows: Sequence[int] = (3, 6)
) -> DataFrame:
    """Compute the RMSE per block of each lag and rolling median used as a baseline forecast."""
    baselines = {
        **{f"rmse_lag_{k}": lag_name(k) for k in lags},
        **{f"rmse_median_{window}": median_name(window) for window in windows},
    }
    errors = {
        name: F.col(feature) - F.col(MONTH_UNITS) for name, feature in baselines.items()
    }
    return (
        add_history_features(build_pair_series(monthly).rows(), lags, windows)
        .withColumns(errors)
        .groupBy(BLOCK)
        .agg(
            F.count("*").alias("pair_count"),
            *(F.sqrt(F.avg(F.col(name) * F.col(name))).alias(name) for name in errors),
        )
    )


def fit_lag_model(
    monthly: DataFrame,
    period: int = FORECAST_BLOCK,
    lags: Sequence[int] = FeatureConfig.lags,
) -> LinearModel:
    """Fit monthly units to their lags by least squares, using active pairs before ``period``."""
    train_df = build_pair_series(monthly.filter(F.col(BLOCK) < period)).rows()
    return fit_least_squares(
        add_history_features(train_df, lags), [lag_name(k) for k in lags], MONTH_UNITS
    )


def lag_forecast(
    pairs: DataFrame,
    monthly: DataFrame,
    model: LinearModel,
    period: int = FORECAST_BLOCK,
    horizon: int = 1,
    lags: Sequence[int] = FeatureConfig.lags,
    config: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Expand each row of ``pairs`` to ``horizon`` blocks from ``period`` and add ``predicted``.

    The forecast is recursive: each prediction feeds the next month's lags. Because the model is
    linear, the recursion is unrolled once into its weights, so the whole horizon needs only one
    lookup. Legacy shop IDs use the history of their canonical shop.
    """
    observed_lags = sorted(
        {k - step for step in range(horizon) for k in lags if k > step}
    )
    lagged_df = lookup_with_merged_shop_ids(
        pairs, lambda df: lags_at_period(df, monthly, period, observed_lags), config
    )

    weights = F.array(
        *map(array_literal, _unrolled_weights(model, lags, observed_lags, horizon))
    )
    terms = [
        f"_weights[{index}] * {lag_name(k)}" for index, k in enumerate(observed_lags, 1)
    ]
    return lagged_df.select(
        "*", F.posexplode(weights).alias("_step", "_weights")
    ).select(
        *pairs.columns,
        (F.col("_step") + period).alias(BLOCK),
        F.expr(" + ".join(["_weights[0]", *terms])).alias(PREDICTED),
    )


def lookup_with_merged_shop_ids(
    pairs: DataFrame,
    lookup_fn: Callable[[DataFrame], DataFrame],
    config: CleaningConfig,
) -> DataFrame:
    """Apply ``lookup_fn`` using canonical shop IDs, then restore the original IDs."""
    remapped_df = remap_ids(
        pairs.withColumn("_own_shop", F.col(SHOP)), mapping=config.twin_shops
    )
    return lookup_fn(remapped_df).withColumn(SHOP, F.col("_own_shop")).drop("_own_shop")


def _unrolled_weights(
    model: LinearModel, lags: Sequence[int], observed_lags: Sequence[int], horizon: int
) -> list[list[float]]:
    """Return the intercept and the weights on ``observed_lags`` for each forecast step."""
    intercept_basis, *lag_basis = np.eye(len(observed_lags) + 1)
    weights = {-k: unit_vector for k, unit_vector in zip(observed_lags, lag_basis)}
    for step in range(horizon):
        lag_matrix = np.array([weights[step - k] for k in lags])
        weights[step] = (
            model.intercept * intercept_basis
            + list(model.weights.values()) @ lag_matrix
        )
    return [weights[step].tolist() for step in range(horizon)]

"""Seasonal demand models for holdout evaluation and for forecasting requested shop-item pairs.

Both are linear in features computed from earlier months only. Past units are first rescaled to the
target month with the chain-wide seasonal index, so one set of weights applies to every month.
Inputs are not clipped, and predictions are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    ITEM,
    MONTH_UNITS,
    SHOP_ITEM_KEY,
    PANEL_KEY,
    SHOP,
    lag_name,
    median_name,
)
from shelfcast.config import FORECAST_BLOCK, CleaningConfig, FeatureConfig
from shelfcast.functions.calendar import MONTHS, MONTHS_PER_YEAR, lookup_by_month
from shelfcast.functions.series import POSITION, lagged, trailing_mean
from shelfcast.operators.dense_grid import count_cells
from shelfcast.operators.joins import lookup_columns
from shelfcast.operators.pair_series import (
    AGE,
    UNIT_SERIES,
    build_pair_series,
    collect_series,
)
from shelfcast.operators.statistics import LinearModel, fit_least_squares, fit_robust
from shelfcast.plans.dense_features import DenseHistory, build_scoring_features
from shelfcast.plans.forecast import PREDICTED, lookup_with_merged_shop_ids
from shelfcast.sources.filesystem import read_parquet
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.workspace import materialize, create_summary_table

_WEIGHT_DECIMALS = 6
_PREDICTION_DECIMALS = 4


@dataclass(frozen=True)
class SeasonalIndex:
    """Chain-wide units for each calendar month, as a ratio to the monthly average."""

    factors: dict[int, float]

    @classmethod
    def fit(
        cls, monthly: DataFrame, units: Column | str = MONTH_UNITS
    ) -> SeasonalIndex:
        """Fit the index on complete calendar years. Months with no sales in those years get 1."""
        year_window = Window.partitionBy(F.floor(F.col(BLOCK) / MONTHS_PER_YEAR))
        ratio = F.try_divide("units", F.avg("units").over(year_window))
        factors_df = (
            monthly.groupBy(BLOCK)
            .agg(F.sum(units).alias("units"))
            .withColumn(
                "ratio",
                F.when(F.count("*").over(year_window) == MONTHS_PER_YEAR, ratio),
            )
            .filter(F.col("ratio") > 0)
            .groupBy(F.pmod(BLOCK, MONTHS_PER_YEAR) + 1)
            .agg(F.round(F.avg("ratio"), _WEIGHT_DECIMALS))
        )
        factors = dict(factors_df.collect())
        return cls({month: factors.get(month) or 1.0 for month in MONTHS})

    def carry_over(self, first_lag: int, last_lag: int | None = None) -> Column:
        """Return the factor that rescales lags ``first_lag`` to ``last_lag`` to a row's month."""
        offsets = range(first_lag, (last_lag or first_lag) + 1)

        def compute_factor(month: int) -> float:
            lag_factors = [
                self.factors[(month - k - 1) % MONTHS_PER_YEAR + 1] for k in offsets
            ]
            return self.factors[month] * len(lag_factors) / sum(lag_factors)

        return lookup_by_month(BLOCK, compute_factor)


@dataclass(frozen=True)
class DemandModel:
    """A seasonal index and a linear model over the seasonally adjusted features."""

    season: SeasonalIndex
    linear: LinearModel

    def predict(self) -> Column:
        """Return the non-negative forecast for rows that have the model's features."""
        units = F.greatest(self.linear.predict(), F.lit(0.0))
        return F.round(units, _PREDICTION_DECIMALS).alias(PREDICTED)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.linear.save(spark, f"{model_dir}/weights")
        factors_df = create_summary_table(
            spark, self.season.factors.items(), "month int, factor double"
        )
        write_parquet(factors_df.coalesce(1), f"{model_dir}/seasonal_index")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DemandModel:
        factors = dict(read_parquet(spark, f"{model_dir}/seasonal_index").collect())
        return cls(
            SeasonalIndex(factors), LinearModel.load(spark, f"{model_dir}/weights")
        )


def run_holdout(
    monthly: DataFrame,
    output_dir: str,
    end_block: int = FORECAST_BLOCK,
    test_months: int = 6,
) -> DataFrame:
    """Hold out the last ``test_months`` before ``end_block`` and forecast each one month ahead.

    ``monthly`` should be materialized. The model is trained on the earlier months and saved as
    ``model``. The result has the ``actual``, ``naive`` (lag 1) and ``predicted`` units for each
    test row, excluding a pair's first month.
    """
    block = F.col(BLOCK)
    first_test_block = end_block - test_months
    seasonal_index = SeasonalIndex.fit(monthly.filter(block < first_test_block))
    features = _pair_features(seasonal_index)
    panel = (
        _build_panel_with_context(monthly.filter(block < end_block))
        .filter(F.col(AGE) > 0)
        .withColumns(features)
    )
    linear = fit_least_squares(
        panel.filter(block < first_test_block), list(features), MONTH_UNITS
    )
    model = DemandModel(seasonal_index, linear.rounded(_WEIGHT_DECIMALS))
    model.save(monthly.sparkSession, f"{output_dir}/model")
    return panel.filter(block >= first_test_block).select(
        *PANEL_KEY,
        F.col(MONTH_UNITS).alias("actual"),
        lagged(UNIT_SERIES, 1).alias("naive"),
        model.predict(),
    )


def fit_dense_model(
    history: DenseHistory,
    period: int = FORECAST_BLOCK,
    config: FeatureConfig = FeatureConfig(),
) -> DemandModel:
    """Train on the dense features of all cells before ``period``, using unclipped units.

    A single mistyped count can dominate a least-squares fit, so this uses a robust loss and fits
    the seasonal index on log units. Most cells have identical inputs, so they are grouped and
    weighted by count.
    """
    lag_columns = list(map(lag_name, config.lags))
    input_columns = [
        BLOCK,
        MONTH_UNITS,
        *lag_columns,
        *map(median_name, config.windows),
    ]
    prior_runs = history.runs.filter(F.col(BLOCK) < period)
    samples = materialize(
        count_cells(prior_runs, history.own_columns, input_columns), "training-cases"
    )

    def clip_at_zero(column: str) -> Column:
        return F.greatest(column, F.lit(0.0))

    seasonal_index = SeasonalIndex.fit(
        samples, F.log1p(clip_at_zero(MONTH_UNITS)) * F.col("count")
    )
    features = _dense_model_features(seasonal_index, config)
    variance = 1 + sum(map(clip_at_zero, lag_columns)) / len(lag_columns)
    training_df = samples.withColumns(features)
    linear = fit_robust(
        training_df, list(features), MONTH_UNITS, variance, F.col("count")
    )
    return DemandModel(seasonal_index, linear.rounded(_WEIGHT_DECIMALS))


def score_pairs(
    model: DemandModel,
    pairs: DataFrame,
    history: DenseHistory,
    dimensions: Dimensions,
    period: int = FORECAST_BLOCK,
    config: FeatureConfig = FeatureConfig(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Return each pair's scoring features and forecast, looked up by canonical shop id."""
    build_features = partial(
        build_scoring_features,
        history=history,
        dimensions=dimensions,
        period=period,
        config=config,
    )
    features = lookup_with_merged_shop_ids(pairs, build_features, cleaning)
    adjusted = features.withColumns(_dense_model_features(model.season, config))
    return adjusted.select(*features.columns, model.predict())


def run_submission(
    history: DenseHistory,
    pairs: DataFrame,
    dimensions: Dimensions,
    output_dir: str,
    period: int = FORECAST_BLOCK,
    config: FeatureConfig = FeatureConfig(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Train on the dense features before ``period`` and forecast it for every row of ``pairs``.

    Writes the ``model``, the ``scored`` features and the ``submission`` CSV. Returns the
    submission, which contains the original columns of ``pairs`` and the forecast.
    """
    model = fit_dense_model(history, period, config)
    model.save(pairs.sparkSession, f"{output_dir}/model")
    requests = pairs.select(F.struct("*").alias("request"), *SHOP_ITEM_KEY)
    scored = score_pairs(model, requests, history, dimensions, period, config, cleaning)
    submission = write_parquet(scored, f"{output_dir}/scored").select(
        "request.*", PREDICTED
    )
    write_csv(submission, f"{output_dir}/submission")
    return submission


def _dense_model_features(
    seasonal_index: SeasonalIndex, config: FeatureConfig
) -> dict[str, Column]:
    """Build seasonally adjusted lags and trailing medians, plus their log transforms.

    The other dense features leak future data or are defined differently at scoring time. The log
    terms let the model discount small, sporadic sales while still tracking large, steady ones.
    ``launch`` lets it give lag 1 more weight when lags 2 and 3 are both zero.
    """
    if not {1, 2, 3} <= set(config.lags):
        raise ValueError("the dense model needs the lags 1, 2 and 3")
    levels = {
        **{
            f"lag_{k}": F.col(lag_name(k)) * seasonal_index.carry_over(k)
            for k in config.lags
        },
        **{
            f"median_{w}": F.col(median_name(w)) * seasonal_index.carry_over(1, w)
            for w in config.windows
        },
    }
    zero = F.lit(0.0)
    log_levels = {
        f"log_{name}": F.log1p(F.greatest(level, zero))
        for name, level in levels.items()
    }
    is_launch = (F.col(lag_name(2)) == 0) & (F.col(lag_name(3)) == 0)
    return {
        **levels,
        **log_levels,
        "launch": F.when(is_launch, levels["lag_1"]).otherwise(zero),
    }


def _build_panel_with_context(monthly: DataFrame) -> DataFrame:
    """Build the panel with time series of each item's units and each shop's share of all units."""
    series = build_pair_series(monthly)
    units = F.sum(MONTH_UNITS).alias("units")
    share = F.try_divide("units", F.sum("units").over(Window.partitionBy(POSITION)))
    indexed = series.months.add_position(monthly, POSITION)
    items = collect_series(
        indexed.groupBy(ITEM, POSITION).agg(units), [ITEM], "units", "item_units"
    )
    shop_months = indexed.groupBy(SHOP, POSITION).agg(units).withColumn("share", share)
    shops = materialize(
        collect_series(shop_months, [SHOP], "share", "shop_shares"), "shop-shares"
    )

    def add_context(pairs: DataFrame) -> DataFrame:
        with_items = lookup_columns(pairs, items, ITEM, ["item_units"])
        return lookup_columns(with_items, shops, SHOP, ["shop_shares"])

    return series.transform(add_context).rows()


def _pair_features(seasonal_index: SeasonalIndex) -> dict[str, Column]:
    """Build feature expressions for the output of :func:`_build_panel_with_context`.

    A single pair's sales are too sparse to estimate its demand, so its history is supplemented
    with the item's recent chain-wide units, scaled by the shop's share.
    """

    def adjusted_mean(series: str, first_lag: int, last_lag: int) -> Column:
        return trailing_mean(series, first_lag, last_lag) * seasonal_index.carry_over(
            first_lag, last_lag
        )

    shop_share = lagged("shop_shares", 1)
    is_open = (shop_share > 0).cast("double")
    return {
        **{
            f"pair_{first}_to_{last}": adjusted_mean(UNIT_SERIES, first, last) * is_open
            for first, last in ((1, 1), (2, 2), (3, 3), (4, 6), (7, 12))
        },
        **{
            f"item_{first}_to_{last}": adjusted_mean("item_units", first, last)
            * shop_share
            for first, last in ((1, 1), (2, 2), (3, 3), (4, 6), (7, 12))
        },
        "first_month_units": F.when(
            F.col(AGE) == 1, adjusted_mean(UNIT_SERIES, 1, 1)
        ).otherwise(0.0),
    }

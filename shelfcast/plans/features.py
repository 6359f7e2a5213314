"""Build the monthly feature table for active shop-item pairs.

Some columns use the full history and leak the target: the item's shifted mean and price range
include future months, and a price of 0 indicates a month without sales. These are intended for
analysis; the forecasts in :mod:`shelfcast.plans.forecast` use only past months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    CALENDAR_COLUMNS,
    CATEGORY,
    CATEGORY_NAME,
    ITEM,
    ITEM_AVERAGE,
    ITEM_NAME,
    LABELS,
    LOG_LAG,
    MONTH_UNITS,
    SHOP_ITEM_KEY,
    PAIR_AVERAGE,
    PANEL_KEY,
    PRICE,
    PRICE_CHANGE,
    PRICE_RANGE_COLUMNS,
    PRICE_INCREASE,
    SHOP,
    SHOP_ATTRIBUTES,
    SHOP_NAME,
    lag_name,
    median_name,
)
from shelfcast.config import CleaningConfig, FeatureConfig
from shelfcast.operators import attributes
from shelfcast.operators.aggregates import monthly_sales
from shelfcast.operators.axes import observed_axis
from shelfcast.operators.cleaning import fill_nulls
from shelfcast.operators.joins import label_items, lookup_columns
from shelfcast.operators.narrowing import downcast_fixed
from shelfcast.operators.pair_series import (
    PairSeries,
    add_history_features,
    add_price_change,
    build_pair_series,
)
from shelfcast.plans.cleaning import clip_outliers
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.workspace import materialize
from shelfcast.validation import Contract, RowCheck, check_unique, features_contract
from shelfcast.validation.enforce import IS_DUPLICATE, flag_duplicates

LABEL_COLUMNS = (*LABELS, *SHOP_ATTRIBUTES, *CALENDAR_COLUMNS)
ITEM_LEVEL_COLUMNS = (ITEM_AVERAGE, *PRICE_RANGE_COLUMNS)

_DIMENSION_KEYS = ([ITEM], [CATEGORY], [SHOP])


def feature_columns(config: FeatureConfig = FeatureConfig()) -> list[str]:
    """Return the feature table's column names, in order."""
    return [
        *PANEL_KEY,
        MONTH_UNITS,
        PRICE,
        *LABEL_COLUMNS,
        *map(lag_name, config.lags),
        lag_name(1, PRICE),
        *map(median_name, config.windows),
        ITEM_AVERAGE,
        PAIR_AVERAGE,
        LOG_LAG,
        PRICE_CHANGE,
        PRICE_INCREASE,
        *PRICE_RANGE_COLUMNS,
    ]


def enrich_pairs(series: PairSeries, dimensions: Dimensions) -> PairSeries:
    """Add normalized names, city and shop type.

    Text is normalized once per name and joined once per pair, before expanding to monthly rows.
    """
    items = attributes.normalize_text(dimensions.items, [ITEM_NAME])
    categories = attributes.normalize_text(dimensions.categories, [CATEGORY_NAME])
    shops = attributes.add_shop_attributes(dimensions.shops)

    def join_dimensions(pairs: DataFrame) -> DataFrame:
        with_items = label_items(pairs, items, categories)
        with_shops = lookup_columns(
            with_items, shops, SHOP, [SHOP_NAME, *SHOP_ATTRIBUTES]
        )
        return with_shops.fillna(attributes.UNKNOWN, list(SHOP_ATTRIBUTES))

    return series.transform(join_dimensions)


def build_calendar_panel(
    series: PairSeries, from_block: int | None = None
) -> DataFrame:
    """Build the monthly panel with season and cyclical month features."""
    return attributes.add_cyclical_month(attributes.add_season(series.rows(from_block)))


def add_unit_features(
    rows: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Add lags, full-window rolling medians and two lag-1 features to ``PairSeries.rows``."""
    return (
        add_history_features(rows, [1, *config.lags], config.windows)
        .withColumn(PAIR_AVERAGE, F.col(lag_name(1)))
        .transform(attributes.add_log1p, lag_name(1))
    )


def build_feature_rows(
    enriched_pairs: PairSeries,
    config: FeatureConfig = FeatureConfig(),
    from_block: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build all or part of the feature table from enriched pairs. Values are downcast once."""
    return (
        build_calendar_panel(enriched_pairs, from_block)
        .transform(add_price_change)
        .transform(add_unit_features, config)
        .select(*(columns or feature_columns(config)))
        .transform(downcast_fixed, asdict(config.id_types))
    )


def build_enriched_pairs(monthly: DataFrame, dimensions: Dimensions) -> PairSeries:
    """Build pairs with dimension attributes and item features for :func:`build_feature_rows`."""
    return enrich_pairs(build_pair_series(monthly).with_item_features(), dimensions)


def build_features_with_contract(
    monthly: DataFrame, dimensions: Dimensions, config: FeatureConfig = FeatureConfig()
) -> tuple[DataFrame, Contract]:
    """Return the feature table and a version of its contract that can be checked in one pass.

    Each pair yields one row per month, so duplicate keys only occur when a duplicate dimension ID
    fans out the join. Duplicates are detected at the pair level and flagged in ``repeated``.
    Each task generates few enough rows to sort them by validation result in memory.
    """
    keys_unique = run_concurrently(
        monthly.sparkSession,
        *(
            partial(check_unique, *dim_and_key)
            for dim_and_key in zip(dimensions, _DIMENSION_KEYS)
        ),
    )

    def add_duplicate_flag(pairs: DataFrame) -> DataFrame:
        if all(keys_unique):
            return pairs.withColumn(IS_DUPLICATE, F.lit(False))
        return flag_duplicates(pairs, SHOP_ITEM_KEY)

    months = observed_axis(monthly, BLOCK)
    series = build_pair_series(monthly, months, to_sort=months.size)
    pairs = enrich_pairs(series.with_item_features(), dimensions).transform(
        add_duplicate_flag
    )
    unique_check = RowCheck("unique", PANEL_KEY, lambda *key: ~F.col(IS_DUPLICATE))
    contract = replace(features_contract(config), unique=(), row_checks=[unique_check])
    return (
        build_feature_rows(
            pairs, config, columns=[*feature_columns(config), IS_DUPLICATE]
        ),
        contract,
    )


def build_features(
    daily: DataFrame, dimensions: Dimensions, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build the feature table from cleaned daily sales. Missing prices and counts default to 0."""
    return build_feature_rows(
        build_enriched_pairs(monthly_sales(fill_nulls(daily)), dimensions), config
    )


def build_features_legacy(
    daily: DataFrame,
    dimensions: Dimensions,
    config: FeatureConfig = FeatureConfig(),
    cleaning_config: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Clip outliers, then build features. Legacy path for sales not clipped during cleaning."""
    unclipped_df = materialize(fill_nulls(daily), "unclipped-sales")
    return build_features(
        clip_outliers(unclipped_df, cleaning_config), dimensions, config
    )

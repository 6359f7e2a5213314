"""Additive measures over raw sales, used to build the exploratory reports.

Returns and duplicate rows are included, so units are net. Because the measures are additive, a
report can start from individual rows or from any rollup that retains the keys it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    CATEGORY,
    CATEGORY_NAME,
    DATE,
    DAY_UNITS,
    ITEM,
    PRICE,
    SHOP,
)
from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.joins import lookup_columns
from shelfcast.sources.tables import Dimensions

UNITS = "units"
MEAN_PRICE = "mean_price"

_MEASURES = (UNITS, "counted_rows", "price_sum", "priced_rows")


def sales_measures(raw: DataFrame) -> DataFrame:
    """Select each row's keys and measures. Dates stay strings; null and NaN add nothing to sums."""
    units = nan_to_null(DAY_UNITS)
    price = nan_to_null(PRICE)
    return raw.select(
        DATE,
        BLOCK,
        SHOP,
        ITEM,
        F.coalesce(units, F.lit(0.0)).alias(UNITS),
        units.isNotNull().cast("int").alias("counted_rows"),
        price.alias("price_sum"),
        price.isNotNull().cast("int").alias("priced_rows"),
    )


def roll_up(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures by ``keys``, including rows with a null key."""
    return measures.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))


def totals(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures by ``keys``, excluding rows with a null key."""
    return roll_up(measures.dropna(subset=list(keys)), keys)


def with_category(
    measures: DataFrame, items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures per item and ``by`` columns, then join the item's category.

    Aggregating first limits join skew: even a hot item appears only once per value of ``by``.
    """
    return lookup_columns(roll_up(measures, [ITEM, *by]), items, ITEM, [CATEGORY])


def with_category_name(
    measures: DataFrame, dimensions: Dimensions, by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_category` and join the category name."""
    item_totals = with_category(measures, dimensions.items, by)
    return lookup_columns(item_totals, dimensions.categories, CATEGORY, [CATEGORY_NAME])


def mean_price() -> Column:
    """Return the unweighted mean price of an aggregated row, or null if it has no prices."""
    return F.try_divide("price_sum", "priced_rows").alias(MEAN_PRICE)


def mean_units() -> Column:
    """Return an aggregated row's mean units per sales row, or null if it has no unit counts."""
    return F.try_divide(UNITS, "counted_rows")

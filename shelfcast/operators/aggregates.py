"""Daily and monthly sales aggregations. Rows with a null key are excluded from all groups."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, DAY_UNITS, MONTH_UNITS, PANEL_KEY, PRICE, SALE_KEY
from shelfcast.functions.numeric import mean, total
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.operators.shaping import repartition_for_aggregation


def daily_sales(sales: DataFrame) -> DataFrame:
    """Compute total units and mean price per day, shop, item and block."""
    return _aggregate_units_and_price(sales, [*SALE_KEY, BLOCK], DAY_UNITS)


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Compute ``item_cnt_month`` and the unweighted mean price per shop, item and block."""
    return _aggregate_units_and_price(
        daily.withColumn(BLOCK, F.col(BLOCK).cast("int")), PANEL_KEY, MONTH_UNITS
    )


def add_group_total(
    df: DataFrame,
    keys: Sequence[str] = PANEL_KEY,
    column: str = DAY_UNITS,
    name: str = MONTH_UNITS,
) -> DataFrame:
    """Add the group total of ``column`` to each row, or null if any grouping key is null."""
    keys_not_null = reduce(operator.and_, map(F.isnotnull, keys))
    return join_group_aggregates(
        df, keys, [F.when(keys_not_null, total(column)).alias(name)]
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Return distinct combinations of ``columns`` with no nulls, after an optional row filter."""
    return (
        (df if condition is None else df.filter(condition))
        .select(*columns)
        .dropna()
        .distinct()
    )


def _aggregate_units_and_price(
    sales: DataFrame, keys: Sequence[str], units_col: str
) -> DataFrame:
    return (
        repartition_for_aggregation(sales.dropna(subset=list(keys)), *keys)
        .groupBy(*keys)
        .agg(total(DAY_UNITS).alias(units_col), mean(PRICE).alias(PRICE))
    )

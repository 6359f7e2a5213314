"""History and price features for any panel that has one row per key and period.

Offsets count rows. Every window spans one pair or one item, so its size is bounded by the number
of shops and months however often the item sells. When several of these operators are chained, one
``repartition("item_id")`` in front lets them all share a single shuffle. NaN is a missing value
throughout, like null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    ITEM,
    ITEM_AVERAGE,
    MAX_PRICE,
    MIN_PRICE,
    MONTH_UNITS,
    SHOP_ITEM_KEY,
    PAIR_AVERAGE,
    PRICE,
    PRICE_CHANGE,
    PRICE_RANGE,
    PRICE_INCREASE,
    SHOP,
    lag_name,
    median_name,
)
from shelfcast.functions.numeric import is_price_increase, nan_to_null, snap_to_zero
from shelfcast.functions.parsing import FLOATING_TYPES
from shelfcast.functions.series import median_of_non_null


def add_lags(
    df: DataFrame,
    keys: Sequence[str] = SHOP_ITEM_KEY,
    column: str = MONTH_UNITS,
    lags: Sequence[int] = (1, 2, 3, 12),
    fill: float | None = None,
) -> DataFrame:
    """Add ``<column>_lag_<k>``: the value ``k`` rows earlier, or ``fill`` if there is none."""
    history = _history_window(keys)
    value = _column_with_nan_as_null(df, column)
    return df.withColumns(
        {lag_name(k, column): F.lag(value, k, fill).over(history) for k in lags}
    )


def rolling_median(
    df: DataFrame,
    keys: Sequence[str] = SHOP_ITEM_KEY,
    column: str = MONTH_UNITS,
    windows: Sequence[int] = (3, 6),
    min_values: int | None = None,
) -> DataFrame:
    """Add ``rolling_median_<w>``: the median of the ``w`` preceding rows.

    It is 0 until all ``w`` values exist, or ``min_values`` of them if that is given.
    """
    history = _history_window(keys)

    def median(window: int) -> Column:
        earlier = [
            F.lag(_column_with_nan_as_null(df, column), k).over(history)
            for k in range(1, window + 1)
        ]
        present = sum(value.isNotNull().cast("int") for value in earlier)
        return F.when(
            present >= (min_values or window), median_of_non_null(earlier)
        ).otherwise(0.0)

    return df.withColumns({median_name(window): median(window) for window in windows})


def rolling_median_partial(
    df: DataFrame,
    keys: Sequence[str] = SHOP_ITEM_KEY,
    column: str = MONTH_UNITS,
    windows: Sequence[int] = (3, 6),
) -> DataFrame:
    """Like :func:`rolling_median`, but one earlier value is enough."""
    return rolling_median(df, keys, column, windows, min_values=1)


def item_shifted_mean(panel: DataFrame) -> DataFrame:
    """Add the mean units of all the item's rows but the last, in the order of shop and block.

    This is one constant per item and includes later months, so it leaks the target.
    :func:`item_month_median_lag` looks only at the past.
    """
    item = Window.partitionBy(ITEM)
    units = _column_with_nan_as_null(panel, MONTH_UNITS)
    last = F.max_by(units, F.struct(SHOP, BLOCK)).over(item)
    rest = F.sum(units).over(item) - F.coalesce(last, F.lit(0.0))
    count = F.count(units).over(item) - last.isNotNull().cast("int")
    return panel.withColumn(
        ITEM_AVERAGE, F.coalesce(F.try_divide(rest, count), F.lit(0.0))
    )


def item_month_median_lag(panel: DataFrame) -> DataFrame:
    """Add the median of last month's units across the shops, per item and block."""
    month = Window.partitionBy(ITEM, BLOCK)
    return panel.withColumn(
        ITEM_AVERAGE, F.median(_column_with_nan_as_null(panel, lag_name(1))).over(month)
    )


def pair_median_lag(panel: DataFrame) -> DataFrame:
    """Add the median of last month's units over all the pair's rows, later ones included."""
    pair = Window.partitionBy(*SHOP_ITEM_KEY)
    return panel.withColumn(
        PAIR_AVERAGE, F.median(_column_with_nan_as_null(panel, lag_name(1))).over(pair)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Replace each missing value by the nearest earlier one of the same keys."""
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(
        column,
        F.last(_column_with_nan_as_null(df, column), ignorenulls=True).over(so_far),
    )


def backward_fill(
    df: DataFrame, keys: Sequence[str], column: str, order_by: Sequence[str]
) -> DataFrame:
    """Replace each missing value by the nearest later one of the same keys."""
    # A growing frame is updated row by row, whereas a shrinking one is recomputed for each row.
    return forward_fill(df, keys, column, [F.desc(name) for name in order_by])


def pair_price_change(panel: DataFrame) -> DataFrame:
    """Add the pair's previous price, the change since and whether that is a rise."""
    price = _column_with_nan_as_null(panel, PRICE)
    return panel.withColumns(
        price_change_columns(price, F.lag(price).over(_history_window(SHOP_ITEM_KEY)))
    )


def add_price_increase_flag(
    panel: DataFrame, order_by: Sequence[str] = (BLOCK, SHOP)
) -> DataFrame:
    """Add ``price_increasing``: 1 where the price exceeds that of the item's previous row."""
    previous = F.lag(PRICE).over(Window.partitionBy(ITEM).orderBy(*order_by))
    return panel.withColumn(
        PRICE_INCREASE, is_price_increase(F.col(PRICE), previous).cast("int")
    )


def item_price_range(panel: DataFrame) -> DataFrame:
    """Add the lowest and highest price over all the item's rows, and their difference."""
    item = Window.partitionBy(ITEM)
    price = _column_with_nan_as_null(panel, PRICE)
    return panel.withColumns(
        price_range_columns(F.min(price).over(item), F.max(price).over(item))
    )


def price_change_columns(price: Column, previous: Column) -> dict[str, Column]:
    """The features that compare a price with the previous one, which is null on a first row."""
    zero = F.lit(0.0)
    return {
        lag_name(1, PRICE): F.coalesce(previous, zero),
        PRICE_CHANGE: F.coalesce(snap_to_zero(price - previous), zero),
        PRICE_INCREASE: is_price_increase(price, previous),
    }


def price_range_columns(lowest: Column, highest: Column) -> dict[str, Column]:
    """The features that describe the span of an item's prices."""
    return {
        MIN_PRICE: lowest,
        MAX_PRICE: highest,
        PRICE_RANGE: snap_to_zero(highest - lowest),
    }


def _column_with_nan_as_null(df: DataFrame, column: str) -> Column:
    return (
        nan_to_null(column)
        if dict(df.dtypes)[column] in FLOATING_TYPES
        else F.col(column)
    )


def _history_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(BLOCK)

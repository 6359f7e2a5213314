"""Cleaning, validation and filtering of raw rows."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DATE, DAY_UNITS, LINE, MEASURES, PRICE, SHOP
from shelfcast.config import DUPLICATE_SHOP_IDS
from shelfcast.functions.numeric import clip, nan_to_null, remapped
from shelfcast.functions.parsing import (
    FLOATING_TYPES,
    try_convert,
    parse_day,
    missing_to_null,
)
from shelfcast.operators.quantiles import estimated_quantiles, exact_quantiles
from shelfcast.operators.shaping import (
    with_columns_evaluated_once,
    repartition_for_aggregation,
)

RETURNS = "returns"


class UnreadableRowsError(ValueError):
    """Raised when rows lack a required value. ``counts`` holds the row count per column."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        self.counts = {column: count for column, count in counts.items() if count}
        details = ", ".join(
            f"{count} by {column}" for column, count in self.counts.items()
        )
        super().__init__(f"{sum(counts.values())} unreadable rows: {details}")


def remap_ids(
    df: DataFrame, column: str = SHOP, mapping: Mapping[int, int] = DUPLICATE_SHOP_IDS
) -> DataFrame:
    """Replace ids using ``mapping``. It is applied once, so replacements do not chain."""
    return df.withColumn(column, remapped(F.col(column), mapping))


def parse_dates(
    df: DataFrame,
    column: str = DATE,
    extra_formats: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse day-first date strings. Invalid values become null, or raise if ``strict``."""
    if dict(df.dtypes)[column] == "string":
        parsed = with_columns_evaluated_once(
            df, {column: parse_day(F.col(column), extra_formats)}
        )
    else:
        parsed = df.withColumn(column, F.col(column).cast("date"))
    return require_non_null(parsed, [column]) if strict else parsed


def coerce_numeric(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast columns to numeric types. Invalid values become null, or raise if ``strict``."""
    dtypes = dict(df.dtypes)
    normalized_df = df.withColumns(
        {name: missing_to_null(F.col(name), dtypes[name]) for name in types}
    )
    numeric_df = with_columns_evaluated_once(
        normalized_df,
        {name: try_convert(F.col(name), dtypes[name], types[name]) for name in types},
    )
    return require_non_null(numeric_df, list(types)) if strict else numeric_df


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column in each row, or null if there is none."""
    return F.coalesce(*(F.when(F.isnull(column), column) for column in columns))


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise :class:`UnreadableRowsError` if any of ``columns`` has a null."""
    null_counts = dict(
        df.groupBy(first_null_column(columns)).count().dropna().collect()
    )
    if null_counts:
        raise UnreadableRowsError(
            {column: null_counts.get(column, 0) for column in columns}
        )
    return df


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [name for name, dtype in df.dtypes if dtype in FLOATING_TYPES]
    return df.withColumns({name: nan_to_null(name) for name in float_columns})


def fill_nulls(
    df: DataFrame, columns: Sequence[str] = MEASURES, value: float = 0
) -> DataFrame:
    """Replace null and NaN in numeric columns."""
    return df.fillna(value, list(columns))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = LINE,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``, which must be unique.

    Uses an aggregate instead of a window so that each partition reduces a hot key to one row before
    the shuffle. ``count_as`` names an optional column for each key's original row count.
    """
    value_columns = [name for name in df.columns if name not in (*keys, order_by)]
    deduped_df = df.groupBy(*keys).agg(
        F.count("*").alias(count_as or "_rows"),
        F.min(order_by).alias(order_by),
        *(F.min_by(name, order_by).alias(name) for name in value_columns),
    )
    return deduped_df.select(*df.columns, *filter(None, [count_as]))


def merge_duplicate_sales(
    df: DataFrame,
    quantity: str = DAY_UNITS,
    order_by: str = LINE,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Merge rows that differ only in ``order_by`` into the first one, summing their quantity.

    Set ``split_by`` to partition by a subset of the grouping columns, so that a downstream
    aggregation can reuse the shuffle.
    """
    group_keys = [name for name in df.columns if name != order_by]
    groups = repartition_for_aggregation(df, *(split_by or group_keys)).groupBy(
        *group_keys
    )
    merged = groups.agg(F.min(order_by).alias(order_by), F.count("*").alias("_rows"))
    return merged.withColumn(quantity, F.col(quantity) * F.col("_rows")).select(
        *df.columns
    )


def all_non_negative(columns: Sequence[str] = MEASURES) -> Column:
    """Return a predicate that checks all ``columns`` are non-negative; false for null and NaN."""
    condition = reduce(operator.and_, (nan_to_null(column) >= 0 for column in columns))
    return F.coalesce(condition, F.lit(False))


def in_years(column: str, start_year: int, end_year: int) -> Column:
    """Return a predicate for an inclusive year range, using date bounds to allow pushdown."""
    return F.col(column).between(
        datetime.date(start_year, 1, 1), datetime.date(end_year, 12, 31)
    )


def filter_non_negative(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows where all ``columns`` are non-negative. Also drops null and NaN."""
    for column in columns:
        df = df.filter((F.col(column) >= 0) & ~F.isnan(column))
    return df


def filter_positive(df: DataFrame, column: str = PRICE) -> DataFrame:
    """Keep rows where ``column`` is positive. Also drops null and NaN."""
    return df.filter((F.col(column) > 0) & ~F.isnan(column))


def filter_year_range(
    df: DataFrame, column: str = DATE, start_year: int = 2013, end_year: int = 2015
) -> DataFrame:
    """Keep rows whose date falls within an inclusive year range."""
    return df.filter(in_years(column, start_year, end_year))


def cap_values(
    df: DataFrame, column: str = PRICE, upper: float = 50_000.0
) -> DataFrame:
    """Cap the values of ``column`` at ``upper``."""
    return df.withColumn(column, clip(nan_to_null(column), None, upper))


def winsorize(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    low: float = 0.01,
    high: float = 0.99,
    exact: bool = True,
) -> DataFrame:
    """Clip each column to its own quantiles, preserving all rows and missing values.

    The bounds are computed eagerly with extra scans, so ``df`` should be materialized.
    """
    bounds = (exact_quantiles if exact else estimated_quantiles)(
        df, columns, [low, high]
    )
    return df.withColumns(
        {name: clip(nan_to_null(name), *bounds[name]) for name in columns}
    )


def derive_returns(df: DataFrame, only_returns: bool = False) -> DataFrame:
    """Add ``returns``, the units returned: the absolute value of a negative count, otherwise 0."""
    units = F.col(DAY_UNITS)
    returns_df = df.withColumn(RETURNS, F.when(units < 0, -units).otherwise(0.0))
    return returns_df.filter(units < 0) if only_returns else returns_df


def drop_columns(
    df: DataFrame, columns: Sequence[str], missing_ok: bool = True
) -> DataFrame:
    """Drop columns. A missing column raises ``KeyError`` unless ``missing_ok`` is set."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns and not missing_ok:
        raise KeyError(f"no such columns: {', '.join(missing_columns)}")
    return df.drop(*columns)

"""Data quality profiling: missing values, duplicates, outliers and referential integrity."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LINE
from shelfcast.functions.numeric import has_multiple_values
from shelfcast.operators.cleaning import nans_to_nulls
from shelfcast.operators.joins import join_group_aggregates
from shelfcast.operators.ordering import RANK, with_row_position
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.shaping import repartition_for_aggregation

ROW_COUNT = "row_count"
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER_IQR_MULTIPLIER = 1.5


def null_counts(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column, as rows of ``column_name`` and ``null_count``."""
    counts = nans_to_nulls(df).agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in df.columns)
    )
    return counts.unpivot([], df.columns, "column_name", "null_count")


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return the rows that contain a null or NaN in any column."""
    return nans_to_nulls(df).filter(reduce(operator.or_, map(F.isnull, df.columns)))


def duplicate_rows(
    df: DataFrame, subset: Sequence[str] | None = None, order_by: str = LINE
) -> DataFrame:
    """Return duplicates after the first occurrence, whose id is added as ``first_<order_by>``.

    Rows are compared on ``subset``, or all columns except ``order_by``, using null-safe equality.
    """
    key_columns = subset or [name for name in df.columns if name != order_by]
    first_id_column = f"first_{order_by}"
    duplicates = join_group_aggregates(
        df,
        key_columns,
        [F.min(order_by).alias(first_id_column)],
        min_rows=2,
        fine_keys=not subset,
    )
    return duplicates.filter(F.col(order_by) > F.col(first_id_column))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: str = LINE
) -> DataFrame:
    """Return duplicate keys with their row count, first row id and a conflicting-values flag."""
    row_count = F.count("*")
    conflict_conditions = [
        has_multiple_values(name) | F.count(name).between(1, row_count - 1)
        for name in df.columns
        if name not in (*keys, order_by)
    ]
    return (
        repartition_for_aggregation(df, *keys)
        .groupBy(*keys)
        .agg(
            row_count.alias(ROW_COUNT),
            F.min(order_by).alias(f"first_{order_by}"),
            reduce(operator.or_, conflict_conditions, F.lit(False)).alias(
                "conflicting"
            ),
        )
        .filter(F.col(ROW_COUNT) > 1)
    )


def find_unknown_ids(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null key missing from ``lookup_df`` as ``unknown_id``, with its row count."""
    key_counts = (
        df.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias(ROW_COUNT))
    )
    return key_counts.join(lookup_df, key, "left_anti").withColumnRenamed(
        key, "unknown_id"
    )


def column_extent(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's min and max as ``first_<column>`` and ``last_<column>``."""
    return nans_to_nulls(df).agg(
        F.min(column).alias(f"first_{column}"), F.max(column).alias(f"last_{column}")
    )


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum value of a column."""
    max_value = nans_to_nulls(df).agg(F.max(column)).scalar()
    return df.filter(F.col(column) == max_value)


def value_counts(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Return each non-missing value's ``row_count`` and descending frequency rank (``place``)."""
    filtered_df = nans_to_nulls(df if where is None else df.filter(where)).filter(
        F.isnotnull(column)
    )
    counts = filtered_df.groupBy(column).agg(F.count("*").alias(ROW_COUNT))
    ranked_df = with_row_position(counts, [F.desc(ROW_COUNT), column])
    return ranked_df.withColumn(RANK, (F.col(RANK) + 1).cast("int"))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each column: exact quartiles, whiskers and outlier count."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    column_stats = [_box_plot_stats(column, quartiles[column]) for column in columns]
    return (
        nans_to_nulls(df)
        .agg(F.array(*column_stats).alias("boxes"))
        .select(F.inline("boxes"))
    )


def _box_plot_stats(column: str, quartiles: Sequence[float | None]) -> Column:
    value = F.col(column).cast("double")
    q1, q2, q3 = (F.lit(quartile).cast("double") for quartile in quartiles)
    max_whisker_length = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count(value).alias("value_count"),
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        F.min(F.when(is_inlier, value)).alias("whisker_low"),
        F.max(F.when(is_inlier, value)).alias("whisker_high"),
        F.count_if(~is_inlier).alias("outlier_count"),
    )

"""Grid axes: the distinct values of a column, indexed in ascending order.

Grids are generated from ranges of these indices, which avoids a cross join.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.series import array_literal
from shelfcast.operators.aggregates import distinct_values
from shelfcast.operators.ordering import with_row_position

MAX_LISTED_VALUES = 512


@dataclass(frozen=True)
class LiteralAxis:
    """An axis small enough to inline in the query plan as an array literal, avoiding joins."""

    column: str
    values: list[Any]
    array: Column

    @property
    def size(self) -> int:
        return len(self.values)

    def count_below(self, value: Any) -> int:
        """Return the number of axis values less than ``value``."""
        return bisect_left(self.values, value)

    def add_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add the zero-based position of each row's value."""
        position = F.array_position(self.array, F.col(self.column)) - 1
        return df.withColumn(name, position.cast("int"))

    def add_value(self, df: DataFrame, position: Column) -> DataFrame:
        """Set the axis column to the value at ``position``."""
        return df.withColumn(self.column, self.array[position.cast("int")])


@dataclass(frozen=True)
class TableAxis:
    """An axis of any size, backed by a lookup table and accessed through joins."""

    column: str
    table: DataFrame
    size: int

    @property
    def array(self) -> Column:
        return self.table.agg(F.sort_array(F.collect_list(self.column))).scalar()

    def count_below(self, value: Any) -> int:
        return self.table.filter(F.col(self.column) < value).count()

    def add_position(self, df: DataFrame, name: str) -> DataFrame:
        positions = self.table.select(
            self.column, F.col("_index").cast("int").alias(name)
        )
        return df.join(positions, self.column)

    def add_value(self, df: DataFrame, position: Column) -> DataFrame:
        indexed_df = df.withColumn("_index", position).drop(self.column)
        return indexed_df.join(self.table, "_index").drop("_index")


Axis = LiteralAxis | TableAxis


def observed_axis(df: DataFrame, column: str) -> Axis:
    """Build an axis from the distinct non-null values of a column."""
    distinct_df = distinct_values(df, [column])
    smallest_values = [
        row[0] for row in distinct_df.orderBy(column).take(MAX_LISTED_VALUES + 1)
    ]
    if len(smallest_values) <= MAX_LISTED_VALUES:
        return literal_axis(column, smallest_values, dict(df.dtypes)[column])
    table = with_row_position(distinct_df, [column], "_index")
    return TableAxis(column, table, table.count())


def literal_axis(
    column: str, values: list[Any], value_type: str = "int"
) -> LiteralAxis:
    """Build an axis from values that are already sorted in ascending order."""
    return LiteralAxis(
        column, values, array_literal(values).cast(f"array<{value_type}>")
    )


def expand_along_axis(df: DataFrame, axis: Axis) -> DataFrame:
    """Repeat every row once for each value of the axis."""
    exploded_df = df.withColumn(
        "_position", F.explode(F.sequence(F.lit(0), F.lit(axis.size - 1)))
    )
    return axis.add_value(
        exploded_df.filter(F.lit(axis.size > 0)), F.col("_position")
    ).drop("_position")

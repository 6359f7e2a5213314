"""Expressions for time series stored in a single row and indexed by zero-based position.

A *series* is a sparse map from position to value, where missing positions default to 0. *Entries*
are an array of structs sorted by a unique ``position`` field. Arguments are column names or SQL
strings, because lambdas written in SQL are shorter and much faster to plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION = "position"


def array_literal(values: Sequence[Any]) -> Column:
    """Build an array literal. Numeric arrays take one JVM call instead of one per element."""
    suffixes = {int: "L", float: "D"}
    if all(type(value) in suffixes for value in values):
        return F.expr(
            f"array({', '.join(f'{value}{suffixes[type(value)]}' for value in values)})"
        )
    return F.lit(list(values))


def array_sum(values: str) -> Column:
    """Sum an array of doubles."""
    return F.expr(f"aggregate({values}, 0D, (so_far, term) -> so_far + term)")


def lagged(series: str, offset: int = 0) -> Column:
    """Return the series value at lag ``offset`` from the row's ``position``."""
    return F.expr(_lagged_sql(series, offset))


def trailing_mean(series: str, min_lag: int, max_lag: int) -> Column:
    """Average lags ``min_lag`` through ``max_lag``, relative to the row's ``position``."""
    terms = [_lagged_sql(series, offset) for offset in range(min_lag, max_lag + 1)]
    return F.expr(f"({' + '.join(terms)}) / {len(terms)}")


def _lagged_sql(series: str, offset: int) -> str:
    return f"coalesce({series}[{POSITION} - ({offset})], 0D)"


def fill_with_zeros(entries: str, field: str, length: int) -> Column:
    """Expand the entries' ``field`` into a dense array of size ``length``, filling gaps with 0."""
    gap_length = f"{_next_position_sql(entries, length)} - entry.position - 1"
    padded_value = f"array_prepend(array_repeat(0D, {gap_length}), entry.{field})"
    return F.expr(
        f"""concat(array_repeat(0D, coalesce(get({entries}, 0).position, {length})),
                   flatten(transform({entries}, (entry, i) -> {padded_value})))"""
    )


def fill_forward_and_backward(entries: str, field: str, length: int) -> Column:
    """Forward-fill the entries' ``field`` into a dense array, backfilling any leading gap."""
    run_length = f"{_next_position_sql(entries, length)} - if(i = 0, 0, entry.position)"
    return F.expr(
        f"flatten(transform({entries}, (entry, i) -> array_repeat(entry.{field}, {run_length})))"
    )


def _next_position_sql(entries: str, length: int) -> str:
    return f"coalesce(get({entries}, i + 1).position, {length})"


def sorted_median_sql(sorted_array: str, count: str | int) -> str:
    """Build SQL for the median of a sorted array of ``count`` values (null if it is empty)."""
    lower_index = f"shiftright({count} - 1, 1)"
    upper_index = f"shiftright({count}, 1)"
    return (
        f"(get({sorted_array}, {lower_index}) + get({sorted_array}, {upper_index})) / 2"
    )


def median_of_first(columns: Sequence[str], count: str) -> Column:
    """Return the exact median of the first ``count`` columns, or 0 if ``count`` is 0.

    The columns must be non-null. Most monthly sales are 0, and rows with a majority of zeros have a
    median of 0, so they skip the sort. Binding the sorted array in a lambda also makes Spark split
    the projection's generated code; a dozen medians in one method are too large for the JVM to
    optimize.
    """
    nonzero_count = " + ".join(f"int({column} != 0)" for column in columns)
    sorted_array = f"sort_array(slice(array({', '.join(columns)}), 1, {count}))"
    median = f"transform(array({sorted_array}), ordered -> {sorted_median_sql('ordered', 'size(ordered)')})[0]"
    return F.expr(f"if({count} = 0 OR 2 * ({nonzero_count}) < {count}, 0D, {median})")


def median_of_non_null(values: Sequence[Column]) -> Column:
    """Return the exact row-wise median, ignoring nulls, or null if all values are null."""
    sorted_array = F.sort_array(F.array_compact(F.array(*values)))
    n = F.size(sorted_array)
    return (
        F.get(sorted_array, F.shiftright(n - 1, 1))
        + F.get(sorted_array, F.shiftright(n, 1))
    ) / 2

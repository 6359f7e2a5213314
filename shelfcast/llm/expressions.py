"""Column expressions and DataFrame helpers shared across operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = "://([^/?#]*)([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if reused in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, which must not contain nulls."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def url_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lowercase.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(text_or_empty(url), _URL, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _URL, 2)


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(""))


def to_valid_utf8(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the replacement character."""
    return F.make_valid_utf8(text_or_empty(column))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, overwriting any existing column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def unpack_rows(packed: DataFrame, *result_cols: str | Column) -> DataFrame:
    """Expand the ``row`` struct into the original input columns and add the result columns."""
    temp_col = unique_column_name(packed.select("row.*"), "results")
    unpacked = packed.select("row.*", F.struct(*result_cols).alias(temp_col))
    return with_struct_fields(unpacked, F.col(temp_col)).drop(temp_col)

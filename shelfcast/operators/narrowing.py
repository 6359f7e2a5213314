"""Downcasting of numeric columns to smaller types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import is_finite, nan_to_null
from shelfcast.functions.parsing import FLOATING_TYPES

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
# Maximum absolute rounding error allowed when downcasting a column to float.
FLOAT_TOLERANCE = 5e-4


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, ignoring missing columns and raising on integer overflow.

    The overflow check applies regardless of ANSI mode, so an id never wraps around.
    """
    dtypes = dict(df.dtypes)

    def cast_checked(name: str, target_type: str) -> Column:
        value = F.col(name)
        if INTEGER_BITS.get(target_type, 64) >= INTEGER_BITS.get(dtypes[name], 0):
            return value.cast(target_type)
        downcast = value.try_cast(target_type)
        overflow_error = F.raise_error(
            F.concat(F.lit(f"{name} does not fit {target_type}: "), value)
        )
        return F.when(value.isNotNull() & downcast.isNull(), overflow_error).otherwise(
            downcast
        )

    changed_types = {
        name: dtype for name, dtype in types.items() if dtypes.get(name, dtype) != dtype
    }
    return df.withColumns(
        {name: cast_checked(name, dtype) for name, dtype in changed_types.items()}
    )


def downcast_fixed(
    df: DataFrame, integer_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Downcast double to float and bigint to int, with column overrides in ``integer_types``."""
    downcasts = {"double": "float", "bigint": "int"}
    types = {name: downcasts[dtype] for name, dtype in df.dtypes if dtype in downcasts}
    return cast_columns(df, {**types, **(integer_types or {})})


def narrowest_types(df: DataFrame) -> DataFrame:
    """Return one row per numeric column with its ``column_name``, min, max and ``narrow_type``."""
    profiles = []
    for name, dtype in df.dtypes:
        if dtype in INTEGER_BITS:
            value = F.col(name)
            narrow_type = _integer_type(name)
        elif dtype in FLOATING_TYPES:
            value = nan_to_null(name)
            narrow_type = _floating_type(name)
        else:
            continue
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.min(value).cast("double").alias("min_value"),
                F.max(value).cast("double").alias("max_value"),
                narrow_type.alias("narrow_type"),
            )
        )
    if not profiles:
        raise ValueError("the table has no numeric column")
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def downcast_by_range(df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Cast each numeric column to its narrowest type, using a precomputed ``profile`` if given."""
    profile = narrowest_types(df) if profile is None else profile
    return cast_columns(
        df, dict(profile.select("column_name", "narrow_type").collect())
    )


def _integer_type(name: str) -> Column:
    low = F.coalesce(F.min(name), F.lit(0))
    high = F.coalesce(F.max(name), F.lit(0))
    limits = {dtype: 2 ** (bits - 1) for dtype, bits in INTEGER_BITS.items()}
    return F.coalesce(
        *(
            F.when((low >= -limit) & (high <= limit - 1), dtype)
            for dtype, limit in limits.items()
        )
    )


def _floating_type(name: str) -> Column:
    value = F.col(name).cast("double")
    rounding_error = F.when(
        is_finite(value), F.abs(value.cast("float").cast("double") - value)
    )
    return F.when(F.max(rounding_error) > FLOAT_TOLERANCE, "double").otherwise("float")

"""Parse strings into dates and numbers. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import is_finite, nan_to_null

# Strings that represent missing values in raw input.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")

_DATE_PATTERN = r"^([0-9][0-9]?)\.([0-9][0-9]?)\.(?!0000)([0-9]{4})\z"
_PADDED_DATE_PATTERN = r"^\d\d\.\d\d\.[1-9]\d\d\d\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]{1,18}\z"
# Capture groups: sign, integer part, fractional part, exponent.
_DECIMAL = r"^([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_BIGINT_DIGITS = 19


def missing_to_null(value: Column, dtype: str) -> Column:
    """Replace missing-value tokens and NaN with null. Strings are also trimmed."""
    if dtype == "string":
        trimmed = F.trim(value)
        return F.when(~trimmed.isin(*MISSING_TOKENS), trimmed)
    return nan_to_null(value) if dtype in FLOATING_TYPES else value


def parse_day(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a ``d.M.yyyy`` date. Leading zeros are optional and spaces are not allowed.

    Falls back to the Spark date patterns in ``extra_formats``.
    """
    # Fast path: the common zero-padded format is cheaper to match and has fixed field offsets.
    padded_iso = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    iso_date = F.when(text.rlike(_PADDED_DATE_PATTERN), padded_iso).when(
        text.rlike(_DATE_PATTERN), F.regexp_replace(text, _DATE_PATTERN, "$3-$2-$1")
    )
    fallback_dates = [F.try_to_date(text, pattern) for pattern in extra_formats]
    return F.coalesce(iso_date.try_cast("date"), *fallback_dates)


def parse_decimal(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    value = F.when(text.rlike(_DECIMAL), text).cast("double")
    return F.when(is_finite(value), value)


def parse_whole(text: Column) -> Column:
    """Parse an integer-valued string as a bigint: ``003``, ``3.0`` and ``0.3e1`` all give 3."""
    # Wrapping the rarely used slow path in a lambda excludes it from codegen. The generated code
    # would otherwise be too large for the JVM to compile.
    integer_text = F.transform(F.array(text), _as_plain_integer)[0]
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text)
        .otherwise(integer_text)
        .try_cast("bigint")
    )


def _as_plain_integer(text: Column) -> Column:
    """Shift the decimal point with string operations to avoid floating-point precision loss."""
    sign, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL, group) for group in (1, 3, 4)
    )
    digits = F.ltrim(F.regexp_replace(text, _DECIMAL, "$2$3"), F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    num_integer_digits = F.length(digits) - F.length(fraction) + shift
    num_significant_digits = F.length(F.rtrim(digits, F.lit("0")))
    return (
        F.when(~text.rlike(_DECIMAL), None)
        .when(digits == "", "0")
        .when(
            num_integer_digits.between(num_significant_digits, _BIGINT_DIGITS),
            F.concat(sign, F.rpad(digits, num_integer_digits.cast("int"), "0")),
        )
    )


def try_convert(value: Column, source_type: str, target_type: str) -> Column:
    """Convert between two Spark SQL types, given by name, returning null on failure.

    Unlike a cast, this never truncates a fractional value to an integer.
    """
    if source_type == target_type:
        return value
    if source_type == "string":
        if target_type == "date":
            return parse_day(value)
        if target_type in INTEGER_TYPES:
            return parse_whole(value).try_cast(target_type)
        if target_type in FLOATING_TYPES:
            return parse_decimal(value).cast(target_type)
    converted = value.try_cast(target_type)
    is_fractional_type = source_type in FLOATING_TYPES or source_type.startswith(
        "decimal"
    )
    if is_fractional_type and target_type in INTEGER_TYPES:
        return F.when(converted == value, converted)
    return converted

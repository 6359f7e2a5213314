"""Row-level features: name parsing, date parts and log transforms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, DATE, SHOP_ATTRIBUTES, SHOP_NAME
from shelfcast.functions.calendar import SEASONS, cyclical_month_encoding, season
from shelfcast.functions.text import normalized, nth_word

MONTH_START = "month_start"
UNKNOWN = "unknown"
_SATURDAY = 6


def add_shop_attributes(shops: DataFrame, default: str | None = UNKNOWN) -> DataFrame:
    """Add ``city`` and ``type_of_shop`` from the shop name's first two words, or ``default``."""
    return shops.withColumns(
        {
            name: F.coalesce(nth_word(SHOP_NAME, index), F.lit(default))
            for index, name in enumerate(SHOP_ATTRIBUTES)
        }
    )


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowercase the given columns and trim leading and trailing whitespace."""
    return df.withColumns({column: normalized(column) for column in columns})


def add_date_parts(df: DataFrame, column: str = DATE) -> DataFrame:
    """Add a date's year, month, month start, ISO week and weekday, and a weekend flag."""
    weekday = F.weekday(column) + 1
    return df.withColumns(
        {
            "sale_year": F.year(column),
            "sale_month": F.month(column),
            MONTH_START: F.trunc(column, "month"),
            "iso_week": F.weekofyear(column),
            "iso_weekday": weekday,
            "is_weekend": weekday >= _SATURDAY,
        }
    )


def add_season(df: DataFrame, labels: Sequence[str] = SEASONS) -> DataFrame:
    """Add the ``season`` of each row's month block. ``labels`` are ordered winter to autumn."""
    return df.withColumn("season", season(BLOCK, labels))


def add_cyclical_month(df: DataFrame, offset: int = 1) -> DataFrame:
    """Add ``month_sin`` and ``month_cos`` so that models treat December and January as adjacent.

    January is encoded at ``offset / 12`` of a full cycle.
    """
    return df.withColumns(
        {
            "month_sin": cyclical_month_encoding(BLOCK, math.sin, offset),
            "month_cos": cyclical_month_encoding(BLOCK, math.cos, offset),
        }
    )


def add_log1p(df: DataFrame, column: str) -> DataFrame:
    """Add ``log_<column>`` as ln(1 + value) to dampen outliers. Values <= -1 produce null."""
    return df.withColumn(f"log_{column}", F.log1p(column))

"""Calendar features derived from the month block. Block 0 is January, so block -1 is December."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import RATIO_TOLERANCE
from shelfcast.functions.series import array_literal

MONTHS_PER_YEAR = 12
MONTHS = range(1, MONTHS_PER_YEAR + 1)

# Season labels in calendar order, starting with winter (December to February).
SEASONS = ("winter", "spring", "summer", "autumn")
SEASONS_RUSSIAN = ("Зима", "Весна", "Лето", "Осень")


def lookup_by_month(
    block: Column | str, value_fn: Callable[[int], float | str]
) -> Column:
    """Look up a value by the block's calendar month (1 to 12)."""
    return array_literal([value_fn(month) for month in MONTHS])[
        F.pmod(block, MONTHS_PER_YEAR)
    ]


def season(block: Column | str, labels: Sequence[str] = SEASONS) -> Column:
    """Return the season label for the block."""
    return lookup_by_month(block, lambda month: labels[month % MONTHS_PER_YEAR // 3])


def cyclical_month_encoding(
    block: Column | str, trig_fn: Callable[[float], float], offset: int = 1
) -> Column:
    """Encode the month as a sine or cosine, with January at angle ``2 * pi * offset / 12``."""

    def encode_month(month: int) -> float:
        value = trig_fn(math.tau * (month - 1 + offset) / MONTHS_PER_YEAR)
        return 0.0 if abs(value) < RATIO_TOLERANCE else value

    return lookup_by_month(block, encode_month)

"""Configuration for the cleaning, validation and feature jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Shops that were registered twice: old id -> current id.
DUPLICATE_SHOP_IDS = {0: 57, 1: 58, 10: 11, 39: 40}

# First month after the sales history, which covers blocks 0 to 33 (January 2013 to October 2015).
FORECAST_BLOCK = 34


@dataclass(frozen=True)
class CleaningConfig:
    """Configuration for cleaning raw sales.

    Attributes:
        twin_shops: Mapping from duplicate shop ids to their canonical ids.
        extra_date_formats: Spark date patterns accepted in addition to ``d.M.yyyy``.
        years: First and last year to keep.
        clip_quantiles: Quantiles to which prices and counts are clipped.
        exact_clip: Use exact quantiles instead of single-pass approximations.
        price_cap: Maximum price in the cleaning variant that retains product returns.
        strict: Fail on malformed rows instead of quarantining them.
    """

    twin_shops: Mapping[int, int] = field(default_factory=DUPLICATE_SHOP_IDS.copy)
    extra_date_formats: tuple[str, ...] = ()
    years: tuple[int, int] = (2013, 2015)
    clip_quantiles: tuple[float, float] = (0.01, 0.99)
    exact_clip: bool = True
    price_cap: float = 50_000.0
    strict: bool = False

    def __post_init__(self) -> None:
        low, high = self.clip_quantiles
        if not 0 <= low <= high <= 1:
            raise ValueError(
                f"clip_quantiles must rise within 0 to 1, got {self.clip_quantiles}"
            )
        if self.years[0] > self.years[1]:
            raise ValueError(f"years must be given as (first, last), got {self.years}")


@dataclass(frozen=True)
class SalesBounds:
    """Inclusive upper bounds for the sales data contract. ``None`` disables a bound."""

    item_id: int | None = 23_000
    shop_id: int | None = 70
    date_block_num: int | None = FORECAST_BLOCK
    item_price: float | None = 400_000
    item_cnt_day: float | None = 3_000


@dataclass(frozen=True)
class IdTypes:
    """Spark SQL integer types for the id columns of a feature table."""

    shop_id: str = "bigint"
    item_id: str = "bigint"
    date_block_num: str = "int"
    item_category_id: str = "bigint"


# Supports shop ids, category ids and blocks up to 127, and item ids up to 32,767.
COMPACT_IDS = IdTypes(
    shop_id="tinyint",
    item_id="smallint",
    date_block_num="tinyint",
    item_category_id="tinyint",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for lag and rolling-window features.

    Attributes:
        lags: Offsets, in months, of the lagged unit counts.
        windows: Window sizes, in months, of the trailing medians.
        id_types: Integer types for the id columns of the output table.
    """

    lags: tuple[int, ...] = (1, 2, 3, 12)
    windows: tuple[int, ...] = (3, 6)
    id_types: IdTypes = IdTypes()

    def __post_init__(self) -> None:
        if any(months < 1 for months in (*self.lags, *self.windows)):
            raise ValueError("lags and windows must be at least one month")

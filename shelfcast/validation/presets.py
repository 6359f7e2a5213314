"""Predefined contracts for the daily sales and feature tables."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    CATEGORY_NAME,
    DATE,
    DAY_UNITS,
    ITEM,
    ITEM_AVERAGE,
    ITEM_NAME,
    LOG_LAG,
    MEASURES,
    MONTH_UNITS,
    PAIR_AVERAGE,
    PANEL_KEY,
    PRICE,
    PRICE_RANGE_COLUMNS,
    PRICE_INCREASE,
    SALE_KEY,
    SHOP,
    SHOP_NAME,
    lag_name,
    median_name,
)
from shelfcast.config import CleaningConfig, FeatureConfig, SalesBounds
from shelfcast.functions.calendar import MONTHS_PER_YEAR
from shelfcast.validation.contract import (
    Contract,
    Field,
    RowCheck,
    check_isin,
    check_range,
)

_ID_COLUMNS = (BLOCK, SHOP, ITEM)


def sales_contract(bounds: SalesBounds = SalesBounds()) -> Contract:
    """Build a strict contract for the six sales columns.

    Numeric values must be between 0 and their upper bound. Only price and count are nullable.
    """
    upper = asdict(bounds)
    fields = [
        Field(DATE, "date"),
        *(Field(name, "bigint", [check_range(0, upper[name])]) for name in _ID_COLUMNS),
        *(
            Field(name, "double", [check_range(0, upper[name])], nullable=True)
            for name in MEASURES
        ),
    ]
    return Contract("sales_contract", fields, strict=True, coerce=True)


def legacy_sales_contract(
    max_price: float = SalesBounds.item_price,
    max_count: float = SalesBounds.item_cnt_day,
) -> Contract:
    """Build the legacy sales contract: no upper bound on IDs, and a separate check per bound."""
    fields = [
        Field(DATE, "date"),
        *(Field(name, "bigint", [check_range(low=0)]) for name in _ID_COLUMNS),
        *(
            Field(
                name,
                "double",
                [check_range(low=0), check_range(high=upper)],
                nullable=True,
            )
            for name, upper in ((PRICE, max_price), (DAY_UNITS, max_count))
        ),
    ]
    return Contract("legacy_sales_contract", fields, strict=True, coerce=True)


def sales_rows_contract(first_year: int = CleaningConfig.years[0]) -> Contract:
    """Build a contract requiring one row per day, shop and item, with a block matching its date."""

    def block_matches_date(date: Column, block: Column) -> Column:
        return (
            block == MONTHS_PER_YEAR * (F.year(date) - first_year) + F.month(date) - 1
        )

    return Contract(
        "sales_rows_contract",
        [Field(DATE, "date", nullable=True)],
        unique=SALE_KEY,
        row_checks=[RowCheck("block_matches_date", [DATE, BLOCK], block_matches_date)],
    )


def features_contract(config: FeatureConfig = FeatureConfig()) -> Contract:
    """Build the feature table contract: one row per shop, item and block, extra columns allowed."""
    non_negative = [check_range(low=0)]
    string_columns = [ITEM_NAME, CATEGORY_NAME, SHOP_NAME, "city", "season"]
    history_columns = [
        *map(lag_name, config.lags),
        *map(median_name, config.windows),
        LOG_LAG,
    ]
    fields = [
        *(
            Field(name, dtype, non_negative)
            for name, dtype in asdict(config.id_types).items()
        ),
        *(
            Field(name, "float", non_negative)
            for name in (MONTH_UNITS, PRICE, *PRICE_RANGE_COLUMNS)
        ),
        *(Field(name, "string") for name in string_columns),
        Field("type_of_shop", "string", nullable=True),
        *(
            Field(name, "float", [check_range(-1, 1)])
            for name in ("month_sin", "month_cos")
        ),
        *(Field(name, "float", nullable=True) for name in history_columns),
        *(Field(name, "float") for name in (ITEM_AVERAGE, PAIR_AVERAGE)),
        Field(PRICE_INCREASE, "boolean", [check_isin([False, True])]),
    ]
    return Contract("features_contract", fields, unique=PANEL_KEY)

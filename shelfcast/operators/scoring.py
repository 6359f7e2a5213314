"""As-of feature lookups for a forecast month after the end of the historical data."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    ITEM,
    MAX_PRICE,
    MIN_PRICE,
    MONTH_UNITS,
    SHOP_ITEM_KEY,
    PANEL_KEY,
    PRICE,
    PRICE_INCREASE,
    SHOP,
    lag_name,
    median_name,
)
from shelfcast.config import FORECAST_BLOCK
from shelfcast.functions.series import median_of_non_null
from shelfcast.operators.aggregates import distinct_values
from shelfcast.operators.joins import lookup_aggregate
from shelfcast.operators.windows import price_range_columns
from shelfcast.sources.workspace import materialize


def history_at_period(
    pairs: DataFrame,
    panel: DataFrame,
    period: int = FORECAST_BLOCK,
    lags: Sequence[int] = (1, 2, 3, 12),
    windows: Sequence[int] = (3, 6),
    zero_fill_blocks: Collection[int] = (),
) -> DataFrame:
    """Add lags and rolling medians per shop-item pair, using calendar offsets from ``period``.

    A lag defaults to 0 if the panel has no matching row. Medians ignore missing rows and default
    to 0 if there are no values. In ``zero_fill_blocks``, missing rows count as 0 units instead.
    """
    blocks = get_lookback_blocks(period, lags, windows)
    units_columns = {block: f"_units_{period - block}" for block in blocks}
    block_column = F.col(BLOCK)
    units = F.col(MONTH_UNITS)
    zero = F.lit(0.0)
    pivoted_units = (
        panel.filter(block_column.isin(blocks))
        .groupBy(*SHOP_ITEM_KEY)
        .agg(
            *(
                F.max(F.when(block_column == block, units)).alias(units_columns[block])
                for block in blocks
            )
        )
    )

    def build_median(window_size: int) -> Column:
        values = [
            (
                F.coalesce(units_columns[block], zero)
                if block in zero_fill_blocks
                else F.col(units_columns[block])
            )
            for block in range(period - window_size, period)
        ]
        return F.coalesce(median_of_non_null(values), zero)

    return lookup_aggregate(pairs, pivoted_units, SHOP_ITEM_KEY).select(
        *pairs.columns,
        *(F.coalesce(units_columns[period - k], zero).alias(lag_name(k)) for k in lags),
        *(
            build_median(window_size).alias(median_name(window_size))
            for window_size in windows
        ),
    )


def history_from_sold_months(
    pairs: DataFrame,
    monthly_sales: DataFrame,
    period: int = FORECAST_BLOCK,
    lags: Sequence[int] = (1, 2, 3, 12),
    windows: Sequence[int] = (3, 6),
) -> DataFrame:
    """Compute :func:`history_at_period` as if ``monthly_sales`` were expanded to a dense grid.

    The grid is never generated, and only the lookback blocks are read.
    """
    in_lookback = F.col(BLOCK).isin(get_lookback_blocks(period, lags, windows))
    recent_sales = materialize(
        monthly_sales.filter(in_lookback).select(*PANEL_KEY, MONTH_UNITS),
        "recent-months",
    )
    observed_blocks = {
        block for (block,) in distinct_values(recent_sales, [BLOCK]).collect()
    }
    return history_at_period(
        pairs, recent_sales, period, lags, windows, observed_blocks
    )


def lags_at_period(
    pairs: DataFrame,
    panel: DataFrame,
    period: int = FORECAST_BLOCK,
    lags: Sequence[int] = (1, 2, 3, 12),
) -> DataFrame:
    """Add only the lag features from :func:`history_at_period`."""
    return history_at_period(pairs, panel, period, lags, windows=())


def rolling_median_at_period(
    pairs: DataFrame,
    panel: DataFrame,
    period: int = FORECAST_BLOCK,
    windows: Sequence[int] = (3, 6),
) -> DataFrame:
    """Add only the rolling medians from :func:`history_at_period`."""
    return history_at_period(pairs, panel, period, lags=(), windows=windows)


def latest_item_state(panel: DataFrame, period: int = FORECAST_BLOCK) -> DataFrame:
    """Return each item's latest price and increase flag, and its price range, before ``period``.

    Among rows with a price, the latest is the one with the highest block, then the highest shop id.
    """
    state_columns = (PRICE, PRICE_INCREASE)
    # Two steps on numeric keys use hash aggregation; one step on (block, shop) would force a sort.
    monthly_prices = (
        panel.filter((F.col(BLOCK) < period) & F.isnotnull(PRICE))
        .groupBy(ITEM, BLOCK)
        .agg(
            *(F.max_by(name, SHOP).alias(name) for name in state_columns),
            F.min(PRICE).alias(MIN_PRICE),
            F.max(PRICE).alias(MAX_PRICE),
        )
    )
    range_columns = price_range_columns(F.min(MIN_PRICE), F.max(MAX_PRICE))
    return monthly_prices.groupBy(ITEM).agg(
        *(F.max_by(name, BLOCK).alias(name) for name in state_columns),
        *(value.alias(name) for name, value in range_columns.items()),
    )


def get_lookback_blocks(
    period: int, lags: Sequence[int], windows: Sequence[int]
) -> list[int]:
    """Return the sorted blocks needed to compute the lags and rolling medians for ``period``."""
    offsets = {*lags, *range(1, max(windows, default=0) + 1)}
    return sorted(period - offset for offset in offsets)

"""The panel of active shop-item pairs: one row per pair and observed month since its first sale.

Most panel rows have no sales, so only months with sales are shuffled. They are collected into one
row per pair, bounded in size by the number of months, from which the panel's rows and features are
derived. The panel itself is never shuffled, joined or sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    ITEM,
    ITEM_AVERAGE,
    MONTH_UNITS,
    PANEL_KEY,
    PRICE,
    SHOP,
    lag_name,
    median_name,
)
from shelfcast.functions.series import POSITION, lagged, median_of_first
from shelfcast.operators.axes import Axis, observed_axis
from shelfcast.operators.shaping import (
    with_columns_evaluated_once,
    repartition_for_compute,
)
from shelfcast.operators.windows import price_change_columns, price_range_columns

UNIT_SERIES = "unit_series"
PRICE_SERIES = "price_series"
FIRST_POSITION = "first_position"
AGE = "age"

_SOLD_MONTH_COUNT = "sold_months"
_MIN_PRICE = "lowest_price"
_MAX_PRICE = "highest_price"


@dataclass(frozen=True)
class PairSeries:
    """One row per pair, with its ``unit_series`` and ``price_series`` over the ``months`` axis.

    Each pair's panel rows start at its ``first_position``.
    """

    pairs: DataFrame
    months: Axis

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> PairSeries:
        """Apply ``func``, such as a dimension join, before the pairs are exploded into months."""
        return replace(self, pairs=func(self.pairs))

    def with_item_features(self) -> PairSeries:
        """Add the columns of :meth:`item_features` to every pair."""
        item_window = Window.partitionBy(ITEM)
        columns = self._item_columns(lambda aggregate: aggregate.over(item_window))
        return replace(self, pairs=self.pairs.withColumns(columns))

    def item_features(self) -> DataFrame:
        """Return each item's price range and its mean units over all rows except the last.

        Months without sales count as 0 units at a price of 0.
        """
        columns = self._item_columns(lambda aggregate: aggregate)
        return self.pairs.groupBy(ITEM).agg(
            *(value.alias(name) for name, value in columns.items())
        )

    def rows(self, from_block: int | None = None) -> DataFrame:
        """Explode the pairs into panel rows, optionally starting at ``from_block``.

        Each row has its block, units, price and ``age``, the number of earlier rows for the pair.
        It retains the series and its ``position`` in them for lookups of other months.
        """
        start = 0 if from_block is None else self.months.count_below(from_block)
        positions_sql = (
            f"sequence(greatest({FIRST_POSITION}, {start}), {self.months.size - 1})"
        )
        pairs = self.pairs if start < self.months.size else self.pairs.limit(0)
        rows = pairs.withColumn(POSITION, F.explode(F.expr(positions_sql)))
        return self.months.add_value(rows, F.col(POSITION)).withColumns(
            {
                MONTH_UNITS: lagged(UNIT_SERIES),
                PRICE: lagged(PRICE_SERIES),
                AGE: F.col(POSITION) - F.col(FIRST_POSITION),
            }
        )

    def _item_columns(self, per_item: Callable[[Column], Column]) -> dict[str, Column]:
        zero = F.lit(0.0)
        row_count = self.months.size - F.col(FIRST_POSITION)
        last_units = F.max_by(
            F.coalesce(F.col(UNIT_SERIES)[self.months.size - 1], zero), SHOP
        )
        lagged_mean = F.try_divide(
            per_item(F.sum("total_units")) - per_item(last_units),
            per_item(F.sum(row_count)) - 1,
        )
        gap_price = F.when(F.col(_SOLD_MONTH_COUNT) < row_count, zero)
        return {
            ITEM_AVERAGE: F.coalesce(lagged_mean, zero),
            **price_range_columns(
                per_item(F.min(F.least(_MIN_PRICE, gap_price))),
                per_item(F.max(F.greatest(_MAX_PRICE, gap_price))),
            ),
        }


def build_pair_series(
    monthly: DataFrame, months: Axis | None = None, to_sort: int = 0
) -> PairSeries:
    """Aggregate monthly sales from one row per pair and block to one row per pair.

    The month axis defaults to the observed blocks, so months with no sales at all are skipped. The
    result is partitioned by item; even a hot item has at most one input row per shop and month.
    Rows from :func:`compact_monthly_history` may replace early months if ``months`` is given.

    A partitioned write sorts the rows of each task. ``to_sort`` is the number of months to be
    written that way; if set, the pair count is estimated first to keep that sort within memory.
    """
    months = months or observed_axis(monthly, BLOCK)
    pair_count = F.approx_count_distinct(F.xxhash64(SHOP, ITEM))
    sorted_rows = to_sort * monthly.agg(pair_count).first()[0] if to_sort else 0
    sales = F.collect_list(F.struct(POSITION, MONTH_UNITS, PRICE))
    pairs = (
        repartition_for_compute(
            months.add_position(monthly, POSITION), ITEM, sorted_rows=sorted_rows
        )
        .groupBy(ITEM, SHOP)
        .agg(
            F.min(POSITION).alias(FIRST_POSITION),
            F.sum(MONTH_UNITS).alias("total_units"),
            *_sales_summary_aggregates(monthly),
            F.map_from_arrays(sales[POSITION], sales[MONTH_UNITS]).alias(UNIT_SERIES),
            F.map_from_arrays(sales[POSITION], sales[PRICE]).alias(PRICE_SERIES),
        )
    )
    return PairSeries(pairs, months)


def compact_monthly_history(monthly: DataFrame) -> DataFrame:
    """Compact months older than any lag into one summary row per pair, at its first block.

    Preserves the statistics needed for item features. The input may include already compacted rows.
    """
    return monthly.groupBy(SHOP, ITEM).agg(
        F.min(BLOCK).alias(BLOCK),
        F.sum(MONTH_UNITS).alias(MONTH_UNITS),
        *_sales_summary_aggregates(monthly),
    )


def _sales_summary_aggregates(monthly: DataFrame) -> list[Column]:
    def get_or_default(name: str, default: Column) -> Column:
        return F.coalesce(name, default) if name in monthly.columns else default

    return [
        F.sum(get_or_default(_SOLD_MONTH_COUNT, F.lit(1))).alias(_SOLD_MONTH_COUNT),
        F.min(get_or_default(_MIN_PRICE, F.col(PRICE))).alias(_MIN_PRICE),
        F.max(get_or_default(_MAX_PRICE, F.col(PRICE))).alias(_MAX_PRICE),
    ]


def collect_series(
    totals: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Collect one row per key and ``position`` into a position-to-``value`` map per key."""
    series = F.map_from_entries(F.collect_list(F.struct(POSITION, value)))
    return repartition_for_compute(totals, *keys).groupBy(*keys).agg(series.alias(name))


def active_pair_grid(monthly: DataFrame) -> DataFrame:
    """Return one row per pair and observed block since its first sale, zero-filling the gaps."""
    return build_pair_series(monthly).rows().select(*PANEL_KEY, MONTH_UNITS, PRICE)


def add_history_features(
    rows: DataFrame,
    lags: Sequence[int],
    windows: Sequence[int] = (),
    partial: bool = False,
    units_before: Callable[[int], Column] = lambda offset: lagged(UNIT_SERIES, offset),
) -> DataFrame:
    """Add lagged units and trailing medians to :meth:`PairSeries.rows`; 0 without enough history.

    A median requires a full window, or just one earlier month if ``partial`` is set. All lags
    within the longest window are also added. For other inputs with an ``age`` column, pass
    ``units_before`` to define the lag lookup.
    """
    offsets = sorted({*lags, *range(1, max(windows, default=0) + 1)})

    def compute_median(window: int) -> Column:
        count_sql = f"if({AGE} >= {window}, {window}, {AGE if partial else 0})"
        return median_of_first([lag_name(k) for k in range(1, window + 1)], count_sql)

    return rows.withColumns(
        {lag_name(k): units_before(k) for k in offsets}
    ).withColumns({median_name(window): compute_median(window) for window in windows})


def add_price_change(rows: DataFrame) -> DataFrame:
    """Add the previous price, price change and price increase flag to :meth:`PairSeries.rows`."""
    previous_price = F.when(F.col(AGE) > 0, lagged(PRICE_SERIES, 1))
    changes = price_change_columns(F.col(PRICE), F.col("_previous"))
    return (
        with_columns_evaluated_once(rows, {"_previous": previous_price})
        .withColumns(changes)
        .drop("_previous")
    )

"""The dense grid: the Cartesian product of all observed months, shops and items.

An item's cells are indexed by month, then shop. A cell without sales has 0 units, and its price is
forward-filled, or backward-filled if no earlier cell has sales. Only cells with sales are shuffled,
once, by item. All other cells are generated within each partition.

Most cells are *idle*: the shop-item pair has no sales in that month or in any month its features
depend on. The grid can be run-length encoded, where a *run* is one cell plus the consecutive idle
cells that follow it in the same month.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    GRID_KEY,
    ITEM,
    ITEM_AVERAGE,
    MONTH_UNITS,
    PAIR_AVERAGE,
    PRICE,
    PRICE_RANGE_COLUMNS,
    PRICE_INCREASE,
    SHOP,
    lag_name,
    median_name,
)
from shelfcast.functions.numeric import is_price_increase
from shelfcast.functions.series import (
    POSITION,
    fill_forward_and_backward,
    fill_with_zeros,
    sorted_median_sql,
)
from shelfcast.operators import windows as panel_windows
from shelfcast.operators.axes import Axis, observed_axis
from shelfcast.operators.pair_series import AGE, add_history_features
from shelfcast.operators.shaping import repartition_for_compute
from shelfcast.session import run_concurrently
from shelfcast.sources.workspace import materialize

# The item's running min and max price through the end of the cell's month.
RUNNING_PRICE_COLUMNS = ("min_price_so_far", "max_price_so_far")
# The shop ids of a run's idle cells.
IDLE_SHOPS = "idle_shops"

_CELL_COLUMNS = (*GRID_KEY, MONTH_UNITS, PRICE, PRICE_INCREASE, *PRICE_RANGE_COLUMNS)
# An estimate, used only to size tasks.
_RUNS_PER_SOLD_CELL = 4


@dataclass(frozen=True)
class DenseGrid:
    """A dense grid over ``monthly`` sales: one row, with a price, per block, shop and item."""

    monthly: DataFrame
    months: Axis
    shops: Axis

    @classmethod
    def over(cls, monthly: DataFrame) -> DenseGrid:
        """Materialize the monthly sales for repeated reads and build the month and shop axes."""
        monthly = materialize(monthly, "monthly-sales")
        axis_builders = [
            partial(observed_axis, monthly, column) for column in (BLOCK, SHOP)
        ]
        return cls(monthly, *run_concurrently(monthly.sparkSession, *axis_builders))

    @property
    def cells_per_item(self) -> int:
        return self.months.size * self.shops.size

    def cells(self) -> DataFrame:
        """Return every cell with its units, price, price increase flag and item price range."""
        return self._all_cells(self._price_runs()).select(*_CELL_COLUMNS)

    def price_points(self, before_block: int) -> DataFrame:
        """Return, for each sale, the last cell before ``before_block`` filled with its price.

        This small subset has the same last cell and prices per item as the grid before that block.
        """
        cell_limit = self.months.count_below(before_block) * self.shops.size
        runs = self._price_runs().filter(F.col("_start") < cell_limit)
        last_cells = runs.withColumn("_cell", F.least("_end", F.lit(cell_limit - 1)))
        return self._describe(last_cells).select(*_CELL_COLUMNS)

    def features(self, lags: Sequence[int], windows: Sequence[int]) -> DataFrame:
        """Return :meth:`cells` with lags, partial-window trailing medians and lag-1 medians.

        ``item_avg_sales_month_lag1`` is the lag-1 median across shops in the same month, and
        ``shop_item_avg_lag1`` across all months of the same shop. Features are computed from
        per-item cell arrays, in which a shop's months are stored at a fixed stride.
        """
        months = self._item_months(
            self._add_arrays(self._sold_items(self.monthly.count()))
        )
        cells = months.withColumn(
            "_shop", F.expr(f"explode(sequence(0, {self.shops.size - 1}))")
        )
        return self._read_features(cells, lags, windows)

    def feature_runs(self, lags: Sequence[int], windows: Sequence[int]) -> DataFrame:
        """Return the rows of :meth:`features` that start a run, each with its ``idle_shops``.

        The encoding is lossless: :func:`expand_runs` restores all cells.
        """
        num_shops = self.shops.size
        num_cells = self.cells_per_item
        offsets = sorted({*lags, *range(max(windows, default=0) + 1)})
        offset_cells_sql = ", ".join(
            f"cell + {k * num_shops}" for k in offsets if k <= self.months.size
        )
        run_starts_sql = f"""sort_array(array_distinct(concat(
            sequence(0, {num_cells}, {num_shops}),
            flatten(transform(_steady.{POSITION}, shop -> sequence(shop, {num_cells}, {num_shops}))),
            flatten(transform(_sold.{POSITION}, cell -> array({offset_cells_sql}))))))"""
        items = self._add_arrays(
            self._sold_items(_RUNS_PER_SOLD_CELL * self.monthly.count())
        )
        months = self._item_months(items.withColumn("_starts", F.expr(run_starts_sql)))

        start_sql, end_sql = (
            f"int(array_position(_starts, ({AGE} + {k}) * {num_shops}))" for k in (0, 1)
        )
        idle_count = F.expr("_starts[_run + 1] - _starts[_run] - 1")
        runs = (
            months.withColumn(
                "_run", F.expr(f"explode(sequence({start_sql} - 1, {end_sql} - 2))")
            )
            .withColumn("_shop", F.expr(f"_starts[_run] - {AGE} * {num_shops}"))
            .withColumn(
                IDLE_SHOPS, F.slice(self.shops.array, F.col("_shop") + 2, idle_count)
            )
        )
        return self._read_features(runs, lags, windows, IDLE_SHOPS)

    def _item_months(self, items: DataFrame) -> DataFrame:
        """Explode items to one row per month, keeping the arrays and adding item-month features."""
        num_months = self.months.size
        num_shops = self.shops.size
        sorted_lags_sql = (
            f"sort_array(slice(_units, ({AGE} - 1) * {num_shops} + 1, {num_shops}))"
        )
        monthly_features = {
            ITEM_AVERAGE: F.expr(
                f"if({AGE} = 0, 0D, {sorted_median_sql(sorted_lags_sql, num_shops)})"
            ),
            **{
                name: F.expr(f"array_{stat}(slice(_monthly_{stat}, 1, {AGE} + 1))")
                for name, stat in zip(RUNNING_PRICE_COLUMNS, ("min", "max"))
            },
        }
        month_index = F.expr(f"explode(sequence(0, {num_months - 1}))")
        return items.withColumn(AGE, month_index).withColumns(monthly_features)

    def _read_features(
        self,
        cells: DataFrame,
        lags: Sequence[int],
        windows: Sequence[int],
        *extra_columns: str,
    ) -> DataFrame:
        """Compute cell features from item-month rows that each have a ``_shop`` index."""
        num_shops = self.shops.size

        def get_lagged_units(offset: int) -> Column:
            return F.expr(
                f"coalesce(get(_units, ({AGE} - {offset}) * {num_shops} + _shop), 0D)"
            )

        price, previous_price = (
            F.expr(f"get(_prices, {AGE} * {num_shops} + _shop - {k})") for k in (0, 1)
        )
        base_df = cells.withColumns(
            {
                MONTH_UNITS: get_lagged_units(0),
                PRICE: price,
                PRICE_INCREASE: is_price_increase(price, previous_price).cast("int"),
                PAIR_AVERAGE: F.expr("_pair_medians[_shop]"),
            }
        )
        history_df = add_history_features(
            base_df, lags, windows, partial=True, units_before=get_lagged_units
        )
        keyed_df = self.shops.add_value(
            self.months.add_value(history_df, F.col(AGE)), F.col("_shop")
        )
        history_columns = [
            *map(lag_name, lags),
            *map(median_name, windows),
            ITEM_AVERAGE,
            PAIR_AVERAGE,
        ]
        return keyed_df.select(
            *_CELL_COLUMNS, *history_columns, *RUNNING_PRICE_COLUMNS, *extra_columns
        )

    def _sold_cells(self, sorted_rows: int) -> DataFrame:
        indexed_df = self.shops.add_position(
            self.months.add_position(self.monthly, "_month"), "_shop"
        )
        cell_index = F.col("_month").cast("bigint") * self.shops.size + F.col("_shop")
        sales_df = indexed_df.select(
            ITEM, cell_index.alias(POSITION), "_shop", MONTH_UNITS, PRICE
        )
        return repartition_for_compute(sales_df, ITEM, sorted_rows=sorted_rows)

    def _price_runs(self) -> DataFrame:
        """Return each cell with sales and the inclusive range of cells filled with its price."""
        item_window = Window.partitionBy(ITEM).orderBy(POSITION)
        is_first_sale = F.lag(POSITION).over(item_window).isNull()
        runs = self._sold_cells(self.monthly.count()).withColumns(
            {
                "_start": F.when(is_first_sale, 0).otherwise(F.col(POSITION)),
                "_end": F.lead(POSITION, 1, self.cells_per_item).over(item_window) - 1,
            }
        )
        return panel_windows.item_price_range(
            panel_windows.add_price_increase_flag(runs, [POSITION])
        )

    def _all_cells(self, runs: DataFrame) -> DataFrame:
        return self._describe(
            runs.withColumn("_cell", F.explode(F.sequence("_start", "_end")))
        )

    def _describe(self, runs: DataFrame) -> DataFrame:
        """Resolve the month, shop, units and price increase flag for each row's ``_cell`` index."""
        cell_index = F.col("_cell")
        has_sales = cell_index == F.col(POSITION)
        cells = runs.withColumns(
            {
                MONTH_UNITS: F.when(has_sales, F.col(MONTH_UNITS)).otherwise(0.0),
                PRICE_INCREASE: F.when(has_sales, F.col(PRICE_INCREASE)).otherwise(0),
            }
        )
        cells = self.months.add_value(cells, F.floor(cell_index / self.shops.size))
        return self.shops.add_value(cells, cell_index % self.shops.size)

    def _sold_items(self, sorted_rows: int) -> DataFrame:
        """Aggregate each item's cells with sales, their sorted shop indices and price range."""
        entry = F.struct(
            F.col(POSITION).cast("int").alias(POSITION), "_shop", MONTH_UNITS, PRICE
        )
        price_range = panel_windows.price_range_columns(F.min(PRICE), F.max(PRICE))
        return (
            self._sold_cells(sorted_rows)
            .groupBy(ITEM)
            .agg(
                F.sort_array(F.collect_list(entry)).alias("_sold"),
                F.sort_array(F.collect_list(entry)["_shop"]).alias("_sellers"),
                *(value.alias(name) for name, value in price_range.items()),
            )
        )

    def _add_arrays(self, items: DataFrame) -> DataFrame:
        """Add dense arrays of each item's units, prices and per-shop lag-1 medians."""
        num_months = self.months.size
        num_shops = self.shops.size
        # A shop's median can be non-zero only if it sold the item in at least half of the months.
        # Such a shop appears at least that many times consecutively in the sorted _sellers array.
        is_frequent_seller_sql = f"NOT get(_sellers, i - 1) <=> shop AND get(_sellers, i + {(num_months - 1) // 2}) = shop"
        lag_sql = f"coalesce(get(_units, (month - 1) * {num_shops} + shop), 0D)"
        sorted_lags_sql = (
            f"sort_array(transform(sequence(0, {num_months - 1}), month -> {lag_sql}))"
        )
        median_sql = f"transform(array({sorted_lags_sql}), ordered -> {sorted_median_sql('ordered', num_months)})[0]"
        shop_medians_sql = f"""transform(filter(_sellers, (shop, i) -> {is_frequent_seller_sql}),
                               shop -> named_struct('{POSITION}', shop, 'median', {median_sql}))"""

        def aggregate_monthly_prices(stat: str) -> Column:
            stat_sql = (
                f"array_{stat}(slice(_prices, month * {num_shops} + 1, {num_shops}))"
            )
            return F.expr(
                f"transform(sequence(0, {num_months - 1}), month -> {stat_sql})"
            )

        dense_arrays = {
            "_units": fill_with_zeros("_sold", MONTH_UNITS, self.cells_per_item),
            "_prices": fill_forward_and_backward("_sold", PRICE, self.cells_per_item),
        }
        price_stats = {
            f"_monthly_{stat}": aggregate_monthly_prices(stat)
            for stat in ("min", "max")
        }
        return (
            items.withColumns(dense_arrays)
            .withColumns({"_steady": F.expr(shop_medians_sql), **price_stats})
            .withColumn(
                "_pair_medians", fill_with_zeros("_steady", "median", num_shops)
            )
        )


def expand_runs(runs: DataFrame, zero_columns: Sequence[str]) -> DataFrame:
    """Expand runs into cells. Idle cells get 0 in ``zero_columns`` and inherit the other values."""
    shops = F.concat(F.array(SHOP), IDLE_SHOPS)
    cells = runs.select("*", F.posexplode(shops).alias("_step", "_shop"))
    expanded = _zero_idle_cells(cells, zero_columns).withColumn(SHOP, F.col("_shop"))
    return expanded.drop(IDLE_SHOPS, "_step", "_shop")


def count_cells(
    runs: DataFrame, zero_columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count cells by ``keys`` without expanding idle cells. The keys must not include the shop."""
    weights = F.array(F.lit(1), F.size(IDLE_SHOPS))
    weighted_df = runs.select(
        "*", F.posexplode(weights).alias("_step", "_cells")
    ).filter("_cells > 0")
    return (
        _zero_idle_cells(weighted_df, zero_columns)
        .groupBy(*keys)
        .agg(F.sum("_cells").alias("count"))
    )


def _zero_idle_cells(cells: DataFrame, zero_columns: Sequence[str]) -> DataFrame:
    dtypes = dict(cells.dtypes)
    is_idle = F.col("_step") > 0
    return cells.withColumns(
        {
            name: F.when(is_idle, F.lit(0).cast(dtypes[name])).otherwise(F.col(name))
            for name in zero_columns
        }
    )


def dense_grid(monthly: DataFrame) -> DataFrame:
    """Expand monthly sales to every month, shop and item, zero-filling units and filling prices."""
    return DenseGrid.over(monthly).cells().select(*GRID_KEY, MONTH_UNITS, PRICE)

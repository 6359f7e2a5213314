"""Streaming jobs over raw sales rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_FIELDS,
    DATE,
    DAY_UNITS,
    ITEM,
    LINE,
    MAX_PRICE,
    MIN_PRICE,
    MONTH_UNITS,
    PANEL_KEY,
    PRICE,
    PRICE_INCREASE,
    SALE_KEY,
)
from shelfcast.config import CleaningConfig
from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.cleaning import dedup_by_key, filter_positive, parse_dates
from shelfcast.operators.merging import MergedTable
from shelfcast.operators.ordering import RANK, top_k_per_group
from shelfcast.plans import cleaning
from shelfcast.session import run_concurrently
from shelfcast.sources.versioned import (
    PARTITION_BY_BLOCK,
    PARTITION_BY_CALENDAR_MONTH,
    VersionedTable,
)
from shelfcast.streaming.job import StreamJob


class CleanSalesStream(StreamJob):
    """Deduplicates sales to the first row per day, shop and item, and quarantines malformed rows.

    A first row that is a return or falls outside the configured years is filtered out on read,
    but still stored so that later rows with the same key are dropped as duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: CleaningConfig = CleaningConfig(),
    ) -> None:
        super().__init__(spark, folder)
        self.config = config
        self.first_rows = MergedTable(
            VersionedTable(spark, f"{folder}/first_rows", PARTITION_BY_CALENDAR_MONTH),
            partial(dedup_by_key, keys=SALE_KEY),
        )
        self.unreadable = VersionedTable(spark, f"{folder}/unreadable")

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        flagged_df = cleaning.flag_unreadable_rows(batch_df, self.config)

        def quarantine_unreadable_rows() -> None:
            if not self.unreadable.has_applied(batch_id):
                self.unreadable.append(
                    cleaning.filter_unreadable_rows(flagged_df), batch_id
                )

        run_concurrently(
            self.spark,
            lambda: self.first_rows.add(
                cleaning.filter_readable_rows(flagged_df), batch_id
            ),
            quarantine_unreadable_rows,
        )

    def read(self) -> DataFrame:
        """Return the cleaned, unclipped daily sales with their source ``line_no``."""
        outcome = cleaning.first_row_outcome(self.config)
        valid_df = self.first_rows.read().filter(outcome == cleaning.KEPT)
        return valid_df.withColumn(BLOCK, F.col(BLOCK).cast("bigint")).select(
            *DAILY_FIELDS, LINE
        )


class MonthlySalesStream(StreamJob):
    """Maintains running monthly totals per shop and item."""

    columns = (*PANEL_KEY, PRICE, DAY_UNITS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.months = MergedTable(
            VersionedTable(spark, f"{folder}/months", PARTITION_BY_BLOCK), self._add_up
        )

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        price = nan_to_null(PRICE)
        increments_df = batch_df.dropna(subset=list(PANEL_KEY)).select(
            *PANEL_KEY,
            F.lit(1).alias("row_count"),
            F.coalesce(nan_to_null(DAY_UNITS), F.lit(0.0)).alias(MONTH_UNITS),
            price.alias("price_sum"),
            price.isNotNull().cast("int").alias("priced_rows"),
        )
        self.months.add(increments_df, batch_id)

    def read(self) -> DataFrame:
        """Return the row count, net units and mean price per shop, item and block."""
        mean_price = F.try_divide("price_sum", "priced_rows").alias(PRICE)
        return self.months.read().select(
            *PANEL_KEY, "row_count", MONTH_UNITS, mean_price
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in PANEL_KEY]
        return df.groupBy(*PANEL_KEY).agg(*sums)


class ItemPriceStream(StreamJob):
    """Tracks each item's latest price, whether it increased, and its min and max prices.

    State is limited to the two latest rows per item, each with the running min and max. A
    late-arriving row can only replace one of those two, so older rows are never needed.
    """

    columns = (ITEM, DATE, LINE, PRICE)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.latest = MergedTable(
            VersionedTable(spark, f"{folder}/latest_rows"), self._reduce
        )

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        prices_df = parse_dates(filter_positive(batch_df).select(*self.columns))
        updates_df = prices_df.dropna(subset=[ITEM, DATE]).withColumns(
            {MIN_PRICE: F.col(PRICE), MAX_PRICE: F.col(PRICE)}
        )
        self.latest.add(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row of price statistics per item."""
        last, previous = (
            F.max(F.when(F.col(RANK) == rank, F.col(PRICE))) for rank in (1, 2)
        )
        return (
            self.latest.read()
            .groupBy(ITEM)
            .agg(
                F.max(DATE).alias("last_date"),
                last.alias("last_price"),
                F.coalesce(last > previous, F.lit(False)).alias(PRICE_INCREASE),
                F.min(MIN_PRICE).alias(MIN_PRICE),
                F.max(MAX_PRICE).alias(MAX_PRICE),
            )
        )

    @staticmethod
    def _reduce(df: DataFrame) -> DataFrame:
        """Return the two latest rows per item, joined with the item's min and max prices.

        Both the top-k and the aggregation reduce hot keys map-side, before the shuffle.
        """
        newest_first = [F.desc(DATE), F.desc(LINE)]
        latest_df = top_k_per_group(
            df.select(ITEM, DATE, LINE, PRICE), [ITEM], newest_first, 2
        )
        price_range_df = df.groupBy(ITEM).agg(
            F.min(MIN_PRICE).alias(MIN_PRICE), F.max(MAX_PRICE).alias(MAX_PRICE)
        )
        return latest_df.join(price_range_df, ITEM)

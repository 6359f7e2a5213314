"""Daily, monthly and feature tables updated incrementally from new or late-arriving sales.

Every update is atomic and idempotent.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_FIELDS,
    DAY_UNITS,
    ITEM,
    MONTH_UNITS,
    PANEL_KEY,
    PRICE,
    SALE_KEY,
    SALES_FIELDS,
    UPLOAD,
    UPLOAD_LINE,
)
from shelfcast.config import CleaningConfig, FeatureConfig
from shelfcast.operators.aggregates import monthly_sales
from shelfcast.operators.axes import literal_axis
from shelfcast.operators.cleaning import dedup_by_key, fill_nulls, first_null_column
from shelfcast.operators.joins import lookup_columns, union_batches
from shelfcast.operators.merging import insert_missing
from shelfcast.operators.narrowing import downcast_fixed
from shelfcast.operators.pair_series import compact_monthly_history, build_pair_series
from shelfcast.plans.cleaning import KEPT, REASON, first_row_outcome
from shelfcast.plans.features import (
    ITEM_LEVEL_COLUMNS,
    feature_columns,
    build_feature_rows,
    enrich_pairs,
)
from shelfcast.plans.uploads import deduplicate_lines
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.versioned import (
    PARTITION_BY_BLOCK,
    PARTITION_BY_CALENDAR_MONTH,
    VersionedTable,
)
from shelfcast.sources.workspace import materialize
from shelfcast.validation import coerce_to_contract, sales_contract
from shelfcast.validation.enforce import RAW_VALUES

# Each item row is an ID and four floats, so this also bounds the broadcast size in bytes.
MAX_BROADCAST_ITEMS = 3_000_000

_DAY_COUNT = "day_count"
_LATE_DAYS = "late_days"
_PRICE_SUM = "price_sum"
_LEDGER_VERSION = "ledger_version"
_TOTALS_PER_PENDING_LINE = 4
_ROWS_VERSION = "rows_version"
_UNTIL_BLOCK = "until_block"


class DailySalesStore:
    """Daily sales with one row per day, shop and item, partitioned by calendar month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, PARTITION_BY_CALENDAR_MONTH)

    def create(self, daily: DataFrame) -> None:
        """Initialize the table from cleaned, unclipped daily sales."""
        null_line_no = F.lit(None).cast("bigint").alias(UPLOAD_LINE)
        self.table.overwrite(daily.select(*DAILY_FIELDS, null_line_no))

    def merge_uploads(
        self,
        uploads: DataFrame,
        rejects_path: str,
        config: CleaningConfig = CleaningConfig(),
    ) -> None:
        """Insert the first valid uploaded line for each key not already in the table.

        A line is valid if all fields parse, no amount is negative and its year is in range.
        Invalid lines are written to ``rejects_path`` with their raw values and rejection reason.
        """
        typed_df = coerce_to_contract(deduplicate_lines(uploads), sales_contract())
        parse_error = F.concat(F.lit("unreadable "), first_null_column(SALES_FIELDS))
        is_valid = F.col(REASON) == KEPT
        flagged_df = typed_df.withColumn(
            REASON, F.coalesce(parse_error, first_row_outcome(config))
        )
        lines = materialize(
            flagged_df.withColumn(RAW_VALUES, F.when(~is_valid, F.col(RAW_VALUES))),
            "uploaded-lines",
        )
        valid_df = lines.filter(is_valid).select(*DAILY_FIELDS, UPLOAD_LINE)
        deduped_df = dedup_by_key(valid_df, SALE_KEY, order_by=UPLOAD_LINE)
        rejects_df = lines.filter(~is_valid).select(
            UPLOAD_LINE, UPLOAD, f"{RAW_VALUES}.*", REASON
        )
        run_concurrently(
            self.table.spark,
            lambda: insert_missing(self.table, deduped_df, SALE_KEY),
            lambda: write_parquet(rejects_df, rejects_path),
        )

    def read(self) -> DataFrame:
        """Read the daily sales. ``upload_line_no`` identifies a late-arriving row's source line."""
        return self.table.read()


class MonthlySalesStore:
    """Monthly totals per shop and item, partitioned by block.

    An upsert only appends its new lines to a ledger, so no line counts twice even if two upserts
    overlap. Reading adds the ledger's latest lines to the totals. Once they number a quarter of the
    totals' rows they are folded in, which keeps the cost of rewriting in proportion to them.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.totals = VersionedTable(spark, f"{base_dir}/totals", PARTITION_BY_BLOCK)
        self.ledger = VersionedTable(
            spark, f"{base_dir}/late_lines", PARTITION_BY_BLOCK
        )

    def create(self, daily: DataFrame) -> None:
        """Initialize the table from daily sales."""
        empty_df = daily.limit(0).withColumn(UPLOAD_LINE, F.lit(None).cast("bigint"))
        self.ledger.overwrite(self._ledger_rows(empty_df))
        self._store_totals(_add_up(_to_monthly_totals_schema(daily, late=False)))

    def upsert(self, late: DataFrame) -> None:
        """Upsert late-arriving rows from a :class:`DailySalesStore` into the monthly totals."""
        insert_missing(
            self.ledger, self._ledger_rows(late).distinct(), [BLOCK, UPLOAD_LINE]
        )
        totals, pending = self._parts()
        if _TOTALS_PER_PENDING_LINE * pending.count() > totals.count():
            self._store_totals(self._merged())

    def read(self) -> DataFrame:
        """Read the totals, with an ``origin`` of 'stored', 'inserted' or 'updated'."""
        days, late = F.col(_DAY_COUNT), F.col(_LATE_DAYS)
        origin = (
            F.when(late == 0, "stored")
            .when(late == days, "inserted")
            .otherwise("updated")
        )
        mean_price = F.col(_PRICE_SUM) / days
        return self._merged().select(
            *PANEL_KEY,
            MONTH_UNITS,
            mean_price.alias(PRICE),
            _DAY_COUNT,
            origin.alias("origin"),
        )

    def _ledger_rows(self, late: DataFrame) -> DataFrame:
        next_version = F.lit(self.ledger.manifest().version + 1).alias(_LEDGER_VERSION)
        return late.select(*PANEL_KEY, UPLOAD_LINE, DAY_UNITS, PRICE, next_version)

    def _store_totals(self, totals: DataFrame) -> None:
        """Overwrite the totals, using the last ledger version they include as the batch number."""
        self.totals.overwrite(totals, batch=self.ledger.manifest().version)

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        manifest = self.totals.manifest()
        pending = self.ledger.read().filter(
            F.col(_LEDGER_VERSION) > manifest.last_batch
        )
        return self.totals.read(manifest=manifest), _to_monthly_totals_schema(
            pending, late=True
        )

    def _merged(self) -> DataFrame:
        totals, pending = self._parts()
        matched_df = totals.join(pending, list(PANEL_KEY), "left_semi")
        unmatched_df = totals.join(pending, list(PANEL_KEY), "left_anti")
        return unmatched_df.unionByName(_add_up(matched_df.unionByName(pending)))


def _to_monthly_totals_schema(daily: DataFrame, late: bool) -> DataFrame:
    return daily.select(
        *PANEL_KEY,
        F.col(DAY_UNITS).alias(MONTH_UNITS),
        F.col(PRICE).alias(_PRICE_SUM),
        F.lit(1).alias(_DAY_COUNT),
        F.lit(int(late)).alias(_LATE_DAYS),
    )


def _add_up(totals: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in (MONTH_UNITS, _PRICE_SUM, _DAY_COUNT, _LATE_DAYS)
    )
    return totals.groupBy(*PANEL_KEY).agg(*sums)


class FeatureStore:
    """A feature table that is refreshed incrementally, computing only the new months.

    Attributes:
        features: Feature rows by block, excluding item-level columns. A refresh adds blocks.
        items: Item-level columns, one row per item, for the current and previous feature versions.
        months: Monthly sales in double precision, so earlier daily sales are not needed.
        condensed: Compacted history, one row per pair, for months beyond the next block's lookback.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        config: FeatureConfig = FeatureConfig(),
    ) -> None:
        self.config = config
        self.features = VersionedTable(
            spark, f"{base_dir}/features", BLOCK, rebalance=False
        )
        self.items = VersionedTable(
            spark, f"{base_dir}/items", _ROWS_VERSION, rebalance=False
        )
        self.months = VersionedTable(spark, f"{base_dir}/months", BLOCK)
        self.condensed = VersionedTable(
            spark, f"{base_dir}/condensed", _UNTIL_BLOCK, rebalance=False
        )

    def create(self, daily: DataFrame, dimensions: Dimensions) -> None:
        """Initialize the table from cleaned daily sales."""
        self.months.overwrite(monthly_sales(fill_nulls(daily)))
        self._build_from(
            min(_list_partitions(self.months), default=0), dimensions, fresh=True
        )

    def refresh(self, daily: DataFrame, dimensions: Dimensions) -> None:
        """Ingest the complete daily sales for one or more blocks.

        Feature rows are rebuilt from the earliest of these blocks onward; earlier rows are not
        read. Readers see the previous version of the table until the final commit.
        """
        blocks = self.months.partitions_of(daily.dropna(subset=list(PANEL_KEY)))
        self.months.replace(blocks, monthly_sales(fill_nulls(daily)))
        # Include months that an interrupted refresh left without feature rows.
        pending = {
            *map(int, blocks),
            *(_list_partitions(self.months) - _list_partitions(self.features)),
        }
        if pending:
            self._build_from(min(pending), dimensions)

    def read(self) -> DataFrame:
        """The whole table. Its rows are shuffled only beyond ``MAX_BROADCAST_ITEMS`` items."""
        manifest = self.features.manifest()
        items = self.items.read({str(manifest.version)})
        if items.count() <= MAX_BROADCAST_ITEMS:
            items = F.broadcast(items)
        df = lookup_columns(
            self.features.read(manifest=manifest), items, ITEM, ITEM_LEVEL_COLUMNS
        )
        return df.select(*feature_columns(self.config))

    def _build_from(
        self, first_block: int, dimensions: Dimensions, fresh: bool = False
    ) -> None:
        blocks = sorted(_list_partitions(self.months))
        lookback = max([1, *self.config.lags, *self.config.windows])
        start_index = bisect_left(blocks, first_block)
        compactable_blocks = blocks[: max(0, start_index - lookback)]
        monthly = self._months(may_condense=[] if fresh else compactable_blocks)
        months = literal_axis(BLOCK, blocks, dict(monthly.dtypes)[BLOCK])
        series = build_pair_series(monthly, months, to_sort=months.size - start_index)
        version = self.features.manifest().version

        def write_items() -> None:
            items = downcast_fixed(
                series.item_features(), {ITEM: self.config.id_types.item_id}
            )
            stale_versions = self.items.manifest().folders.keys() - {str(version)}
            self.items.replace(
                stale_versions, items.withColumn(_ROWS_VERSION, F.lit(version + 1))
            )

        def compact_history() -> None:
            cutoff = F.lit(max(blocks[:-lookback], default=None)).cast("bigint")
            compacted_df = compact_monthly_history(
                monthly.filter(F.col(BLOCK) <= cutoff)
            )
            self.condensed.overwrite(compacted_df.withColumn(_UNTIL_BLOCK, cutoff))

        def build_rows() -> DataFrame:
            columns = [
                name
                for name in feature_columns(self.config)
                if name not in ITEM_LEVEL_COLUMNS
            ]
            return build_feature_rows(
                enrich_pairs(series, dimensions), self.config, first_block, columns
            )

        *_, features_df = run_concurrently(
            self.features.spark, write_items, compact_history, build_rows
        )
        stale_blocks = {
            block
            for block in _list_partitions(self.features)
            if fresh or block >= first_block
        }
        self.features.replace(set(map(str, stale_blocks)), features_df)

    def _months(self, may_condense: Collection[int]) -> DataFrame:
        """Read all monthly sales, using compacted history if its cutoff is in ``may_condense``."""
        for cutoff in _list_partitions(self.condensed).intersection(may_condense):
            recent_df = self.months.read(
                {str(n) for n in _list_partitions(self.months) if n > cutoff}
            )
            return union_batches([recent_df, self.condensed.read().drop(_UNTIL_BLOCK)])
        return self.months.read()


def _list_partitions(table: VersionedTable) -> set[int]:
    return set(map(int, table.manifest().folders))

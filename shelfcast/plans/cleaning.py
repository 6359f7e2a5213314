"""Three cleaning pipelines for raw daily sales.

* ``clean_sales`` feeds the feature table: one clipped, non-negative row per day, shop and item.
* ``clean_sales_legacy`` drops returns first and does not merge shop ids or clip outliers.
* ``repair_sales`` keeps returns and feeds the dense features.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_FIELDS,
    DATE,
    DAY_UNITS,
    ITEM,
    LABELS,
    LINE,
    MEASURES,
    PANEL_KEY,
    PRICE,
    SALE_KEY,
    SALES_FIELDS,
    SHOP,
)
from shelfcast.config import CleaningConfig
from shelfcast.functions.numeric import AMOUNT_TOLERANCE, remapped, total
from shelfcast.operators import cleaning
from shelfcast.operators.attributes import MONTH_START
from shelfcast.operators.joins import enrich
from shelfcast.operators.shaping import repartition_for_aggregation
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Rows with a null in any of these are rejected. The first null column is the rejection reason.
REQUIRED = (DATE, ITEM, SHOP, BLOCK)
REASON = "reason"
OUTCOME = "outcome"

UNREADABLE = "unreadable"
DUPLICATE = "duplicate"
NEGATIVE = "negative_or_missing"
OUTSIDE_YEARS = "outside_years"
KEPT = "kept"

_RAW_DATE = "date_text"
_KEY_ROW_COUNT = "copies"


@dataclass(frozen=True)
class CleaningCounts:
    """Raw row counts by cleaning outcome. ``unreadable`` is broken down by invalid column."""

    unreadable: dict[str, int]
    duplicate: int
    negative_or_missing: int
    outside_years: int
    kept: int

    @property
    def raw(self) -> int:
        removed = self.duplicate + self.negative_or_missing + self.outside_years
        return sum(self.unreadable.values()) + removed + self.kept


def typed_sales(raw: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """All raw rows with twin shops merged, and with null for NaN and for unreadable dates."""
    return (
        raw.select(LINE, *SALES_FIELDS)
        .transform(cleaning.parse_dates, extra_formats=config.extra_date_formats)
        .transform(cleaning.nans_to_nulls)
        .transform(cleaning.remap_ids, mapping=config.twin_shops)
    )


def flag_unreadable_rows(
    raw: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Parse raw rows. Unreadable rows get a ``reason`` and keep their raw date and shop id."""
    parsed = cleaning.parse_dates(
        raw.select(LINE, *SALES_FIELDS, F.col(DATE).cast("string").alias(_RAW_DATE)),
        extra_formats=config.extra_date_formats,
    )
    shop = F.col(SHOP)
    is_unreadable = F.isnotnull(REASON)
    return parsed.withColumn(REASON, cleaning.first_null_column(REQUIRED)).withColumns(
        {
            _RAW_DATE: F.when(is_unreadable, F.col(_RAW_DATE)),
            SHOP: F.when(is_unreadable, shop).otherwise(
                remapped(shop, config.twin_shops)
            ),
        }
    )


def filter_readable_rows(flagged: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return flagged.filter(F.isnull(REASON)).select(LINE, *SALES_FIELDS)


def filter_unreadable_rows(flagged: DataFrame) -> DataFrame:
    """Return the unreadable rows of flagged or screened sales, with raw values and a reason."""
    rows = flagged.filter(F.isnotnull(REASON)).withColumn(DATE, F.col(_RAW_DATE))
    return rows.select(
        LINE, *SALES_FIELDS, F.concat(F.lit("unreadable "), REASON).alias(REASON)
    )


def first_row_outcome(config: CleaningConfig) -> Column:
    """Return the outcome expression for the first row of each day, shop and item."""
    return (
        F.when(~cleaning.all_non_negative(), NEGATIVE)
        .when(~cleaning.in_years(DATE, *config.years), OUTSIDE_YEARS)
        .otherwise(KEPT)
    )


def screen_sales(
    raw: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Deduplicate and classify raw rows in one pass and one shuffle.

    The result contains every unreadable row and the first row of each day, shop and item, with its
    ``outcome`` and its key's row count in ``copies``. Deduplication runs before the non-negative
    check, so a key whose first row is a return is excluded from the cleaned sales entirely.
    """
    flagged = flag_unreadable_rows(raw, config)
    # Give each unreadable row a unique key so that deduplication preserves it.
    keyed = flagged.withColumn("_alone", F.when(F.isnotnull(REASON), F.col(LINE))).drop(
        REASON
    )
    partitioned = repartition_for_aggregation(keyed, *SALE_KEY)
    deduped = cleaning.dedup_by_key(
        partitioned, [*SALE_KEY, "_alone", _RAW_DATE], count_as=_KEY_ROW_COUNT
    )
    outcome = F.when(F.isnotnull(REASON), UNREADABLE).otherwise(
        first_row_outcome(config)
    )
    return (
        deduped.drop("_alone")
        .withColumn(REASON, cleaning.first_null_column(REQUIRED))
        .withColumn(OUTCOME, outcome)
    )


def screen_sales_legacy(
    raw: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Run :func:`screen_sales` on the non-negative rows, without merging duplicate shop ids."""
    return screen_sales(
        cleaning.filter_non_negative(raw), replace(config, twin_shops={})
    )


def materialize_screened_rows(screened: DataFrame) -> DataFrame:
    """Materialize screened rows for reuse, keeping line numbers only for unreadable rows.

    The other line numbers are unused downstream, compress poorly and would double the table size.
    """
    line_number = F.when(F.isnotnull(REASON), F.col(LINE))
    return materialize(screened.withColumn(LINE, line_number), "screened-sales", "zstd")


def filter_valid_sales(screened: DataFrame) -> DataFrame:
    """Return the rows that passed screening, in the daily sales schema."""
    valid_sales = screened.filter(F.col(OUTCOME) == KEPT)
    return valid_sales.withColumn(BLOCK, F.col(BLOCK).cast("bigint")).select(
        *DAILY_FIELDS
    )


def clip_outliers(
    daily: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Clip the prices and unit counts of a materialized table to the configured quantiles."""
    return cleaning.winsorize(
        daily, MEASURES, *config.clip_quantiles, exact=config.exact_clip
    )


def clean_sales(raw: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Merge shop ids, deduplicate, drop returns and out-of-range years, and clip outliers."""
    _enforce_required_values(raw, config)
    return clip_outliers(
        materialize(filter_valid_sales(screen_sales(raw, config)), "kept-sales"), config
    )


def clean_sales_legacy(
    raw: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Drop returns, then deduplicate by key and drop out-of-range years.

    A sale listed after a return with the same key is kept.
    """
    _enforce_required_values(cleaning.filter_non_negative(raw), config)
    return filter_valid_sales(screen_sales_legacy(raw, config))


def repair_sales(
    raw: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Filter to positive prices, merge shop ids, sum duplicates, cap prices and mark returns."""
    _enforce_required_values(raw, config)
    return (
        filter_readable_rows(
            flag_unreadable_rows(cleaning.filter_positive(raw), config)
        )
        .transform(cleaning.nans_to_nulls)
        .transform(cleaning.merge_duplicate_sales, split_by=PANEL_KEY)
        .transform(cleaning.cap_values, upper=config.price_cap)
        .transform(cleaning.derive_returns)
    )


def clean_sales_keep_returns(
    raw: DataFrame, dimensions: Dimensions, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Run :func:`repair_sales` and join the item, category and shop labels."""
    enriched = enrich(repair_sales(raw, config), *dimensions)
    return enriched.select(LINE, *SALES_FIELDS, *LABELS, cleaning.RETURNS)


def cleaning_audit(
    raw: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return the ``row_count`` per ``outcome`` of :func:`clean_sales`, covering every raw row."""
    outcomes = [UNREADABLE, DUPLICATE, NEGATIVE, OUTSIDE_YEARS, KEPT]
    return _aggregate_outcome_counts(screen_sales(raw, config)).unpivot(
        [], outcomes, OUTCOME, "row_count"
    )


def count_outcomes(screened: DataFrame) -> CleaningCounts:
    """Count the raw rows by cleaning outcome and log the result."""
    row = _aggregate_outcome_counts(screened).first()
    unreadable_counts = {column: row[column] for column in REQUIRED}
    counts = CleaningCounts(
        unreadable_counts, row[DUPLICATE], row[NEGATIVE], row[OUTSIDE_YEARS], row[KEPT]
    )
    logger.info("screened %d sales rows: %s", counts.raw, counts)
    return counts


def run_cleaning(
    raw: DataFrame,
    output_dir: str,
    config: CleaningConfig = CleaningConfig(),
    legacy: bool = False,
) -> DataFrame:
    """Write ``cleaned`` and ``unreadable`` tables, log the counts and return the cleaned table.

    Raises:
        UnreadableRowsError: In strict mode, before anything is written.
    """
    screen_fn = screen_sales_legacy if legacy else screen_sales
    screened = materialize_screened_rows(screen_fn(raw, config))
    counts = count_outcomes(screened)
    if config.strict and any(counts.unreadable.values()):
        raise cleaning.UnreadableRowsError(counts.unreadable)

    def write_cleaned() -> DataFrame:
        valid_sales = filter_valid_sales(screened)
        return write_parquet(
            valid_sales if legacy else clip_outliers(valid_sales, config),
            f"{output_dir}/cleaned",
        )

    cleaned, _ = run_concurrently(
        raw.sparkSession,
        write_cleaned,
        lambda: write_parquet(
            filter_unreadable_rows(screened), f"{output_dir}/unreadable"
        ),
    )
    return cleaned


def run_repair(
    raw: DataFrame,
    dimensions: Dimensions,
    output_dir: str,
    config: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Write ``repaired`` and ``unreadable`` tables and return the repaired table."""
    enriched = clean_sales_keep_returns(raw, dimensions, config)
    unreadable = filter_unreadable_rows(flag_unreadable_rows(raw, config))
    repaired, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_parquet(enriched, f"{output_dir}/repaired"),
        lambda: write_parquet(unreadable, f"{output_dir}/unreadable"),
    )
    return repaired


def compare_daily_sales(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Reconcile two tables by calendar month: unmatched, changed and equal rows, and unit sums."""
    values = F.struct(BLOCK, PRICE, DAY_UNITS)
    joined = current.select(*SALE_KEY, values.alias("current")).join(
        legacy.select(*SALE_KEY, values.alias("legacy")), list(SALE_KEY), "full"
    )
    current_row = F.col("current")
    legacy_row = F.col("legacy")
    is_changed = current_row[BLOCK] != legacy_row[BLOCK]
    for measure in MEASURES:
        is_changed |= (
            F.abs(current_row[measure] - legacy_row[measure]) > AMOUNT_TOLERANCE
        )
    return joined.groupBy(F.trunc(DATE, "month").alias(MONTH_START)).agg(
        F.count_if(legacy_row.isNull()).alias("only_current"),
        F.count_if(current_row.isNull()).alias("only_legacy"),
        F.count_if(is_changed).alias("changed_rows"),
        F.count_if(~is_changed).alias("same_rows"),
        total(current_row[DAY_UNITS]).alias("current_units"),
        total(legacy_row[DAY_UNITS]).alias("legacy_units"),
    )


def _enforce_required_values(raw: DataFrame, config: CleaningConfig) -> None:
    if config.strict:
        cleaning.require_non_null(typed_sales(raw, config), REQUIRED)


def _aggregate_outcome_counts(screened: DataFrame) -> DataFrame:
    outcome, reason = F.col(OUTCOME), F.col(REASON)
    return screened.agg(
        *(
            F.count_if(outcome == name).alias(name)
            for name in (UNREADABLE, NEGATIVE, OUTSIDE_YEARS, KEPT)
        ),
        F.coalesce(F.sum(F.col(_KEY_ROW_COUNT) - 1), F.lit(0)).alias(DUPLICATE),
        *(F.count_if(reason == column).alias(column) for column in REQUIRED),
    )

"""Data quality profiling of the raw sales: nulls, duplicates, outliers and unknown IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    CATEGORY,
    DATE,
    DAY_UNITS,
    GRID_KEY,
    ITEM,
    LINE,
    PRICE,
    SALE_KEY,
)
from shelfcast.operators import narrowing, profiling
from shelfcast.operators.aggregates import add_group_total
from shelfcast.operators.attributes import add_date_parts
from shelfcast.operators.cleaning import nans_to_nulls, parse_dates
from shelfcast.operators.joins import enrich, lookup_columns
from shelfcast.operators.ordering import with_row_position
from shelfcast.operators.sketches import grouped_quartile_estimates
from shelfcast.plans import quality
from shelfcast.plans.cleaning import typed_sales
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir
from shelfcast.validation import Contract, sales_rows_contract, split_by_contract
from shelfcast.validation.enforce import FAILURES


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all quality findings and return a one-row sales summary before and after repair."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, "quality-report", output_dir)
    return quality.run_quality_report(tables.sales, tables.dimensions, output_path)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap duplicate shop IDs, parse dates, and join the item, category and shop dimensions."""
    tables = Tables(spark, data_dir)
    return enrich(typed_sales(tables.sales), *tables.dimensions)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the enriched sales."""
    return profiling.null_counts(enriched_sales(spark, data_dir).drop(LINE))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched sales rows that contain at least one null."""
    return profiling.rows_with_nulls(enriched_sales(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sales rows after the first occurrence, with the original's line number."""
    return profiling.duplicate_rows(typed_sales(Tables(spark, data_dir).sales))


def repeated_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, shop, item) keys and flag those with conflicting values."""
    non_null_keys_df = typed_sales(Tables(spark, data_dir).sales).dropna(
        subset=list(SALE_KEY)
    )
    return profiling.find_duplicate_keys(non_null_keys_df, SALE_KEY)


def sales_row_check_failures(
    spark: SparkSession, data_dir: str, contract: Contract = sales_rows_contract()
) -> DataFrame:
    """Return rows that duplicate an earlier key or whose month block does not match their date."""
    failed_df = split_by_contract(
        parse_dates(Tables(spark, data_dir).sales), contract, [LINE]
    ).failed
    rule = F.explode_outer(f"{FAILURES}.rule").alias("rule")
    return failed_df.select(LINE, rule, DATE, *GRID_KEY)


def unknown_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced shop, item and category IDs that are missing from the dimension tables."""
    tables = Tables(spark, data_dir)
    return quality.unknown_ids(tables.sales, tables.scoring_pairs, tables.dimensions)


def rows_at_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlier rows with the highest price or the most returned units."""
    return quality.extreme_rows(Tables(spark, data_dir).sales)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for the raw prices and units."""
    return profiling.box_stats(Tables(spark, data_dir).sales, [PRICE, DAY_UNITS])


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per category and month for drift monitoring."""
    tables = Tables(spark, data_dir)
    categorized_df = lookup_columns(tables.sales, tables.items, ITEM, [CATEGORY])
    return grouped_quartile_estimates(categorized_df, [CATEGORY, BLOCK], PRICE)


def narrowest_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the narrowest type for each numeric sales column and write the downcast sales."""
    raw_df = Tables(spark, data_dir).sales
    output_path = resolve_output_dir(spark, "narrow-sales", output_dir)
    profile_df = write_parquet(
        narrowing.narrowest_types(raw_df), f"{output_path}/types"
    )
    write_parquet(
        narrowing.downcast_by_range(raw_df, profile_df), f"{output_path}/sales"
    )
    return profile_df


def sales_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every sales row its place in date order, with unreadable dates last."""
    parsed_df = nans_to_nulls(parse_dates(Tables(spark, data_dir).sales))
    return with_row_position(parsed_df, [F.asc_nulls_last(DATE), LINE])


def sales_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year, month, week, weekday and a weekend flag for every sales row."""
    return add_date_parts(parse_dates(Tables(spark, data_dir).sales.select(LINE, DATE)))


def sales_with_month_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the shop-item pair's total monthly units to each daily row."""
    sales_df = Tables(spark, data_dir).sales.select(LINE, *GRID_KEY, DAY_UNITS)
    return add_group_total(nans_to_nulls(sales_df))

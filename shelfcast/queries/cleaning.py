"""Queries that clean raw daily sales and audit the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, MEASURES
from shelfcast.operators import aggregates, sketches
from shelfcast.operators.cleaning import parse_dates
from shelfcast.plans import cleaning
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw sales and save the result.

    Merges duplicate shop IDs, drops duplicate rows, returns and out-of-range years, and clips
    outliers.
    """
    output_path = resolve_output_dir(spark, "clean-sales", output_dir)
    return cleaning.run_cleaning(Tables(spark, data_dir).sales, output_path)


def clean_sales_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the legacy cleaning, which drops returns before deduplicating and skips clipping."""
    output_path = resolve_output_dir(spark, "clean-sales-legacy", output_dir)
    return cleaning.run_cleaning(
        Tables(spark, data_dir).sales, output_path, legacy=True
    )


def clean_sales_keep_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and enrich the sales, keeping returns, and save them for the dense features."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, "repaired-sales", output_dir)
    return cleaning.run_repair(tables.sales, tables.dimensions, output_path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning step and the rows retained."""
    return cleaning.cleaning_audit(Tables(spark, data_dir).sales)


def cleaning_variants_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of the current and legacy cleaning pipelines by month."""
    raw_df = Tables(spark, data_dir).sales
    return cleaning.compare_daily_sales(
        cleaning.clean_sales(raw_df), cleaning.clean_sales_legacy(raw_df)
    )


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clipping bounds (1st and 99th percentiles) in a single pass."""
    valid_df = cleaning.filter_valid_sales(
        cleaning.screen_sales(Tables(spark, data_dir).sales)
    )
    return sketches.percentile_estimates(valid_df, MEASURES, [1, 99])


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw sales by day, shop, item and block, including duplicates cleaning drops."""
    parsed_df = parse_dates(Tables(spark, data_dir).sales)
    return aggregates.daily_sales(
        parsed_df.withColumn(BLOCK, F.col(BLOCK).cast("bigint"))
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned sales to monthly units and mean price per shop and item."""
    return aggregates.monthly_sales(cleaning.clean_sales(Tables(spark, data_dir).sales))

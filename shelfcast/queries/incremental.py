"""Queries that load tables from historical data and then update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, UPLOAD_LINE
from shelfcast.config import FORECAST_BLOCK
from shelfcast.plans.cleaning import clean_sales, clean_sales_legacy
from shelfcast.plans.incremental import DailySalesStore, FeatureStore, MonthlySalesStore
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir


def merge_uploads_into_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the unclipped daily sales, then insert uploaded rows with new keys."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, "daily-store", output_dir)
    store = DailySalesStore(spark, f"{output_path}/daily_sales")
    store.create(clean_sales_legacy(tables.sales))
    store.merge_uploads(tables.uploads, f"{output_path}/unusable_lines")
    return store.read()


def monthly_sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the monthly sales aggregates, then upsert late-arriving rows from the uploads."""
    output_path = resolve_output_dir(spark, "monthly-store", output_dir)
    daily_df = merge_uploads_into_sales(spark, data_dir, output_path)
    store = MonthlySalesStore(spark, f"{output_path}/monthly_sales")
    store.create(daily_df.filter(F.isnull(UPLOAD_LINE)))
    store.upsert(daily_df.filter(F.isnotnull(UPLOAD_LINE)))
    return store.read()


def features_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    newest_block: int = FORECAST_BLOCK - 1,
) -> DataFrame:
    """Store features for months before ``newest_block``, then refresh with the remaining sales."""
    tables = Tables(spark, data_dir)
    daily_df = clean_sales(tables.sales)
    store = FeatureStore(spark, resolve_output_dir(spark, "feature-store", output_dir))
    store.create(daily_df.filter(F.col(BLOCK) < newest_block), tables.dimensions)
    store.refresh(daily_df.filter(F.col(BLOCK) >= newest_block), tables.dimensions)
    return store.read()

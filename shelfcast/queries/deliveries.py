"""Queries that ingest and validate late-arriving sales from uploaded lines or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import delivered_files, uploads
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir
from shelfcast.validation import check_verdicts, legacy_sales_contract, sales_contract


def sales_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered files into one typed table and quarantine malformed files and lines."""
    output_path = resolve_output_dir(spark, "delivered-sales", output_dir)
    return delivered_files.run_ingest(
        Tables(spark, data_dir).delivered_files, output_path
    )


def sales_files_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered file has exactly the six sales columns."""
    return delivered_files.check_headers(Tables(spark, data_dir).delivered_files)


def upload_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast uploaded strings to dates and numbers, and list the fields that fail to cast."""
    return uploads.coerce_line_types(Tables(spark, data_dir).uploads)


def sales_contract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every uploaded field that fails a type, not-null or range check."""
    return uploads.find_line_failures(Tables(spark, data_dir).uploads, sales_contract())


def sales_contract_legacy_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pass/fail result per legacy sales contract check, across all uploaded lines."""
    deduplicated_df = uploads.deduplicate_lines(Tables(spark, data_dir).uploads)
    return check_verdicts(deduplicated_df, legacy_sales_contract())


def validate_uploads_in_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each upload in full, checking the legacy contract, then the current one."""
    contracts = [legacy_sales_contract(), sales_contract()]
    output_path = resolve_output_dir(spark, "validated-uploads", output_dir)
    return uploads.run_upload_validation(
        Tables(spark, data_dir).uploads, contracts, output_path
    )

"""Entry points that run each streaming job until all available input is processed.

When rerun with the same ``output_dir``, a job processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import streaming
from shelfcast.sources.tables import SALES, UPLOADS, Tables
from shelfcast.sources.workspace import resolve_output_dir


def stream_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of cleaned, unclipped daily sales from the raw sales stream."""
    job = streaming.CleanSalesStream(
        spark, resolve_output_dir(spark, "clean-sales-stream", output_dir)
    )
    return job.catch_up(Tables(spark, data_dir).stream(SALES))


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly net units and mean price per shop and item from the raw sales stream."""
    job = streaming.MonthlySalesStream(
        spark, resolve_output_dir(spark, "monthly-stream", output_dir)
    )
    return job.catch_up(Tables(spark, data_dir).stream(SALES))


def stream_item_price_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each item's latest price, increase flag and price range from the raw sales stream."""
    job = streaming.ItemPriceStream(
        spark, resolve_output_dir(spark, "item-price-stream", output_dir)
    )
    return job.catch_up(Tables(spark, data_dir).stream(SALES))


def stream_upload_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine streamed upload rows and return both counts per upload."""
    job = streaming.UploadGateStream(
        spark, resolve_output_dir(spark, "upload-gate", output_dir)
    )
    return job.catch_up(Tables(spark, data_dir).stream(UPLOADS))

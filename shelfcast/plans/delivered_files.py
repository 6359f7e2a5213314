"""Ingest CSV files loaded as whole text, each with its own header.

``files`` has one row per file: a unique ``file_id`` and the ``content`` as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES_FIELDS
from shelfcast.functions.csv_text import (
    header_fields,
    quotes_are_closed,
    split_lines,
    split_record,
)
from shelfcast.operators.shaping import get_max_partitions
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.workspace import materialize
from shelfcast.validation import coerce_to_contract, sales_contract

FILE = "file_id"
FILE_LINE = "file_line"
REASON = "reason"

# Each file's lines are distributed across partitions in chunks of this size.
_LINES_PER_CHUNK = 1024


def check_headers(
    files: DataFrame, required: Sequence[str] = SALES_FIELDS
) -> DataFrame:
    """Validate each file's header, reporting ``missing_columns``, ``extra_columns`` and ``passed``.

    Names must match exactly, and each duplicate of a required name counts as an extra column.
    """
    header = F.col("header")

    def is_extra(name: Column, index: Column) -> Column:
        return ~name.isin(list(required)) | (F.array_position(header, name) <= index)

    header_diff = files.select(FILE, header_fields("content").alias("header")).select(
        FILE,
        F.array_except(F.lit(list(required)), header).alias("missing_columns"),
        F.filter(header, is_extra).alias("extra_columns"),
    )
    return header_diff.withColumn(
        "passed", F.size("missing_columns") + F.size("extra_columns") == 0
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed sales fields, mapped by header name.

    A malformed line has a ``reason`` and its raw ``text`` instead. A file whose header does not
    name each field exactly once yields a single rejected row, for its header line. Lines are
    repartitioned before parsing so that one very large file does not cause skew.
    """
    chunk_id = F.floor(F.col(FILE_LINE) / _LINES_PER_CHUNK)
    lines = _read_numbered_lines(files).repartition(
        get_max_partitions(files.sparkSession), FILE, chunk_id
    )

    text = F.col("text")
    fields = F.col("fields")
    reason = F.col(REASON)
    rejection_reason = (
        F.when(reason.isNotNull(), reason)
        .when(~quotes_are_closed(text), "unclosed quote")
        .when(
            F.size(fields) != F.col("width"), "another number of fields than the header"
        )
    )
    records = lines.withColumn("fields", split_record(text)).withColumn(
        REASON, rejection_reason
    )
    parsed = records.select(
        FILE,
        FILE_LINE,
        *(
            F.when(reason.isNull(), F.get(fields, F.col("places")[index])).alias(name)
            for index, name in enumerate(SALES_FIELDS)
        ),
        REASON,
        F.when(reason.isNotNull(), text).alias("text"),
    )
    return coerce_to_contract(parsed, sales_contract()).select(*parsed.columns)


def run_ingest(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the combined typed ``sales`` and the ``rejected`` files and lines; return the sales."""
    lines = materialize(read_lines(files), "delivered-lines")
    sales = lines.filter(F.isnull(REASON)).select(FILE, FILE_LINE, *SALES_FIELDS)
    rejected = lines.filter(F.isnotnull(REASON)).select(FILE, FILE_LINE, REASON, "text")
    saved_sales, _ = run_concurrently(
        files.sparkSession,
        lambda: write_parquet(sales, f"{output_dir}/sales"),
        lambda: write_parquet(rejected, f"{output_dir}/rejected"),
    )
    return saved_sales


def _read_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode files into numbered lines, with header ``width`` and field indices (``places``)."""
    header = F.col("header")
    content = F.col("content")
    is_valid_file = F.isnull(REASON)
    matched_fields = F.sort_array(
        F.filter(header, lambda name: name.isin(*SALES_FIELDS))
    )
    rejection_reason = F.when(content.isNull(), "no content").when(
        matched_fields != F.lit(sorted(SALES_FIELDS)),
        "header does not name each field exactly once",
    )
    field_indices = [
        (F.array_position(header, name) - 1).cast("int") for name in SALES_FIELDS
    ]
    parsed_files = files.select(
        FILE, "content", header_fields(content).alias("header")
    ).select(
        FILE,
        split_lines(F.coalesce(content, F.lit(""))).alias("lines"),
        F.size(header).alias("width"),
        F.array(*field_indices).alias("places"),
        rejection_reason.alias(REASON),
    )
    index = F.col("index")
    return (
        parsed_files.select("*", F.posexplode_outer("lines").alias("index", "text"))
        .filter(
            F.when(is_valid_file, (index > 0) & (F.col("text") != "")).otherwise(
                index == 0
            )
        )
        .withColumn(FILE_LINE, index.cast("bigint") + 1)
        .drop("lines", "index")
    )

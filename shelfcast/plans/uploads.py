"""Type coercion and validation for sales lines uploaded as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES_FIELDS, UPLOAD, UPLOAD_LINE
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.workspace import materialize
from shelfcast.validation import (
    Contract,
    coerce_to_contract,
    failure_cases,
    sales_contract,
)
from shelfcast.validation.enforce import (
    RAW_VALUES,
    FAILURES,
    SCHEMA_INDEX,
    flag_first_failing,
)

LINE_IDS = (UPLOAD_LINE, UPLOAD)


def deduplicate_lines(uploads: DataFrame) -> DataFrame:
    """Drop duplicate lines caused by redelivery."""
    return uploads.select(*LINE_IDS, *SALES_FIELDS).distinct()


def coerce_line_types(uploads: DataFrame) -> DataFrame:
    """Cast each line's dates and numbers, listing any failed casts in ``failed_columns``."""
    return coerce_to_contract(deduplicate_lines(uploads), sales_contract()).drop(
        RAW_VALUES
    )


def find_line_failures(uploads: DataFrame, contract: Contract) -> DataFrame:
    """Return all failures for each line. Deduplication runs last so only failures are shuffled."""
    lines = deduplicate_lines(uploads) if contract.unique else uploads
    failures = failure_cases(
        lines.select(UPLOAD_LINE, *SALES_FIELDS), contract, [UPLOAD_LINE]
    )
    return failures.distinct()


def run_upload_validation(
    uploads: DataFrame, contracts: Sequence[Contract], output_dir: str
) -> DataFrame:
    """Accept or reject each upload as a whole, based on the first contract any of its lines fails.

    Writes the ``verdicts``, which are also returned, the typed lines of ``accepted`` uploads and
    the ``failures`` of rejected ones. Lines are validated within their partitions and only counts
    are aggregated, so even a single very large upload is distributed across the cluster.
    """
    lines = deduplicate_lines(uploads)
    flagged_df = materialize(
        flag_first_failing(lines, contracts, LINE_IDS, [UPLOAD]), "judged-lines"
    )
    verdicts = write_parquet(
        _aggregate_upload_verdicts(flagged_df), f"{output_dir}/verdicts"
    )

    accepted_df = flagged_df.filter(F.isnull(SCHEMA_INDEX)).join(
        verdicts.filter("accepted"), UPLOAD, "left_semi"
    )
    failed_df = flagged_df.join(verdicts, [UPLOAD, SCHEMA_INDEX], "left_semi")
    failures = failed_df.select(UPLOAD, SCHEMA_INDEX, UPLOAD_LINE, F.inline(FAILURES))
    run_concurrently(
        uploads.sparkSession,
        lambda: write_parquet(
            accepted_df.select(*lines.columns), f"{output_dir}/accepted"
        ),
        lambda: write_parquet(failures, f"{output_dir}/failures"),
    )
    return verdicts


def _aggregate_upload_verdicts(flagged_df: DataFrame) -> DataFrame:
    per_contract = flagged_df.groupBy(UPLOAD, SCHEMA_INDEX).agg(
        F.count("*").alias("lines"), F.sum(F.array_size(FAILURES)).alias(FAILURES)
    )
    return per_contract.groupBy(UPLOAD).agg(
        F.sum("lines").alias("line_count"),
        F.min(SCHEMA_INDEX).alias(SCHEMA_INDEX),
        F.coalesce(F.min_by(FAILURES, SCHEMA_INDEX), F.lit(0)).alias("failure_count"),
        F.coalesce(F.min_by("lines", SCHEMA_INDEX), F.lit(0)).alias("failed_lines"),
        F.min(SCHEMA_INDEX).isNull().alias("accepted"),
    )

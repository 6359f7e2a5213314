"""Writers for output tables and resumable checkpoints.

Each table is written to a sibling staging directory and moved into place once complete, so a failed
write leaves the previous output intact. Previous output is never deleted: it is archived in a
sibling ``_superseded`` directory for a retention job to remove.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.filesystem import Location, read_parquet

logger = logging.getLogger(__name__)

SUPERSEDED_DIR = "_superseded"

_COMPLETE_MARKER = "_COMPLETE"
# Entries Spark writes to a table directory: data files, markers, checksums and partitions.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|\.spark-staging-.*|\w+=.*")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fingerprint: str | None = None,
) -> DataFrame:
    """Write a Parquet table, replacing any previous output, and read it back.

    A completion marker, written after the data files, stores the schema and any ``fingerprint``.
    """
    spark = df.sparkSession
    staging_dir = create_staging_dir(spark, path)
    df.write.mode("append").partitionBy(*partition_by).parquet(staging_dir.path)
    marker = {"fingerprint": fingerprint, "schema": df.schema.jsonValue()}
    (staging_dir / _COMPLETE_MARKER).create_text(json.dumps(marker))
    publish(staging_dir, path)
    return _read_in_schema_order(spark, path, df.schema)


def read_saved_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_parquet`.

    Raises:
        FileNotFoundError: If the table is missing or incomplete.
    """
    marker = _read_marker(spark, path)
    if not marker:
        raise FileNotFoundError(f"there is no complete table in {path}")
    return _read_in_schema_order(spark, path, StructType.fromJson(marker["schema"]))


def write_csv(
    df: DataFrame,
    path: str,
    compression: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write CSV files with a header, replacing any previous output.

    Commas, quotes, line breaks and leading or trailing whitespace are preserved. Nulls are written
    as empty fields and empty strings as ``""``. Spark decompresses files automatically on read, but
    gzip is not splittable, so use ``rows_per_file`` to limit file size with that ``compression``.
    """
    staging_dir = create_staging_dir(df.sparkSession, path)
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.csv(
        staging_dir.path,
        mode="append",
        compression=compression,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    publish(staging_dir, path)


def checkpoint_table(
    spark: SparkSession,
    path: str,
    build_fn: Callable[[], DataFrame],
    fingerprint: str = "",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the table at ``path``, calling ``build_fn`` only if there is no valid checkpoint.

    The ``fingerprint`` identifies the input and configuration. A checkpoint that is incomplete or
    has a different fingerprint is rebuilt.
    """
    if _read_marker(spark, path).get("fingerprint") == fingerprint:
        logger.info("resuming from the checkpoint in %s", path)
        return read_saved_table(spark, path)
    return write_parquet(build_fn(), path, partition_by, fingerprint)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Reject an output path with non-table content, so a typo cannot move unrelated data."""
    location = Location(spark, path)
    unexpected = [
        name for name in location.names() if not _TABLE_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected or location.is_file():
        raise FileExistsError(
            f"{path} holds something other than an earlier output table"
        )


def create_staging_dir(spark: SparkSession, path: str) -> Location:
    """Create an empty staging directory next to ``path``, deleted on exit unless published."""
    require_replaceable(spark, path)
    output = Location(spark, path)
    return output.parent.create_temporary_folder(f"_draft-{output.name}")


def publish(staging_dir: Location, path: str) -> None:
    """Archive any existing table at ``path``, then move the staged output into place."""
    output = Location(staging_dir.spark, path)
    if output.exists():
        suffix = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        output.move_to(output.parent / SUPERSEDED_DIR / f"{output.name}-{suffix}")
    staging_dir.move_to(output)


def _read_marker(spark: SparkSession, path: str) -> dict:
    marker = Location(spark, path) / _COMPLETE_MARKER
    text = marker.read_text() if marker.exists() else ""
    return json.loads(text) if text.startswith("{") else {}


def _read_in_schema_order(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table and restore its column order, since Spark puts partition columns last."""
    df = read_parquet(spark, path, schema=schema)
    return df if df.columns == schema.names else df.to(schema.toNullable())

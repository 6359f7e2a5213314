"""Intermediate tables in the cluster's shared directory.

Results that are read more than once are materialized there as Parquet. This truncates lineage,
tolerates executor loss and enables column pruning on later reads.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.filesystem import Location, read_parquet

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session that runs on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, prefix: str, output_dir: str | None = None
) -> str:
    """Return the persistent ``output_dir`` if given, otherwise a new scratch directory."""
    return str(output_dir) if output_dir else create_scratch_dir(spark, prefix)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory, deleted when the application exits."""
    return Location(spark, get_shared_dir(spark)).create_temporary_folder(prefix).path


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back, so it is computed only once."""
    path = f"{create_scratch_dir(df.sparkSession, prefix)}/rows"
    df.write.parquet(path, compression=compression)
    return read_parquet(df.sparkSession, path, schema=df.schema)


def create_summary_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of summary values, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct))
    )

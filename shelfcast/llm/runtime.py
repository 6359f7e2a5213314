"""Run Python functions in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.llm.expressions import with_struct_fields
from shelfcast.sources.filesystem import Location
from shelfcast.sources.workspace import create_scratch_dir

CHUNK_BYTES = 1 << 20

_ARCHIVE_NAME = "shelfcast-workers.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()
_ROW_OVERHEAD_BYTES = 32
_ROW_BATCH_SIZE = 256
_SLICE_VALUES = 1 << 13
_SLICES_PER_SUM = 512


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers, once per application.

    A package loaded from an archive has already been distributed through ``--py-files``.
    """
    package_root = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if package_root.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            archive_location = (
                Location(spark, create_scratch_dir(spark, "code")) / _ARCHIVE_NAME
            )
            archive_location.create_bytes(_zip_sources(package_root))
            sc.addPyFile(archive_location.path)


def _zip_sources(package_root: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in package_root.rglob("*.py"):
            archive.write(file, file.relative_to(package_root.parent))
    return buffer.getvalue()


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list]]:
    """Yield indices and values of non-null texts in chunks of about ``CHUNK_BYTES``.

    Texts are sorted shortest first, so each chunk holds similar lengths. This suits vectorized
    functions that advance through all texts at once.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    sorted_indices = np.argsort(sizes, kind="stable")
    chunk_ids = np.cumsum(sizes[sorted_indices]) // CHUNK_BYTES
    for indices in np.split(sorted_indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
        if len(indices):
            yield indices, texts.take(indices).to_pylist()


def annotate_texts(
    df: DataFrame,
    text: Column,
    chunk_fn: Callable[[list], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``chunk_fn`` to each chunk of texts."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        results: list[Any] = [None] * len(texts)
        for indices, chunk in text_chunks(texts):
            for index, result in zip(indices.tolist(), chunk_fn(chunk), strict=True):
                results[index] = result
        return pa.array(results, arrow_type)

    return _annotate(df, process_batch, schema, [text])


def annotate_rows(
    df: DataFrame,
    input_cols: Sequence[Column],
    row_fn: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``row_fn`` to each row's ``input_cols``."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        result_chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROW_BATCH_SIZE):
            values = [
                column.slice(start, _ROW_BATCH_SIZE).to_pylist() for column in columns
            ]
            result_chunks.append(pa.array(list(map(row_fn, *values)), arrow_type))
        return pa.concat_arrays(result_chunks)

    return _annotate(df, process_batch, schema, input_cols)


def _annotate(
    df: DataFrame, batch_fn: Callable, schema: str, input_cols: Sequence[Column]
) -> DataFrame:
    ship_package(df.sparkSession)
    # Mark the UDF nondeterministic, or pushing down a filter on its result would evaluate it twice.
    batch_udf = F.arrow_udf(batch_fn, StructType.fromDDL(schema)).asNondeterministic()
    return with_struct_fields(df, batch_udf(*input_cols))


def sum_over_rows(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum all record batches into one array, using ``accumulate_fn`` to add each batch in place.

    Each task computes a partial sum. Slices of the partial sums are merged by tree aggregation, so
    the driver collects a single array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate_fn(partial_sum, batch)
        for start in range(0, partial_sum.size, _SLICE_VALUES):
            values = partial_sum.ravel()[start : start + _SLICE_VALUES]
            if values.any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def sum_slices(slices: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(part.as_buffer()) for part in slices["values"])
        return slices.select(["start", "task"])[:1].append_column(
            "values", [[values.tobytes()]]
        )

    ship_package(df.sparkSession)
    slices_df = df.mapInArrow(sum_partition, "start long, values binary")
    slices_df = slices_df.withColumn("task", F.spark_partition_id())
    num_partials = df.rdd.getNumPartitions()
    while num_partials > 1:
        num_partials = math.ceil(num_partials / _SLICES_PER_SUM)
        slices_df = (
            slices_df.withColumn("task", F.floor(F.col("task") / _SLICES_PER_SUM))
            .groupBy("start", "task")
            .applyInArrow(sum_slices, "start long, task long, values binary")
        )
    total = np.zeros(math.prod(shape))
    for start, values in slices_df.select("start", "values").collect():
        total[start : start + _SLICE_VALUES] += np.frombuffer(values)
    return total.reshape(shape)

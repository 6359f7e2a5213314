"""Helpers that tune Spark's execution plan without affecting query results."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.parsing import FLOATING_TYPES

_TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_INPUT_BYTES_PER_TASK = 4 * 2**20
_HASHED_BYTES_PER_TASK = 16 * 2**20
_SORTED_ROWS_PER_TASK = 1_000_000
_MIN_GATHERING_TASKS = 4
_MAX_TASKS = 100_000
_UNKNOWN_SIZE = 2**63 - 1


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, evaluating expensive, reused expressions only once.

    Spark inlines a projected expression into every predicate that references it, but not generator
    output, so a single-row generator evaluates each expression once. It also starts a new method in
    whole-stage codegen, which keeps long stages small enough for the JVM to optimize.
    """
    if not columns:
        return df
    struct_fields = ", ".join(f"`{name}` AS `_new_{name}`" for name in columns)
    return (
        df.withColumns(dict(columns))
        .selectExpr("*", f"inline_outer(array(struct({struct_fields})))")
        .withColumns({name: F.col(f"_new_{name}") for name in columns})
        .drop(*(f"_new_{name}" for name in columns))
    )


def get_max_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before coalescing, or default parallelism if higher."""
    settings = (spark.conf.get(name) or "" for name in _TASK_COUNT_SETTINGS)
    partition_counts = [int(setting) for setting in settings if setting.isdigit()]
    return max([spark.sparkContext.defaultParallelism, *partition_counts])


def repartition_for_compute(
    df: DataFrame, *keys: Column | str, sorted_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-heavy relative to its input size.

    Adaptive execution sizes tasks by input and would under-parallelize such a stage. This uses one
    partition per core, or more for large inputs, up to :func:`get_max_partitions`. A stage that
    sorts about ``sorted_rows`` rows gets enough partitions to sort in memory, even above that cap.
    """
    spark = df.sparkSession
    target_partitions = max(
        _estimate_size_in_bytes(df) // _INPUT_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    min_sort_partitions = _get_task_count(sorted_rows, _SORTED_ROWS_PER_TASK)
    return df.repartition(
        max(min(target_partitions, get_max_partitions(spark)), min_sort_partitions),
        *keys,
    )


def repartition_for_aggregation(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an aggregation that has nearly as many groups as rows.

    Spark's partial aggregation would hold each input split in memory, uncompressed, for little
    benefit. This gives each task a few megabytes of the source, regardless of its total size.
    All rows for a key go to one task, so the keys must have high cardinality. Streaming DataFrames,
    small inputs and inputs of unknown size are returned unchanged.
    """
    num_partitions = get_aggregation_partition_count(df)
    if not num_partitions:
        return df
    # Spark normalizes floating-point grouping keys, so partitioning by them would add a shuffle.
    dtypes = dict(df.dtypes)
    non_float_keys = [key for key in keys if dtypes.get(key) not in FLOATING_TYPES]
    return df.repartition(num_partitions, *(non_float_keys or keys))


def get_aggregation_partition_count(df: DataFrame) -> int | None:
    """Return the partition count for :func:`repartition_for_aggregation`, or ``None`` to skip."""
    if df.isStreaming:
        return None
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    num_partitions = _get_task_count(size_bytes, _INPUT_BYTES_PER_TASK)
    return (
        num_partitions
        if size_bytes < _UNKNOWN_SIZE and num_partitions >= _MIN_GATHERING_TASKS
        else None
    )


def hint_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``lookup_df`` as the build side to avoid sorting the large side.

    Each task then holds only one partition of the lookup table. No hint is added if Spark will
    broadcast the table or if its partitions might not fit in memory.
    """
    sql_conf = lookup_df.sparkSession._jsparkSession.sessionState().conf()
    max_build_bytes = _HASHED_BYTES_PER_TASK * sql_conf.numShufflePartitions()
    if (
        sql_conf.autoBroadcastJoinThreshold()
        < _estimate_size_in_bytes(lookup_df)
        <= max_build_bytes
    ):
        return lookup_df.hint("shuffle_hash")
    return lookup_df


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_task_count(total_size: int, size_per_task: int) -> int:
    return min(math.ceil(total_size / size_per_task), _MAX_TASKS)

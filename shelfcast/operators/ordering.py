"""Sorting, ranking and sampling. Explicit tie-breaker columns keep the results deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.text import column_named
from shelfcast.sources.workspace import materialize

RANK = "place"

Order = Sequence[Column | str]


def sort_limit(
    df: DataFrame, order_by: Sequence[str], n: int | None = None
) -> DataFrame:
    """Sort ascending with nulls last, optionally limiting the result to ``n`` rows."""
    sorted_df = df.orderBy(*map(F.asc_nulls_last, order_by))
    return sorted_df if n is None else sorted_df.limit(n)


def with_rank(summary: DataFrame, order_by: Order) -> DataFrame:
    """Prepend a one-based rank column, ``place``, to a small summary such as one row per shop.

    Runs in a single task. Use :func:`with_row_position` for tables that grow with the sales data.
    """
    return summary.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(RANK), "*"
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each partition emits only its local top k."""
    return with_rank(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``, pruning before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(RANK, rank).filter(F.col(RANK) <= k)


def top_bottom_k(
    df: DataFrame, value: str, keys: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` rows, labelled by ``side``. Ties break on ascending keys."""
    top, bottom = (
        top_k(df, [direction(value), *keys], k).select(F.lit(side).alias("side"), "*")
        for side, direction in (
            ("top", F.desc_nulls_last),
            ("bottom", F.asc_nulls_last),
        )
    )
    return top.unionByName(bottom)


def sample_n(
    df: DataFrame, keys: Sequence[str], n: int = 5000, seed: int = 42
) -> DataFrame:
    """Sample the ``n`` rows whose unique ``keys`` have the lowest hashes, or all rows if fewer.

    The sample depends only on the data and the seed, not on partitioning or storage order.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *keys), *keys).limit(n)


def with_row_position(df: DataFrame, order_by: Order, name: str = RANK) -> DataFrame:
    """Add a zero-based row index to a DataFrame of any size. ``order_by`` must have no ties.

    Range partitioning uses all ``order_by`` columns, so even rows with equal leading values are
    spread across tasks.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return with_row_position_by_run(
        sorted_df.withColumn("_range", F.spark_partition_id()), ["_range"], name
    )


def with_row_position_by_run(
    df: DataFrame, run_keys: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index across runs ordered by ``run_keys``, then drop those columns.

    A run is a contiguous block of rows read sequentially by one task, such as a file split or a
    sorted range. Only one row per run is sent to a single partition to compute the offsets. The
    rows are materialized first so that task retries cannot change their indices.
    """
    rows = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "numbered"
    )
    preceding_count = F.sum("_rows").over(Window.orderBy(*run_keys)) - F.col("_rows")
    offsets = (
        rows.groupBy(*run_keys)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*run_keys, (preceding_count - F.col("_first")).alias("_shift"))
    )
    output_columns = [
        column_named(column) for column in df.columns if column not in run_keys
    ]
    position = (F.col("_serial") + F.col("_shift")).alias(name)
    # Materializing the offsets gives Spark the size statistics to choose a broadcast join.
    return rows.join(materialize(offsets, "run-shifts"), list(run_keys)).select(
        position, *output_columns
    )

"""Shuffle rows uniformly at random into shards of exact sizes, using only DataFrame operations.

Each input partition (origin) is permuted locally. A communication matrix, sampled from the
multivariate hypergeometric distribution, determines how many of its rows go to each target. The
rows are then exchanged and each target is permuted again, making all permutations equally likely.
See Gustedt, "Efficient Sampling of Random Permutations" (2008).

A target is a block of consecutive slots in one shard, so no task has to hold an entire shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.draws import hypergeometric
from shelfcast.llm.expressions import let, unpack_rows
from shelfcast.operators.shaping import get_max_partitions
from shelfcast.sources.workspace import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1
_LEVELS_PER_STAGE = 4
_MAX_EXCHANGE_TASKS = 50_000
_TARGETS_PER_GROUP = 512
_CELLS_SCHEMA = "array<struct<target: bigint, rows: bigint>>"


def shuffle_into_shards(
    rows: DataFrame, shards: int, *, seed: int = 0, block_rows: int = 100_000
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous position within the shard.

    Shard row counts differ by at most one, with extra rows going to the lower-numbered shards. The
    result is deterministic for the same seed, rows and partitioning. The first permutation is
    materialized, so a retried task assigns its rows to the same positions.

    Column values are never inspected, so nulls, empty or long texts and duplicate rows get no
    special handling. With fewer rows than shards, the last shards are empty. Empty input produces
    empty output, and existing columns with the output names are overwritten.

    Args:
        block_rows: Maximum number of rows a task permutes together after the exchange.
    """
    if shards < 1 or block_rows < 1:
        raise ValueError("shards and block_rows must be at least 1")
    permuted_df = materialize(
        _permute_locally(rows, seed), "permuted", compression="zstd"
    )
    origins_df = permuted_df.groupBy("origin").agg(F.count("*").alias("rows"))
    num_origins, total_rows = origins_df.agg(
        F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))
    ).first()
    blocks_per_shard = max(1, math.ceil(total_rows / shards / block_rows))
    targets_df = _compute_target_sizes(
        rows.sparkSession, total_rows, shards, blocks_per_shard, block_rows
    )

    stripe_rows = max(1, total_rows // max(1, num_origins * shards * blocks_per_shard))
    routes_df = _build_routing_table(
        communication_matrix(origins_df, targets_df, seed), stripe_rows
    )
    routed_df = (
        permuted_df.withColumn("stripe", _integer_divide(F.col("rank"), stripe_rows))
        .join(materialize(routes_df.hint("rebalance"), "routes"), ["origin", "stripe"])
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select("row", "origin", "rank", F.col("target").cast("int"))
    )
    # Blocks are similar in size, so round-robin assignment causes less skew than hash partitioning.
    num_partitions = min(
        shards * blocks_per_shard,
        max(_MAX_EXCHANGE_TASKS, get_max_partitions(rows.sparkSession)),
    )
    repartitioned_df = routed_df.repartitionById(num_partitions, "target")

    sort_key = F.xxhash64(F.lit(seed), F.lit("after exchange"), "origin", "rank")
    offset_in_block = (
        F.row_number().over(
            Window.partitionBy("target").orderBy(sort_key, "origin", "rank")
        )
        - 1
    )
    first_slot = F.col("target").cast("long") % blocks_per_shard * block_rows
    assigned_df = repartitioned_df.withColumn("slot", first_slot + offset_in_block)
    return unpack_rows(
        assigned_df,
        _integer_divide(F.col("target"), blocks_per_shard).cast("int").alias("shard"),
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )


def communication_matrix(
    origins_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Sample how many ``rows`` each ``origin`` sends to each ``target``, omitting zero entries.

    Both inputs hold a ``rows`` count per id, and their totals must match. The origins are split in
    half at each level, and each target's row count is divided between the halves by hypergeometric
    sampling. The halves are independent, so lower levels run in parallel across the cluster.
    """
    nodes_df = (
        origins_df.select(F.struct("origin", "rows").alias("sender"))
        .unionByName(targets_df.select(F.struct("target", "rows").alias("cell")), True)
        .agg(
            F.sort_array(F.collect_list("sender")).alias("senders"),
            F.sort_array(F.collect_list("cell")).cast(_CELLS_SCHEMA).alias("cells"),
        )
    )
    child_nodes = F.inline(_split_node(F.col("senders"), F.col("cells"), seed))
    for level in range(1, max(0, origins_df.count() - 1).bit_length() + 1):
        nodes_df = nodes_df.select(child_nodes)
        if level % _LEVELS_PER_STAGE == 0:
            parallelism = origins_df.sparkSession.sparkContext.defaultParallelism
            nodes_df = nodes_df.repartition(min(1 << level, parallelism))
    cells_df = nodes_df.select(
        F.get("senders", 0)["origin"].alias("origin"), F.inline("cells")
    )
    return cells_df.filter(F.col("rows") > 0)


def _permute_locally(rows: DataFrame, seed: int) -> DataFrame:
    sort_key = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    return (
        rows.select(F.struct("*").alias("row"), sort_key.alias("lot"))
        .sortWithinPartitions("lot")
        .select(
            "row",
            F.spark_partition_id().alias("origin"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK).alias("rank"),
        )
    )


def _compute_target_sizes(
    spark: SparkSession,
    total_rows: int,
    shards: int,
    blocks_per_shard: int,
    block_rows: int,
) -> DataFrame:
    """Compute the row count of each target block.

    Target ``t`` is block ``t % blocks_per_shard`` of shard ``t // blocks_per_shard``.
    """
    target = F.col("id")
    shard_rows = total_rows // shards + (
        _integer_divide(target, blocks_per_shard) < total_rows % shards
    ).cast("long")
    target_rows = F.least(
        F.lit(block_rows), shard_rows - target % blocks_per_shard * block_rows
    )
    return spark.range(shards * blocks_per_shard).select(
        target.alias("target"), target_rows.alias("rows")
    )


def _split_node(senders: Column, cells: Column, seed: int) -> Column:
    """Split a node into two children, or return the node itself if it has only one origin."""
    num_senders = F.size(senders)
    midpoint = F.shiftright(num_senders, 1)
    left_senders = F.slice(senders, 1, midpoint)
    right_senders = F.slice(senders, midpoint + 1, num_senders)
    node_seed = F.xxhash64(F.lit(seed), senders[0]["origin"], num_senders)

    def build_node(node_senders: Column, node_cells: Column) -> Column:
        nonzero_cells = F.filter(node_cells, lambda cell: cell["rows"] > 0)
        return F.struct(node_senders.alias("senders"), nonzero_cells.alias("cells"))

    def build_children(counts: Column) -> Column:
        left_cells = F.zip_with(
            cells, counts, lambda cell, rows: cell.withField("rows", rows)
        )
        right_cells = F.zip_with(
            cells, counts, lambda cell, n: cell.withField("rows", cell["rows"] - n)
        )
        return F.array(
            build_node(left_senders, left_cells), build_node(right_senders, right_cells)
        )

    left_counts = _draw_grouped_hypergeometric(
        cells["rows"], _array_sum(left_senders["rows"]), node_seed
    )
    return F.when(num_senders > 1, let(left_counts, build_children)).otherwise(
        F.array(build_node(senders, cells))
    )


def _draw_grouped_hypergeometric(
    counts: Column, sample_size: Column, seed: Column
) -> Column:
    """Apply ``_draw_multivariate_hypergeometric`` in two stages to keep its arrays short.

    Samples across groups of categories first, then within each group.
    """

    def split_into_groups(values: Column) -> Column:
        group_starts = F.sequence(
            F.lit(1), F.size(values) + 1, F.lit(_TARGETS_PER_GROUP)
        )
        return F.transform(
            group_starts, lambda start: F.slice(values, start, _TARGETS_PER_GROUP)
        )

    def draw_two_stage_sample(groups: Column) -> Column:
        group_sample_sizes = _draw_multivariate_hypergeometric(
            F.transform(groups, _array_sum), sample_size, F.xxhash64(seed, F.lit(-1))
        )
        return F.flatten(
            F.transform(
                group_sample_sizes,
                lambda size, i: _draw_multivariate_hypergeometric(
                    groups[i], size, F.xxhash64(seed, i)
                ),
            )
        )

    return let(let(counts, split_into_groups), draw_two_stage_sample)


def _draw_multivariate_hypergeometric(
    counts: Column, sample_size: Column, seed: Column
) -> Column:
    """Return per-category counts for a sample drawn without replacement from ``counts``."""

    def build_state(
        population: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return F.struct(
            population.alias("balls"),
            remaining_draws.alias("to_draw"),
            sampled_counts.alias("shares"),
        )

    def draw_category(acc: Column, count: Column) -> Column:
        remaining_population = acc["balls"] - count
        sampled_counts = acc["shares"]
        return let(
            hypergeometric(
                count,
                remaining_population,
                acc["to_draw"],
                F.xxhash64(seed, F.size(sampled_counts)),
            ),
            lambda n: build_state(
                remaining_population,
                acc["to_draw"] - n,
                F.concat(sampled_counts, F.array(n)),
            ),
        )

    initial_state = build_state(
        _array_sum(counts), sample_size, F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_state, draw_category)["shares"]


def _build_routing_table(matrix_df: DataFrame, stripe_rows: int) -> DataFrame:
    """Assign each matrix cell a rank range in its origin, with one row per overlapping stripe.

    Stripes are rank buckets the size of an average cell, so the range lookup becomes an equi-join
    with only a few matches per row.
    """
    last_rank = F.sum("rows").over(Window.partitionBy("origin").orderBy("target")) - 1
    ranges_df = matrix_df.withColumns(
        {"first": last_rank - F.col("rows") + 1, "last": last_rank}
    )
    stripes = F.sequence(
        *(_integer_divide(F.col(bound), stripe_rows) for bound in ("first", "last"))
    )
    return ranges_df.select(
        "origin", F.explode(stripes).alias("stripe"), "first", "last", "target"
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))

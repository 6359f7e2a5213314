"""Skew-tolerant joins for dimension lookups and group aggregates.

Dimension joins use no broadcast hint. Spark broadcasts a side whose size is under the session's
threshold; otherwise it shuffles, and adaptive query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, CATEGORY_NAME, ITEM, ITEM_NAME, SHOP, SHOP_NAME
from shelfcast.operators.shaping import (
    repartition_for_aggregation,
    get_aggregation_partition_count,
    hint_hash_join,
)

ROWS_PER_PIECE = 100_000
MAX_SPLIT_GROUPS = 10_000


def lookup_columns(
    df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add or replace ``columns`` from a dimension with unique keys. Unmatched rows get null."""
    other_columns = [column for column in df.columns if column not in columns]
    return (
        df.drop(*columns)
        .join(dim.select(key, *columns), key, "left")
        .select(*other_columns, *columns)
    )


def label_items(df: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach each item's name, category and category name."""
    # Join one dimension at a time: Spark could not estimate the size of the two pre-joined.
    labelled = lookup_columns(df, items, ITEM, [ITEM_NAME, CATEGORY])
    return lookup_columns(labelled, categories, CATEGORY, [CATEGORY_NAME])


def enrich(
    fact: DataFrame, items: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Left-join item, category and shop labels. All rows are kept; unknown ids get null labels."""
    labelled = label_items(fact, hint_hash_join(items), categories)
    return lookup_columns(labelled, shops, SHOP, [SHOP_NAME])


def lookup_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a DataFrame that was just aggregated by ``keys``. Null keys never match.

    A plain join would reuse the aggregate's shuffle, which prevents AQE from splitting skewed
    partitions. Null-safe join keys give each side its own shuffle, which AQE can split.
    """
    return _join_null_safe(rows, aggregate.dropna(subset=list(keys)), keys, "left")


def join_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    min_rows: int = 1,
    rows_per_piece: int = ROWS_PER_PIECE,
    fine_keys: bool = False,
) -> DataFrame:
    """Join group aggregates onto each row, keeping only groups with at least ``min_rows`` rows.

    Equivalent to a window over ``keys``, including null keys, but never sends a large group to a
    single task. Groups are partially aggregated before the shuffle, and the largest are salted
    into buckets of about ``rows_per_piece`` rows for the join. Salting broadcasts at most
    ``MAX_SPLIT_GROUPS`` keys. A group beyond that limit is joined unsalted and holds under 1/10,000
    of all rows. The partition count scales with the input to bound the rows sorted per task.

    Set ``fine_keys`` only if no key holds a large share of the rows. Aggregation then happens only
    after the shuffle, which uses less memory.
    """
    row_count = F.count("*")
    groups = (
        (repartition_for_aggregation(rows, *keys) if fine_keys else rows)
        .groupBy(*keys)
        .agg(
            row_count.alias("_rows"),
            F.ceil(row_count / rows_per_piece).alias("_pieces"),
            *aggregates,
        )
        .filter(F.col("_rows") >= min_rows)
    )
    # Breaking ties on all columns lets both uses of the groups share one shuffle.
    hot_keys = (
        groups.filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_rows"), *groups.columns)
        .limit(MAX_SPLIT_GROUPS)
        .select(*keys, "_pieces")
    )
    # XORed with the key hash, the salt also serves as a fast leading sort key.
    key_hash = F.xxhash64(*keys)
    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = F.pmod(F.xxhash64(*hashable_columns), F.coalesce("_pieces", F.lit(1)))
    salted_rows = _join_null_safe(rows, F.broadcast(hot_keys), keys, "left").select(
        *rows.columns, key_hash.bitwiseXOR(salt).alias("_piece")
    )
    salted_groups = (
        groups.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )
        .withColumn("_right_piece", key_hash.bitwiseXOR(F.col("_piece")))
        .withColumn("_right_keys", F.struct(*keys))
        .drop("_rows", "_pieces", "_piece", *keys)
    )
    if num_partitions := get_aggregation_partition_count(rows):
        salted_rows = salted_rows.repartition(num_partitions, "_piece")
        salted_groups = salted_groups.repartition(num_partitions, "_right_piece")
    # Use between: an equality predicate would make Spark reshuffle both sides by the keys.
    keys_match = F.struct(*keys).between(F.col("_right_keys"), F.col("_right_keys"))
    joined = salted_rows.join(
        salted_groups, (F.col("_piece") == F.col("_right_piece")) & keys_match
    )
    return joined.drop("_piece", "_right_piece", "_right_keys")


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = reduce(
        operator.and_, (F.equal_null(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), keys_match, how).drop(
        *aliases.values()
    )

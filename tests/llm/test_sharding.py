"""Test exact shard sizes and the sampling distributions that make the shuffle uniform."""

from __future__ import annotations

from collections import Counter
from functools import partial
from math import comb
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.draws import hypergeometric
from shelfcast.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import collect_sorted_rows


def expected_shard_positions(num_rows, shards):
    return sorted((n % shards, n // shards) for n in range(num_rows))


def collect_samples(spark, num_samples, *params):
    sample_col = hypergeometric(
        *(F.lit(param).cast("long") for param in params), F.col("id")
    )
    return [value for (value,) in spark.range(num_samples).select(sample_col).collect()]


def test_hypergeometric_matches_exact_distribution_for_small_populations(spark):
    counts = Counter(collect_samples(spark, 20_000, 7, 5, 8))
    expected = {
        k: 20_000 * comb(7, k) * comb(5, 8 - k) / comb(12, 8) for k in range(3, 8)
    }
    assert counts.keys() == expected.keys()
    assert sum((counts[k] - mean) ** 2 / mean for k, mean in expected.items()) < 18
    assert [
        collect_samples(spark, 1, *params)
        for params in ((0, 0, 0), (4, 0, 3), (4, 2, 6))
    ] == [[0], [3], [4]]


def test_hypergeometric_has_expected_mean_and_std_for_large_populations(spark):
    values = collect_samples(spark, 600, 10**10, 3 * 10**10, 40_000)
    assert np.mean(values) == pytest.approx(10_000, abs=14)
    assert np.std(values) == pytest.approx(7500**0.5, rel=0.12)


def test_communication_matrix_has_exact_margins_and_expected_chi_square(table):
    origin_sizes = [(n * 3, 600 * (n + 1)) for n in range(19)]
    target_sizes = [(n, 190) for n in range(600)]
    origins_df = table("origin int, rows long", *origin_sizes)
    targets_df = table("target long, rows long", *target_sizes)
    cells = np.zeros((19, 600))
    for origin, target, count in communication_matrix(
        origins_df, targets_df, seed=1
    ).collect():
        cells[origin // 3, target] = count
    assert (
        cells.sum(1).tolist() == [count for _, count in origin_sizes]
        and (cells.sum(0) == 190).all()
    )
    expected = np.outer(cells.sum(1), cells.sum(0)) / cells.sum()
    assert ((cells - expected) ** 2 / expected).sum() == pytest.approx(
        18 * 599, rel=0.06
    )


@pytest.mark.parametrize(
    "rows, shards, block_rows", [(1, 1, 5), (3, 8, 5), (1003, 5, 40)]
)
def test_rows_map_one_to_one_to_shard_slots(spark, rows, shards, block_rows):
    sharded_df = shuffle_into_shards(
        spark.range(rows, numPartitions=7), shards, block_rows=block_rows
    )
    result = sharded_df.collect()
    assert sorted(row.id for row in result) == list(range(rows))
    assert sorted((row.shard, row.slot) for row in result) == expected_shard_positions(
        rows, shards
    )


def test_one_partition_per_block_regardless_of_shuffle_partitions(spark):
    sharded_df = shuffle_into_shards(
        spark.range(600, numPartitions=3), 3, block_rows=50
    )
    sizes = Counter(
        partition_id
        for _, partition_id in sharded_df.select(
            "slot", F.spark_partition_id()
        ).collect()
    )
    assert list(sizes.values()) == [50] * 12


def test_shard_and_slot_are_independent_of_input_order(spark):
    shuffle = partial(
        shuffle_into_shards, spark.range(8000, numPartitions=3), 4, block_rows=700
    )
    result = collect_sorted_rows(shuffle())
    cells = Counter(
        (row_id // 800, shard, slot // 400) for row_id, shard, slot in result
    )
    assert sum((count - 40) ** 2 / 40 for count in cells.values()) == pytest.approx(
        171, abs=65
    )
    assert (
        result == collect_sorted_rows(shuffle()) != collect_sorted_rows(shuffle(seed=1))
    )


def test_edge_case_rows_round_trip_through_written_shards(spark, table, tmp_path):
    rows = [(None, None), (1, ""), (2, "long " * 400_000), *[(3, "copy")] * 9]
    rows = table("doc_id long, text string", *rows)
    write_shards(shuffle_into_shards(rows, 3), tmp_path / "shards")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        rows
    )
    assert collect_sorted_rows(written_df, "shard", "slot") == expected_shard_positions(
        12, 3
    )


def test_empty_tables_and_extra_columns(docs, assert_columns_pass):
    assert shuffle_into_shards(docs(), 3).count() == 0
    assert_columns_pass(
        partial(shuffle_into_shards, shards=2), docs("a"), "shard", "slot"
    )


def test_manifest_describes_every_document(spark, sample_dir, sample_rows):
    manifest = queries.shard_manifest(spark, sample_dir)
    contents = sorted(
        (doc["doc_id"], doc["text"].encode()) for doc in sample_rows("documents")
    )
    expected = [
        (doc_id, len(content) + 8, crc32(content), "rows")
        for doc_id, content in contents
    ]
    assert (
        collect_sorted_rows(manifest, "doc_id", "size", "text_crc32", "law") == expected
    )
    assert collect_sorted_rows(manifest, "shard", "slot") == expected_shard_positions(
        len(contents), queries.SHARDS
    )

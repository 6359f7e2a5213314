"""Tests for Parquet output, checkpoints, the shared directory and versioned tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.merging import MergedTable, insert_missing
from shelfcast.sources.fingerprints import input_fingerprint
from shelfcast.sources.sinks import (
    SUPERSEDED_DIR,
    checkpoint_table,
    read_saved_table,
    write_parquet,
)
from shelfcast.sources.versioned import VersionedTable
from shelfcast.sources.workspace import materialize, get_shared_dir
from tests.comparison import collect_sorted_rows

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def inject_failure(df):
    return df.withColumn(
        "value", F.raise_error(F.lit("stopped half way")).cast("bigint")
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.fixture
def stored(spark, table, tmp_path):
    versioned = VersionedTable(spark, tmp_path / "odd [name]", "pmod(key, 10)")
    versioned.overwrite(table(KEY_VALUE_SCHEMA, (1, 10), (2, 20), (11, 30)))
    return versioned


def test_write_creates_directories_and_overwrites_existing_table(table, tmp_path):
    path = tmp_path / "new" / "folder [1]"
    write_parquet(table(KEY_VALUE_SCHEMA, (1, 1)), path, partition_by=["key"])
    assert collect_sorted_rows(
        write_parquet(table(KEY_VALUE_SCHEMA, (2, 3)), path, partition_by=["key"])
    ) == [(2, 3)]


def test_previous_output_survives_failed_write_and_is_archived_on_overwrite(
    spark, table, tmp_path
):
    write_parquet(table(KEY_VALUE_SCHEMA, (1, 1)), tmp_path / "table")
    with pytest.raises(Exception, match="stopped half way"):
        write_parquet(inject_failure(spark.range(5).toDF("key")), tmp_path / "table")
    assert collect_sorted_rows(read_saved_table(spark, tmp_path / "table")) == [(1, 1)]

    write_parquet(table(KEY_VALUE_SCHEMA, (2, 2)), tmp_path / "table")
    [superseded_path] = (tmp_path / SUPERSEDED_DIR).iterdir()
    assert collect_sorted_rows(read_saved_table(spark, superseded_path)) == [(1, 1)]


def test_write_does_not_overwrite_unrelated_files(table, tmp_path):
    unrelated_file = tmp_path / "sales.csv"
    unrelated_file.write_text("kept")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write_parquet(table(KEY_VALUE_SCHEMA, (1, 1)), path)
    assert unrelated_file.read_text() == "kept"


def test_complete_checkpoint_is_reused_until_fingerprint_changes(
    spark, table, tmp_path
):
    checkpoint_table(spark, tmp_path, lambda: table(KEY_VALUE_SCHEMA, (1, 1)), "v1")
    assert collect_sorted_rows(
        checkpoint_table(spark, tmp_path, pytest.fail, "v1")
    ) == [(1, 1)]
    rebuilt_df = checkpoint_table(
        spark, tmp_path, lambda: table(KEY_VALUE_SCHEMA, (2, 2)), "v2"
    )
    assert collect_sorted_rows(rebuilt_df) == [(2, 2)]


def test_incomplete_checkpoint_is_rebuilt(spark, table, tmp_path):
    table(KEY_VALUE_SCHEMA, (1, 1)).write.parquet(str(tmp_path), mode="append")
    rebuilt_df = checkpoint_table(
        spark, tmp_path, lambda: table(KEY_VALUE_SCHEMA, (1, 1), (2, 2))
    )
    assert rebuilt_df.count() == 2


def test_fingerprint_depends_on_input_files(spark, table, tmp_path):
    path = tmp_path / "with space"
    before = input_fingerprint(write_parquet(table(KEY_VALUE_SCHEMA, (1, 1)), path))
    assert input_fingerprint(spark.read.parquet(str(path))) == before
    assert (
        input_fingerprint(write_parquet(table(KEY_VALUE_SCHEMA, (1, 2)), path))
        != before
    )


def test_fingerprint_depends_on_query_but_not_session(spark, table, tmp_path):
    write_parquet(table(KEY_VALUE_SCHEMA, (1, 1)), tmp_path / "table")

    def get_fingerprint(key_limit, session=spark):
        df = session.read.parquet(f"{tmp_path}/table")
        return input_fingerprint(df.filter(F.col("key").isin(*range(key_limit))))

    assert (
        get_fingerprint(300)
        == get_fingerprint(300, spark.newSession())
        != get_fingerprint(301)
    )
    assert input_fingerprint(table(KEY_VALUE_SCHEMA, (1, 1))) != input_fingerprint(
        table(KEY_VALUE_SCHEMA, (1, 2))
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, table):
    files = materialize(table(KEY_VALUE_SCHEMA, (1, 1)), "example").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_merge_does_not_rewrite_files_until_compaction(stored, table):
    original_files = set(stored.read().inputFiles())
    merged_table = MergedTable(stored, add_up)
    merged_table.add(table(KEY_VALUE_SCHEMA, (1, 5), (3, 7)))
    assert collect_sorted_rows(merged_table.read()) == [
        (1, 15),
        (2, 20),
        (3, 7),
        (11, 30),
    ]
    assert (
        original_files < set(stored.read().inputFiles())
        and not stored.superseded_paths()
    )
    merged_table.compact()
    assert collect_sorted_rows(stored.read()) == [(1, 15), (2, 20), (3, 7), (11, 30)]
    assert len(stored.superseded_paths()) == 4


def test_batch_replay_is_idempotent(stored, table):
    merged_table = MergedTable(stored, add_up)
    for _ in range(2):
        merged_table.add(table(KEY_VALUE_SCHEMA, (1, 5)), batch=0)
    assert collect_sorted_rows(merged_table.read())[0] == (1, 15)


def test_stale_batch_id_is_rejected(stored, table):
    merged_table = MergedTable(stored, add_up)
    merged_table.add(table(KEY_VALUE_SCHEMA, (1, 5)), batch=3)
    with pytest.raises(ValueError, match="is at batch 3, but got batch 0"):
        merged_table.add(table(KEY_VALUE_SCHEMA, (1, 5)), batch=0)


def test_insert_missing_preserves_existing_rows_and_files(stored, table):
    original_files = set(stored.read().inputFiles())
    for _ in range(2):
        insert_missing(stored, table(KEY_VALUE_SCHEMA, (1, 0), (21, 40)), ["key"])
    assert collect_sorted_rows(stored.read()) == [(1, 10), (2, 20), (11, 30), (21, 40)]
    assert original_files < set(stored.read().inputFiles())


def test_append_compaction_bounds_directories_per_partition(stored, table, monkeypatch):
    monkeypatch.setattr("shelfcast.sources.versioned.PIECES_PER_FOLD", 2)
    keys, dir_counts = range(21, 101, 10), []
    for key in keys:
        stored.append(table(KEY_VALUE_SCHEMA, (key, 0)))
        dir_counts.append(len(stored.manifest().folders["1"]))
    assert dir_counts == [2, 2, 3, 2, 3, 3, 4, 2]
    assert collect_sorted_rows(stored.read(), "key") == [
        (key,) for key in (1, 2, 11, *keys)
    ]


def test_failed_overwrite_leaves_table_unchanged(spark, stored, table):
    with pytest.raises(Exception, match="stopped half way"):
        stored.overwrite(inject_failure(spark.range(5).toDF("key")))
    assert collect_sorted_rows(stored.read()) == [(1, 10), (2, 20), (11, 30)]
    stored.overwrite(table(KEY_VALUE_SCHEMA, (4, 4)))
    assert collect_sorted_rows(stored.read()) == [(4, 4)]


def test_append_rejects_mismatched_partitioning(spark, stored, table, tmp_path):
    mismatched_table = VersionedTable(spark, tmp_path / "odd [name]", "pmod(key, 3)")
    with pytest.raises(ValueError, match="partitioned by"):
        mismatched_table.append(table(KEY_VALUE_SCHEMA, (11, 1)))

"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.sources.workspace import materialize
from tests.llm.failures import task_attempt_number, reliable, unreliable
from tests.llm.made_up import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "score spans leaks contaminated size quality target copies epoch row document".split()


def iter_stage_outputs(spark, docs, data_dir, wrap_input=reliable):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, wrap_input(docs), data_dir), name)
        yield docs


def test_unreliable_rows_all_come_from_second_task_attempts(spark):
    assert (
        unreliable(spark.range(20)).select(task_attempt_number()).collect()
        == [(1,)] * 20
    )


@pytest.mark.parametrize("reading", [reliable, unreliable])
def test_each_stage_handles_edge_case_rows(
    spark, table, sample_dir, sample_rows, reading
):
    item = sample_rows("benchmark")[0]["text"]
    duplicated_text = prose(4000, 50)
    clean = [(n, prose(100, n), "xx", "a", None) for n in range(20)]
    clean += [
        (20, duplicated_text, "xx", "b", 1),
        (None, prose(60_000, 51), None, None, None),
    ]
    unidentified = [
        (30, None, "xx", "a", 0),
        (31, "", None, "a", 0),
        (32, "404", "xx", "a", 3),
    ]
    duplicates = [clean[20], (33, duplicated_text + " more", "xx", "a", 1)]
    contaminated = [(34, f"{prose(200, 52)} {item}", "xx", "a", 1)]
    docs = table(SCHEMA, *clean, *unidentified, *duplicates, *contaminated)
    docs = docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})

    *stage_dfs, sharded_df = iter_stage_outputs(spark, docs, sample_dir, reading)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    identified, deduplicated, decontaminated, mixed = (
        Counter(r[:5] for r in df.collect()) for df in stage_dfs
    )
    assert identified == Counter(clean + duplicates + contaminated)
    assert deduplicated == Counter(clean + contaminated)
    assert decontaminated == Counter(clean)
    assert mixed == Counter(clean[:21] * 2 + clean[21:])
    rows = sharded_df.collect()
    assert Counter(row[:5] for row in rows) == mixed
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(len(rows)))


def test_each_stage_handles_empty_table(spark, table, sample_dir):
    assert [
        df.count() for df in iter_stage_outputs(spark, table(SCHEMA), sample_dir)
    ] == [0] * 5


def test_full_run_produces_clean_mix_in_balanced_shards(spark, sample_dir, sample_rows):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    texts = {row.doc_id: row.text for row in rows}
    sizes = Counter(row.shard for row in rows)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert len(set(texts.values())) == len(texts) > 0.7 * len(sample_rows("documents"))
    assert not any(
        item["text"] in t for item in sample_rows("benchmark") for t in texts.values()
    )
    assert max(Counter(row.doc_id for row in rows).values()) == 2
    assert len(rows) == pytest.approx(1.5 * len(texts), rel=0.2)


def test_invalid_utf8_passes_through_all_stages_unchanged(spark, table, sample_dir):
    # Deliberately corrupt the text with invalid UTF-8 bytes.
    content = prose(50, 1).encode() + b" \xff\xc3 end"
    docs = table(
        SCHEMA.replace("text string", "text binary"), (1, content, "xx", "a", 0)
    )
    *_, sharded_df = iter_stage_outputs(
        spark, docs.withColumn("text", F.col("text").cast("string")), sample_dir
    )
    assert sharded_df.select(F.col("text").cast("binary")).first()[0] == content


def test_job_resumes_and_benchmark_change_reruns_only_downstream_stages(
    table, tmp_path, capsys
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    texts = [prose(60, n) for n in range(40)]
    docs = table(
        SCHEMA, *((n, text, "xx", "a", len(text)) for n, text in enumerate(texts))
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))

    def append_benchmark_item(text):
        items_df = table("item_id long, text string", (1, text))
        items_df.write.parquet(str(data_dir / "benchmark.parquet"), mode="append")

    def run_job():
        corpus_pipeline.main([str(data_dir), str(output_dir)])
        counts = [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()]
        return counts, [
            set((output_dir / name).rglob("part-*"))
            for name, _ in corpus_pipeline.STAGES
        ]

    append_benchmark_item(prose(30, 99))
    counts, files = run_job()
    assert counts == [40, 40, 40, 60, 60]
    assert {file.parent.name for file in files[-1]} == {f"shard={n}" for n in range(24)}
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files[-1]]
    assert sorted(slots) == [[0, 1]] * 12 + [[0, 1, 2]] * 12
    assert run_job() == (counts, files)

    append_benchmark_item(texts[3])
    append_benchmark_item(texts[4])
    counts, rerun_files = run_job()
    assert counts == [40, 40, 38, 57, 57]
    assert [old == new for old, new in zip(files, rerun_files)] == [
        True,
        True,
        False,
        False,
        False,
    ]

"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the input data directory. Every
stage except the last preserves its input columns, regardless of their names. All stages return an
empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language import keep_identified, train_language_model
from shelfcast.llm.mixing import explode_epochs
from shelfcast.llm.queries import (
    MIX_PARAMS,
    SHARDS,
    SIMHASH_PARAMS,
    mix_by_words,
    read_table,
)
from shelfcast.llm.sharding import shuffle_into_shards
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.session import build_session
from shelfcast.sources.fingerprints import input_fingerprint
from shelfcast.sources.sinks import checkpoint_table
from shelfcast.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose dominant language is one learned from the labelled documents.

    Drops documents whose text is null, empty or has no letters. Unlabelled documents can be kept.
    """
    return keep_identified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster and deduplicate repeated rows."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each zero, one or two times.

    Documents without a source are treated as a single source. Null text counts as zero words.
    """
    mix_plan_df = mix_by_words(docs, F.struct("*").alias("document"))
    return explode_epochs(mix_plan_df).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates, into equally sized shards.

    Adds or replaces the ``shard`` and ``slot`` columns.
    """
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_and_write_stages(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run all stages, checkpointing each result to ``output_dir/<stage name>``.

    The final table is partitioned by shard, with each file sorted by slot. An interrupted run
    resumes after its last completed stage. A stage is recomputed only if its input or parameters
    have changed, so a new benchmark does not rerun the stages before decontamination.
    """
    stage_params = {
        remove_near_duplicates: SIMHASH_PARAMS,
        decontaminate: input_fingerprint(read_table(spark, data_dir, "benchmark")),
        mix_sources: MIX_PARAMS,
        shard: SHARDS,
    }
    docs = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in STAGES:
        build, partition_cols = (
            (_shard_and_sort, ["shard"]) if stage is shard else (stage, [])
        )
        stage_outputs[name] = docs = checkpoint_table(
            spark,
            f"{output_dir}/{name}",
            partial(build, spark, docs, data_dir),
            fingerprint=f"{input_fingerprint(docs)} {stage_params.get(stage)}",
            partition_by=partition_cols,
        )
    return stage_outputs


def _shard_and_sort(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return shard(spark, docs, data_dir).sortWithinPartitions("shard", "slot")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into shuffled training shards."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder of the stages' tables; a stopped run resumes there"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for name, docs in run_and_write_stages(
        spark, arguments.data, arguments.output
    ).items():
        print(f"{name:20}{docs.count():>16,}")


if __name__ == "__main__":
    main()

"""Predefined reports over a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.html_templates import extract_main_text
from shelfcast.llm.language import identify_languages, train_language_model
from shelfcast.llm.mixing import plan_mix, prose_quality, word_count
from shelfcast.llm.sharding import shuffle_into_shards
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.suffix_dedup import remove_repeats
from shelfcast.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from shelfcast.sources.filesystem import read_parquet

SHARDS = 24
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIX_PARAMS = {"weights": (3, 1, 2), "budget_ratio": 1.5, "max_epochs": 2}
SITE_RULES = (
    UrlRule.for_site(ALLOW, "org"),
    UrlRule.for_site(BLOCK, "example.org", "/es/"),
    UrlRule.for_site(BLOCK, "example.org", "/en/1"),
    UrlRule.for_site(ALLOW, "com", "/fr/"),
    UrlRule.for_site(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and strongest match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    top_match = F.get("leaks", 0)
    match_fields = ("item_id", "cosine", "lcs_share", "answer_found")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        *(top_match[field].alias(field) for field in match_fields),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mix 1.5 times the corpus size."""
    plan_df = mix_by_words(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_by_words(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Plan the default mix, sizing documents by word count and weighting them by prose quality."""
    size = word_count("text").alias("size")
    quality = prose_quality("text").alias("quality")
    scored_df = docs.select("doc_id", "source", size, quality, *passthrough_cols)
    return plan_mix(scored_df, quality_col="quality", **MIX_PARAMS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = text_or_empty("text").cast("binary")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    char_count = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages_df).select("page_id", "url", "text", char_count)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 200+ bytes and hash the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    byte_count = F.octet_length(text_or_empty("text")).cast("long")
    return remove_repeats(
        docs.withColumn("n_bytes", byte_count), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page URL against the site rules. Pages with no matching rule are allowed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages_df, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )

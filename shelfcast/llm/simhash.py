"""Group near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shelfcast.llm.components import connected_components
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.gray_index import find_hamming_edges
from shelfcast.llm.runtime import annotate_rows
from shelfcast.sources.workspace import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text.

    Words are split on ASCII whitespace and A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hash_batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority_bits = np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_size: int = 32_768,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, dropping other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the lowest id in the connected component. Fingerprints are deduplicated
    before the search, so a group of exact duplicates costs the same as one document.

    Null and blank texts have fingerprint 0, which is matched like any other. Texts are never
    truncated. Duplicate rows each produce an output row. Rows with a null id are included, and
    ``component_id`` is null only if every id in the component is null. Empty input produces empty
    output.

    Args:
        index_size: Number of fingerprints a task indexes at a time. Does not affect the result.
    """
    fingerprints_df, groups_df = _find_groups(
        docs, shingle_words, max_distance, id_col, text_col, index_size
    )
    component_ids_df = groups_df.groupBy("root").agg(
        F.min("first")["id"].alias("component_id")
    )
    labels_df = groups_df.join(component_ids_df, "root").select("code", "component_id")
    return fingerprints_df.join(labels_df, "code").select(
        F.col("identity.id").alias(id_col),
        F.col("code").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_size: int = 32_768,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the lowest id is kept, with null ids sorted last. Identical rows are deduplicated.
    """
    _, groups_df = _find_groups(
        docs, shingle_words, max_distance, id_col, text_col, index_size
    )
    # A JSON join key has the same type on both sides, so the window and the join share one shuffle.
    canonical_keys_df = groups_df.groupBy("root").agg(
        F.to_json(F.min("first")).alias("key")
    )
    join_key = F.to_json(_document_key(id_col, text_col))
    keyed_df = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return deduplicated_df.join(canonical_keys_df, "key", "left_semi").select("row.*")


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts documents by id and distinguishes different texts with the same id."""
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("digest"),
    ).alias("identity")


def _find_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
    index_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and group the fingerprints into connected components.

    Returns two DataFrames: each document's fingerprint, and each distinct fingerprint with its
    lowest document key and component root.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 63")
    texts_df = docs.select(
        _document_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    fingerprint_fn = partial(_fingerprint_row, shingle_words=shingle_words)
    fingerprints_df = annotate_rows(
        texts_df, [F.col("text").cast("binary")], fingerprint_fn, "code long"
    )
    fingerprints_df = materialize(fingerprints_df.drop("text"), "fingerprints")
    distinct_fingerprints_df = materialize(
        fingerprints_df.groupBy("code").agg(F.min("identity").alias("first")), "codes"
    )
    components_df = connected_components(
        find_hamming_edges(distinct_fingerprints_df, max_distance, index_size)
    )
    groups_df = distinct_fingerprints_df.join(
        components_df.withColumnRenamed("node", "code"), "code", "left"
    )
    return fingerprints_df, groups_df.withColumn("root", F.coalesce("root", "code"))


def _fingerprint_row(text: bytes, shingle_words: int) -> tuple[int]:
    return (fingerprint(text, shingle_words),)

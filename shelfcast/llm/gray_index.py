"""Hamming distance search over 64-bit codes using a Gray-order hierarchical index.

Adjacent codes in Gray order share most of their leading bits. The index recursively factors the
bits shared by siblings into a parent node, so a search accumulates distance as it descends and
prunes any subtree that exceeds the threshold. See Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import (
    EDGE_SCHEMA,
    merge_component_labels,
    build_star_edges,
)
from shelfcast.sources.workspace import materialize, create_summary_table

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 14


class _Level(NamedTuple):
    """One tree level: masks and values of the bits fixed by each node but not by its ancestors."""

    masks: np.ndarray
    patterns: np.ndarray
    leaves_per_node: int


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Tree index over distinct unsigned codes, stored in Gray order in ``codes``."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.levels: list[_Level] = []
        masks = ~np.zeros_like(self.codes)
        patterns = self.codes
        while len(masks) > 1:
            masks = _group_siblings(masks)
            patterns = _group_siblings(patterns)
            parent_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            child_masks = masks & ~parent_masks[:, None]
            self.levels.insert(
                0, _Level(child_masks, patterns, _FAN_OUT ** len(self.levels))
            )
            masks, patterns = parent_masks, patterns[:, 0]

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs ``(i, j)``, ``j < i``, for codes within ``max_distance``."""
        indices = np.arange(len(self.codes))
        stack = [(0, indices, np.zeros_like(indices), np.zeros(len(indices), np.uint8))]
        while stack and self.levels:
            depth, queries, nodes, distances = stack.pop()
            level = self.levels[depth]
            diff_bits = (
                self.codes[queries, None] ^ level.patterns[nodes]
            ) & level.masks[nodes]
            child_distances = distances[:, None] + np.bitwise_count(diff_bits)
            children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            is_candidate = (child_distances <= max_distance) & (
                children * level.leaves_per_node < queries[:, None]
            )
            queries = queries[is_candidate.nonzero()[0]]
            nodes = children[is_candidate]
            distances = child_distances[is_candidate]
            if level.leaves_per_node == 1:
                yield queries, nodes
                continue
            for start in range(0, len(queries), _VISIT_BATCH_SIZE):
                batch = slice(start, start + _VISIT_BATCH_SIZE)
                stack.append(
                    (depth + 1, queries[batch], nodes[batch], distances[batch])
                )


def _group_siblings(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, -len(values) % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)


def find_hamming_edges(
    codes: DataFrame, max_distance: int, index_size: int
) -> DataFrame:
    """Return edges that connect any two distinct ``code`` values within ``max_distance``.

    Each task indexes about ``index_size`` codes and emits a spanning star for each connected
    component instead of every matching pair.
    """

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(cell["code"].to_numpy()).view(np.uint64))
        labels = np.arange(len(index.codes))
        for left, right in index.near_pairs(max_distance):
            labels = merge_component_labels(labels, left, right)
        return build_star_edges(index.codes.view(np.int64), labels)

    num_cells = math.ceil(max(1, codes.count()) / index_size)
    return (
        _assign_buckets(codes, max_distance, index_size)
        .select(
            "mask",
            F.pmod(F.xxhash64("pattern"), F.lit(num_cells)).alias("cell"),
            "code",
        )
        .groupBy("mask", "cell")
        .applyInArrow(find_cell_edges, EDGE_SCHEMA)
    )


def _assign_buckets(codes: DataFrame, max_distance: int, target_size: int) -> DataFrame:
    """Replicate codes into buckets by masked bits so that every matching pair shares a bucket.

    Two codes within ``max_distance`` agree on at least one of ``max_distance + 1`` disjoint bit
    sets. This also holds for a bucket's unmasked bits, so oversized buckets are split repeatedly.
    """
    bucket_keys, finalized = ["mask", "pattern"], []
    initial_masks = F.lit(_extend_mask(0, max_distance + 1)).cast("array<bigint>")
    masked = codes.select(F.explode(initial_masks).alias("mask"), "code")
    while True:
        bucketed = masked.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        can_split = F.bit_count("mask") < 64 - max_distance
        oversized = (
            bucketed.groupBy(bucket_keys)
            .count()
            .filter((F.col("count") > target_size) & can_split)
        )
        oversized = materialize(oversized, "crowded-buckets")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finalized, bucketed)
        finalized.append(bucketed.join(oversized, bucket_keys, "left_anti"))
        pending = materialize(
            bucketed.join(oversized, bucket_keys, "left_semi").distinct(),
            "crowded-codes",
        )
        mask_pairs = [
            (mask, extended)
            for mask in masks
            for extended in _extend_mask(mask, max_distance + 1)
        ]
        mask_lookup = create_summary_table(
            codes.sparkSession, mask_pairs, "mask long, wider long"
        )
        masked = pending.join(mask_lookup, "mask").select(
            F.col("wider").alias("mask"), "code"
        )


def _extend_mask(mask: int, num_splits: int) -> list[int]:
    """Return signed masks that each add one of ``num_splits`` disjoint sets of unmasked bits."""
    unmasked_bits = [
        bit
        for bit in [-(1 << 63), *(1 << n for n in range(62, -1, -1))]
        if not mask & bit
    ]
    return [mask | sum(unmasked_bits[i::num_splits]) for i in range(num_splits)]

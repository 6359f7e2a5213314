"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import ship_package
from shelfcast.sources.workspace import materialize

EDGE_SCHEMA = "node long, root long"

_EDGE_BATCH_SIZE = 1_000_000


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges. Each label is the lowest index in its component."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.Table:
    """Build one edge from each non-root node to its component root, preserving connectivity."""
    is_non_root = labels != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[labels[is_non_root]]})


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in a (``node``, ``root``) edge list to the lowest node id in its component.

    Component roots have no output row of their own. Each iteration contracts edges into stars
    within each partition, then redirects edges to their root's parent (pointer jumping). Edges are
    partitioned by ``node`` rather than ``root``, so the root of a large component causes no skew.
    """
    ship_package(edges_df.sparkSession)
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        stars_df = materialize(
            partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA), "stars"
        )
        if _are_stars_disjoint(stars_df):
            return stars_df
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges_df = stars_df.join(parents_df, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node in bounded chunks, keeping each node's edges in one chunk."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            last_node = buffer[-1]["node"][-1].as_py()
            split_index = int(
                np.searchsorted(batch["node"].to_numpy(), last_node, "right")
            )
            if split_index < len(batch):
                yield from _contract_to_stars([*buffer, batch[:split_index]])
                buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield from _contract_to_stars(buffer)


def _contract_to_stars(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    endpoints = [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    labels = merge_component_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    return build_star_edges(nodes, labels).to_batches()


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a leaf and a root."""
    leaves_df = stars_df.select(
        "node", F.lit(1).alias("roots"), F.lit(0).alias("is_root")
    )
    roles_df = leaves_df.union(stars_df.select("root", F.lit(0), F.lit(1)))
    counts_df = roles_df.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return counts_df.filter(F.col("roles") > 1).count() == 0

"""Distributed merge sort for byte strings that tracks longest common prefix (LCP) lengths.

Each task sorts runs of strings, partitions them at sampled splitters and shuffles them front-coded:
a string is stored as its LCP length with the previous string plus the remaining bytes. The reducer
merges its runs with an LCP-aware loser tree, which produces both the sorted order and the LCP array
for its range. See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import ship_package
from shelfcast.operators.shaping import get_max_partitions
from shelfcast.sources.workspace import materialize

# A (string, payload) pair.
Entry = tuple[bytes, bytes]
# An entry in a sorted run: (LCP length with the previous string, string, payload).
SortedEntry = tuple[int, bytes, bytes]
EntrySource = Callable[[Iterator[pa.RecordBatch]], Iterator[Entry]]
# Randomly samples about one in every N entries of a source, without replacement.
EntrySampler = Callable[[Iterator[pa.RecordBatch], int], Iterator[Entry]]

MAX_SPLITTERS = 1023
MAX_HOT_KEYS = 100_000

_MAX_MERGE_TASKS = 50_000
_SAMPLES_PER_RANGE = 64
_RUNS = "target long, run binary"
_EXHAUSTED = (-1, b"", None)
_SINGLY_COMPARED_BYTES = 8
_BULK_COMPARED_BYTES = 256
_COMPRESSION_LEVEL = 1


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes match."""
    if left == right:
        return len(left)
    end = len(left) if len(left) < len(right) else len(right)
    # Most strings differ within a few bytes, where a byte-by-byte scan is cheaper.
    scan_end = known + _SINGLY_COMPARED_BYTES
    while known < scan_end:
        if known == end or left[known] != right[known]:
            return known
        known += 1
    diff_bits = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def _compute_lcp_array(strings: Sequence[bytes], sizes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each string with the previous one."""
    width = min(int(sizes.max()), _BULK_COMPARED_BYTES) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcps = np.zeros_like(sizes)
    lcps[1:] = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    for i in np.flatnonzero(lcps == _BULK_COMPARED_BYTES).tolist():
        lcps[i] = common_prefix(strings[i - 1], strings[i], _BULK_COMPARED_BYTES)
    return lcps


def pack_run(entries: Sequence[Entry]) -> bytes:
    """Front-code and compress a non-empty sequence of sorted entries."""
    strings = [entry[0] for entry in entries]
    payloads = [entry[1] for entry in entries]
    sizes, payload_sizes = (
        np.fromiter(map(len, part), np.int64) for part in (strings, payloads)
    )
    lcps = _compute_lcp_array(strings, sizes)
    tails = [string[lcp:] for string, lcp in zip(strings, lcps.tolist())]
    header = np.concatenate([[len(tails)], lcps, sizes - lcps, payload_sizes]).astype(
        "<u4"
    )
    return zstandard.compress(
        b"".join([header.tobytes(), *tails, *payloads]), _COMPRESSION_LEVEL
    )


def unpack_run(run: bytes) -> Iterator[SortedEntry]:
    data = zstandard.decompress(run)
    count = int.from_bytes(data[:4], "little")
    lcps, tail_sizes, payload_sizes = np.frombuffer(data, "<u4", 3 * count, 4).reshape(
        3, -1
    )
    tail_pos = 4 + 12 * count
    payload_pos = tail_pos + int(tail_sizes.sum())
    string = b""
    for lcp, tail_size, payload_size in zip(
        lcps.tolist(), tail_sizes.tolist(), payload_sizes.tolist()
    ):
        string = string[:lcp] + data[tail_pos : (tail_pos := tail_pos + tail_size)]
        yield lcp, string, data[
            payload_pos : (payload_pos := payload_pos + payload_size)
        ]


def merge_runs(runs: Sequence[Iterator[SortedEntry]]) -> Iterator[SortedEntry]:
    """Merge one or more sorted runs with a loser tree that skips known common prefixes.

    Each node stores the losing run and an offset-value code: the loser's LCP length with the winner
    and the byte that follows. Along the path of the last emitted string, all codes are relative to
    that string, as is the code of its successor. A higher code then means a smaller string, so
    bytes are compared only on a tie, starting after the encoded byte.

    The low nine bits of a code hold 255 minus the byte, or 256 at the end of the string.
    """
    k = len(runs)
    # Start each run with an empty sentinel so that any initial tournament is valid.
    heads, payloads = [b""] * k, [None] * k
    winners = [0] * k + list(range(k))
    losers = [0] * k
    codes = [256] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(k, 2 * k)
    ]

    winner, code = winners[1], 256
    while code >= 0:
        if payloads[winner] is not None:
            yield code >> 9, heads[winner], payloads[winner]
        head_lcp, head, payloads[winner] = next(runs[winner], _EXHAUSTED)
        heads[winner] = head
        code = head_lcp << 9 | (
            255 - head[head_lcp] if 0 <= head_lcp < len(head) else 256
        )
        for node in paths[winner]:
            other_code = codes[node]
            if other_code < code:
                continue
            if other_code > code:
                losers[node], winner = winner, losers[node]
                codes[node], code = code, other_code
            elif not code & 256:
                head, other = heads[winner], heads[losers[node]]
                lcp = common_prefix(head, other, (code >> 9) + 1)
                if lcp < len(head) and (lcp == len(other) or other[lcp] < head[lcp]):
                    losers[node], winner, other = winner, losers[node], head
                codes[node] = lcp << 9 | (255 - other[lcp] if lcp < len(other) else 256)


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns each string to a range partition.

    The partition key is the first ``key_length`` bytes of a string. Strings with the same key go to
    the same range, except for hot keys, which are spread across all ranges by payload hash. With a
    single lane, ranges are ordered by key. If the input needs more ranges than the splitter limit
    allows, keys are also hashed into ``lanes`` buckets that are sorted independently.
    """

    key_length: int
    splitters: Sequence[bytes]
    lanes: int
    hot_keys: frozenset[bytes]

    @property
    def count(self) -> int:
        return self.lanes * (len(self.splitters) + 1)

    def of(self, run: Sequence[Entry]) -> np.ndarray:
        """Return the range ID of each entry in a sorted run."""
        keys = [string[: self.key_length] for string, _ in run]
        sizes = np.diff(
            [0, *(bisect_left(keys, key) for key in self.splitters), len(keys)]
        )
        range_ids = np.repeat(np.arange(len(sizes)) * self.lanes, sizes)
        if self.lanes > 1:
            range_ids += np.fromiter(map(crc32, keys), np.int64) % self.lanes
        for key in self.hot_keys and self.hot_keys.intersection(keys):
            hot_slice = slice(bisect_left(keys, key), bisect_right(keys, key))
            range_ids[hot_slice] = [
                crc32(payload) % self.count for _, payload in run[hot_slice]
            ]
        return range_ids


def _sample_entries(
    entries: EntrySource, batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[Entry]:
    rng = random.Random(TaskContext.get().partitionId())
    remaining = entries(batches)
    while chunk := list(islice(remaining, gap)):
        if (index := rng.randrange(gap)) < len(chunk):
            yield chunk[index]


def plan_ranges(
    rows: DataFrame, sampler: EntrySampler, key_length: int, range_size: int
) -> RangePartitioner:
    """Build a partitioner from a sample, targeting about ``range_size`` strings per range.

    The sample only affects load balancing. A key is hot if it is estimated to fill half a range and
    was sampled from at least two distinct entries.
    """
    gap = max(1, range_size // _SAMPLES_PER_RANGE)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [string[:key_length] for string, _ in sampler(batches, gap)]
        yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    ship_package(rows.sparkSession)
    key_counts = rows.mapInArrow(sample_keys, "key binary").groupBy("key").count()
    key_counts = materialize(key_counts, "sampled-keys")
    is_hot = F.col("count") >= max(2, range_size // gap // 2)
    hot_keys = (
        key_counts.filter(is_hot).orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS)
    )
    regular_keys = (
        key_counts.filter(~is_hot).orderBy(F.xxhash64("key")).limit(32 * MAX_SPLITTERS)
    )
    keys = sorted(key for key, count in regular_keys.collect() for _ in range(count))

    num_ranges = math.ceil(
        (key_counts.agg(F.sum("count")).first()[0] or 1) * gap / range_size
    )
    ranges_per_lane = min(num_ranges, MAX_SPLITTERS + 1, len(keys)) or 1
    return RangePartitioner(
        key_length,
        [
            bytes(keys[len(keys) * i // ranges_per_lane])
            for i in range(1, ranges_per_lane)
        ],
        math.ceil(num_ranges / ranges_per_lane),
        frozenset(bytes(row.key) for row in hot_keys.collect()),
    )


def merge_sort(
    rows: DataFrame,
    entries: EntrySource,
    process_range: Callable[[Iterator[SortedEntry], RangePartitioner], pa.Table],
    schema: str,
    *,
    key_length: int,
    range_size: int = 100_000,
    fan_out: int = 1024,
    sampler: EntrySampler | None = None,
) -> DataFrame:
    """Sort the entries generated from ``rows`` and apply ``process_range`` to each sorted range.

    Each task holds about ``range_size`` entries at a time and splits them into at most ``fan_out``
    partitions, which keeps runs long enough to benefit from front coding. If there are more ranges
    than that, extra merge and repartition stages are added. Range boundaries are estimated with
    ``sampler``; if it is omitted, sampling takes an extra pass that generates all entries.
    """
    plan = plan_ranges(
        rows, sampler or partial(_sample_entries, entries), key_length, range_size
    )
    broadcast_plan = rows.sparkSession.sparkContext.broadcast(plan)

    def partition_run(run: Sequence[Entry], width: int) -> pa.Table:
        target_ids = broadcast_plan.value.of(run) // width
        order = np.argsort(target_ids, kind="stable")
        targets, starts = np.unique(target_ids[order], return_index=True)
        partitions = (
            [run[i] for i in indices.tolist()]
            for indices in np.split(order, starts[1:])
        )
        return pa.table({"target": targets, "run": list(map(pack_run, partitions))})

    def unpack_and_merge(packed: pa.Table) -> Iterator[SortedEntry]:
        return merge_runs([unpack_run(run.as_buffer()) for run in packed["run"]])

    def create_initial_runs(width: int) -> DataFrame:
        def generate_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            remaining = entries(batches)
            while run := sorted(islice(remaining, range_size), key=itemgetter(0)):
                yield from partition_run(run, width).to_batches()
                run.clear()

        return rows.mapInArrow(generate_runs, _RUNS)

    def add_merge_stage(runs: DataFrame, width: int) -> DataFrame:
        def merge_and_partition(packed: pa.Table) -> pa.Table:
            return partition_run(
                [entry[1:] for entry in unpack_and_merge(packed)], width // fan_out
            )

        salted = runs.withColumn("stripe", F.pmod(F.xxhash64("run"), F.lit(width)))
        return salted.groupBy("target", "stripe").applyInArrow(
            merge_and_partition, _RUNS
        )

    def merge_range(packed: pa.Table) -> pa.Table:
        return process_range(unpack_and_merge(packed), broadcast_plan.value)

    ranges_per_target = 1
    while ranges_per_target * fan_out < plan.count:
        ranges_per_target *= fan_out
    runs = create_initial_runs(ranges_per_target)
    while ranges_per_target > 1:
        runs = add_merge_stage(runs, ranges_per_target)
        ranges_per_target //= fan_out
    # Ranges are equally sized, so round-robin assignment balances better than hash partitioning.
    num_tasks = min(
        plan.count, max(_MAX_MERGE_TASKS, get_max_partitions(rows.sparkSession))
    )
    shuffled = runs.withColumn("target", F.col("target").cast("int")).repartitionById(
        num_tasks, "target"
    )
    return shuffled.groupBy("target").applyInArrow(merge_range, schema)

"""Exact substring deduplication using a sparse suffix array.

Sorting every suffix would shuffle each text hundreds of times, so only a subset is sorted. Each
*window* of ``min_length`` bytes selects an *anchor* (its minimizer): the position among its first
``reach`` whose following bytes have the lowest hash. Identical windows select the same offset, and
adjacent windows usually select the same position. Only anchored suffixes are sorted. Each is
truncated at the end of its last window and carries its *left context*, the bytes back to the start
of its first window. Two windows are equal if and only if their suffixes' longest common prefix
(LCP) and common left context together cover a window. Hashes are only used to select anchors;
matching always compares the actual bytes.

Suffixes with the same key must be processed by the same task. For hot keys, the affected spans are
sorted again with a smaller reach, which gives a longer, more selective key. With a reach of one the
key is the whole window, so a hot key is itself a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.expressions import unique_column_name, text_or_empty
from shelfcast.llm.runtime import annotate_rows
from shelfcast.llm.string_sort import (
    Entry,
    RangePartitioner,
    SortedEntry,
    common_prefix,
    merge_sort,
)
from shelfcast.llm.words import ODD_MULTIPLIER, offsets
from shelfcast.sources.workspace import materialize

_SHORTEST_KEY = 32
_SECOND_REACH = 16
_PIECE_BYTES = 1 << 16
# A suffix's payload is its origin (document ID, text checksum, anchor position) followed by its
# left context in reverse byte order.
_ORIGIN = np.dtype([("doc", "<i8"), ("checksum", "<u4"), ("anchor", "<i4")])
_ORIGIN_BYTES = _ORIGIN.itemsize
# Spans with null content are confirmed duplicates; the rest are deferred to the next sort pass.
_STRETCHES = pa.schema(
    {
        "doc": "int64",
        "checksum": "int64",
        "start": "int64",
        "end": "int64",
        "content": "binary",
    }
)
# (packed suffix origins, match length before the anchor, match length from the anchor onward)
_Match = tuple[Sequence[bytes], int, int]


class _TextChunk(NamedTuple):
    doc: int
    checksum: int
    start: int
    content: bytes


def remove_repeats(
    docs: DataFrame,
    *,
    min_length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    range_size: int = 100_000,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, within and across documents,
    including overlapping ones. Matches never cross document boundaries. Adds ``removed``, the
    maximal removed byte spans (end-exclusive), and ``kept``, the remaining bytes. ``kept`` is
    binary because a span can end inside a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Long texts
    are processed in overlapping chunks. Duplicate rows match each other like any two documents. The
    integer ID may be null or shared by different texts. Empty input produces empty output, and
    existing columns with the output names are overwritten.

    Args:
        range_size: Number of suffixes a task sorts or merges at a time. Does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    content = text_or_empty(text_col).cast("binary")
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(content)).alias("doc")
    checksum = F.crc32(content).alias("checksum")
    pending = docs.select(doc_id, checksum, F.lit(0), F.length(content), content)

    duplicate_dfs = []
    for reach in _anchor_search_widths(min_length):
        spans = merge_sort(
            pending.toDF(*_STRETCHES.names),
            partial(_generate_suffixes, window=min_length, reach=reach),
            partial(_find_repeats, window=min_length),
            from_arrow_schema(_STRETCHES).toDDL(),
            key_length=min_length - reach + 1,
            range_size=range_size,
            sampler=partial(_sample_suffixes, window=min_length, reach=reach),
        )
        spans = materialize(spans, "repeats")
        duplicate_dfs.append(spans.where(F.col("content").isNull()))
        pending = spans.where(F.col("content").isNotNull())
        if pending.isEmpty():
            break

    temp_col = unique_column_name(docs, "repeats")
    spans_by_doc = (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy("doc", "checksum")
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
        .select(F.struct("*").alias(temp_col))
    )
    join_condition = (doc_id == F.col(temp_col)["doc"]) & (
        checksum == F.col(temp_col)["checksum"]
    )
    return annotate_rows(
        docs.join(spans_by_doc, join_condition, "left"),
        [content, F.col(temp_col)["spans"]],
        _remove_spans,
        "removed array<struct<start: long, end: long>>, kept binary",
    ).drop(temp_col)


def _anchor_search_widths(window: int) -> list[int]:
    max_reach = window - min(_SHORTEST_KEY, (window + 1) // 2) + 1
    return sorted({max_reach, min(max_reach, _SECOND_REACH), 1}, reverse=True)


def _generate_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, reach: int
) -> Iterator[Entry]:
    """Generate the anchored suffixes for all windows."""
    buffers = _buffer_chunks(batches, window)
    return chain.from_iterable(
        _extract_anchored_suffixes(chunks, window, reach) for chunks in buffers
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], gap: int, window: int, reach: int
) -> Iterator[Entry]:
    """Sample one in every ``gap`` suffixes, copying only the sampled ones out of the text."""
    task_context = TaskContext.get()
    rng = np.random.default_rng(task_context.partitionId() if task_context else 0)

    def sample_indices(count: int) -> np.ndarray:
        indices = np.arange(0, count, gap)
        indices += rng.integers(gap, size=len(indices))
        return indices[indices < count]

    for chunks in _buffer_chunks(batches, window):
        yield from _extract_anchored_suffixes(chunks, window, reach, sample_indices)


def _buffer_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[list[_TextChunk]]:
    """Yield cache-sized buffers of text chunks, with each window in exactly one chunk."""
    chunks, size = [], 0
    for batch in batches:
        doc_ids, checksums, starts = (
            column.to_pylist() for column in batch.columns[:3]
        )
        for doc_id, checksum, start, value in zip(
            doc_ids, checksums, starts, batch["content"]
        ):
            content = value.as_py()
            for offset in range(0, len(content) - window + 1, _PIECE_BYTES):
                chunk = content[offset : offset + _PIECE_BYTES + window - 1]
                chunks.append(_TextChunk(doc_id, checksum, start + offset, chunk))
                size += len(chunk)
                if size >= _PIECE_BYTES:
                    yield chunks
                    chunks, size = [], 0
    if chunks:
        yield chunks


def _extract_anchored_suffixes(
    chunks: Sequence[_TextChunk],
    window: int,
    reach: int,
    select_indices: Callable[[int], np.ndarray] = np.arange,
) -> Iterator[Entry]:
    """Extract a buffer's anchored suffixes at the indices ``select_indices(count)`` returns."""
    data = b"".join(chunk.content for chunk in chunks)
    anchors = _select_minimizers(data, reach, hashed_bytes=min(8, window - reach + 1))
    sizes = np.array([len(chunk.content) for chunk in chunks])
    chunk_offsets = offsets(sizes)
    window_limits = chunk_offsets + sizes - window + 1

    # All windows between two adjacent boundaries share the same chunk and anchor.
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds = np.sort(
        np.concatenate([chunk_offsets, window_limits, anchor_changes]), kind="stable"
    )
    chunk_ids = np.searchsorted(chunk_offsets, bounds[:-1], "right") - 1
    valid_indices = np.flatnonzero(
        bounds[:-1] < np.minimum(bounds[1:], window_limits[chunk_ids])
    )
    indices = valid_indices[select_indices(len(valid_indices))]
    chunk_ids = chunk_ids[indices]
    starts = bounds[indices]
    ends = bounds[indices + 1] + window - 1
    anchors = anchors[starts].astype(np.int64)

    origins = np.array([chunk[:3] for chunk in chunks], _ORIGIN)[chunk_ids]
    origins["anchor"] += anchors - chunk_offsets[chunk_ids]
    reversed_data = data[::-1]
    rev_starts = (len(data) - anchors).tolist()
    rev_ends = (len(data) - starts).tolist()
    packed = origins.view(f"V{_ORIGIN_BYTES}").tolist()
    return zip(
        [data[anchor:end] for anchor, end in zip(anchors.tolist(), ends.tolist())],
        [
            origin + reversed_data[lo:hi]
            for origin, lo, hi in zip(packed, rev_starts, rev_ends)
        ],
    )


def _select_minimizers(data: bytes, reach: int, hashed_bytes: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each sliding window of ``reach`` positions."""
    ngrams = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    ranks = (ngrams << np.uint64(64 - 8 * hashed_bytes)) * ODD_MULTIPLIER
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(len(data), dtype=np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    return ranks.astype(np.uint32)


def _find_repeats(
    suffixes: Iterator[SortedEntry], ranges: RangePartitioner, window: int
) -> pa.Table:
    """Find duplicate and deferred spans in one range of the suffix array using its LCP lengths."""
    key_length = ranges.key_length
    hot_keys = ranges.hot_keys
    duplicates: list[_Match] = []
    deferred: list[_Match] = []
    contents: list[bytes] = []
    for group in _group_by_key(suffixes, key_length):
        if not hot_keys or group[0][1][:key_length] not in hot_keys:
            if len(group) > 1:
                duplicates += _repeats_in_group(group, window)
            continue
        # This range holds only part of a hot key, so record the exact duplicates found here and
        # defer one representative of each distinct entry to the next pass.
        for (suffix, context), origins in _collapse_duplicate_suffixes(group)[
            1
        ].items():
            if len(origins) > 1 or key_length == window:
                duplicates.append((origins, len(context), len(suffix)))
            if key_length < window:
                deferred.append((origins[:1], len(context), len(suffix)))
                contents.append(context[::-1] + suffix)
    return pa.concat_tables(
        [_matches_to_spans(duplicates), _matches_to_spans(deferred, contents)]
    )


def _group_by_key(
    suffixes: Iterator[SortedEntry], key_length: int
) -> Iterator[list[SortedEntry]]:
    group = [next(suffixes)]
    for entry in suffixes:
        if entry[0] < key_length:
            yield group
            group = []
        group.append(entry)
    yield group


def _collapse_duplicate_suffixes(
    group: Iterable[SortedEntry],
) -> tuple[list[int], dict[Entry, list[bytes]]]:
    """Deduplicate sorted entries by (suffix, left context).

    Return the LCP lengths of the distinct pairs and a mapping from each pair to its origins.
    """
    lcps, origins_by_entry = [], {}
    for lcp, suffix, payload in group:
        origins = origins_by_entry.setdefault((suffix, payload[_ORIGIN_BYTES:]), [])
        if not origins:
            lcps.append(lcp)
        origins.append(payload[:_ORIGIN_BYTES])
    return lcps, origins_by_entry


def _repeats_in_group(group: Sequence[SortedEntry], window: int) -> Iterator[_Match]:
    """Find the duplicated span around each suffix in a group that shares a key.

    Exact duplicates match in full and are compared with other entries only once. Within an LCP
    interval, sorting by left context puts the entries with the longest common context next to each
    other. Only adjacent entries are compared, and only if both are long enough to cover a window.
    """
    lcps, origins_by_entry = _collapse_duplicate_suffixes(group)
    contexts = [entry[1] for entry in origins_by_entry]
    left_lens = [0] * len(contexts)
    right_lens = [0] * len(contexts)
    for lcp, interval in _lcp_intervals(lcps) if len(contexts) > 1 else ():
        min_context = window - lcp
        candidates = [i for i in interval if len(contexts[i]) >= min_context]
        for pair in pairwise(sorted(candidates, key=contexts.__getitem__)):
            context_lcp = common_prefix(contexts[pair[0]], contexts[pair[1]])
            if context_lcp >= min_context:
                for i in pair:
                    left_lens[i] = max(left_lens[i], context_lcp)
                    right_lens[i] = max(right_lens[i], lcp)
    for (entry, origins), left, right in zip(
        origins_by_entry.items(), left_lens, right_lens
    ):
        if len(origins) > 1:
            yield origins, len(entry[1]), len(entry[0])
        elif right:
            yield origins, left, right


def _lcp_intervals(lcps: Sequence[int]) -> Iterator[tuple[int, range]]:
    """Yield (LCP length, indices) for each maximal run of two or more strings sharing a prefix."""
    stack = [(0, 0)]
    for end, lcp in enumerate([*lcps[1:], 0], 1):
        start = end - 1
        while lcp < stack[-1][0]:
            length, start = stack.pop()
            yield length, range(start, end)
        if lcp > stack[-1][0]:
            stack.append((lcp, start))


def _matches_to_spans(
    matches: Sequence[_Match], contents: Sequence[bytes] | None = None
) -> pa.Table:
    """Explode matches into a table of spans with one row per origin."""
    origins = np.frombuffer(
        b"".join(chain.from_iterable(match[0] for match in matches)), _ORIGIN
    )
    counts = np.array([len(match[0]) for match in matches], np.int64)
    left_lens, right_lens = (
        np.array([match[i] for match in matches], np.int64) for i in (1, 2)
    )
    doc_ids, checksums, anchors = (
        origins[name].astype(np.int64) for name in _ORIGIN.names
    )
    starts = anchors - left_lens.repeat(counts)
    ends = anchors + right_lens.repeat(counts)
    texts = pa.nulls(len(origins), pa.binary()) if contents is None else contents
    return pa.table([doc_ids, checksums, starts, ends, texts], schema=_STRETCHES)


def _remove_spans(
    content: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple], bytes]:
    bounds: list[int] = []
    for start, end in sorted(spans or ()):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    starts, ends = bounds[::2], bounds[1::2]
    remaining = [
        content[end:start] for end, start in zip([0, *ends], [*starts, len(content)])
    ]
    return list(zip(starts, ends)), b"".join(remaining)

"""Scalable exact and approximate quantiles.

Spark's ``percentile`` collects all distinct values in one task. Here each pass only builds a
histogram, pre-aggregated within each partition, and the next pass refines the few bins that contain
a target rank. Prices and counts take two passes; no column of doubles takes more than five.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import nan_to_null
from shelfcast.sources.workspace import create_summary_table

# The value range is unknown on the first pass, so its bins are logarithmic. The range of a double
# bounds the bin count. Later passes split a bin into equal-width sub-bins.
_BINS_PER_DOUBLING = 64
_BINS_PER_RANGE = 8192

# Approximate quantiles have a relative rank error of at most 1 / ESTIMATE_ACCURACY.
ESTIMATE_ACCURACY = 10_000


class _Bin(NamedTuple):
    """A histogram bin of ``size`` values from ``low`` to ``high``, starting at ``first_rank``."""

    column: str
    low: float
    high: float
    first_rank: int
    size: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bin's bounds determine it, otherwise ``None``."""
        if self.low == self.high or rank == self.first_rank:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles per column, or ``None`` if it has no values.

    Nulls and NaNs are ignored. The input is scanned once per pass, so it should be materialized.
    """
    root_bins = [_Bin(column, -math.inf, math.inf, 0, 0) for column in columns]
    child_bins = _split_bins(df, root_bins)
    counts = {
        root.column: sum(child.size for child in child_bins[root]) for root in root_bins
    }
    target_ranks = {
        root: _interpolation_ranks(counts[root.column], probabilities)
        for root in root_bins
    }

    values: dict[tuple[str, int], float] = {}
    while target_ranks:
        unresolved_ranks = defaultdict(set)
        for parent, ranks in target_ranks.items():
            for rank in ranks:
                child = next(
                    child
                    for child in child_bins[parent]
                    if rank < child.first_rank + child.size
                )
                value = child.value_at(rank)
                if value is None:
                    unresolved_ranks[child].add(rank)
                else:
                    values[parent.column, rank] = value
        target_ranks = unresolved_ranks
        if target_ranks:
            child_bins = _split_bins(df, list(target_ranks))

    def compute_quantile(column: str, probability: float) -> float | None:
        if not counts[column]:
            return None
        position = probability * (counts[column] - 1)
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return _interpolate(lower, upper, position % 1)

    return {
        column: [compute_quantile(column, p) for p in probabilities]
        for column in columns
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = (0.95,)
) -> DataFrame:
    """Return :func:`exact_quantiles` as ``column_name``, ``probability``, ``quantile`` rows."""
    rows = [
        (column, probability, quantile)
        for column, quantiles in exact_quantiles(df, columns, probabilities).items()
        for probability, quantile in zip(probabilities, quantiles)
    ]
    schema = "column_name string, probability double, quantile double"
    return create_summary_table(df.sparkSession, rows, schema)


def estimated_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Approximate :func:`exact_quantiles` in a single pass, without interpolation."""
    row = df.agg(
        *(quantile_estimates(column, probabilities) for column in columns)
    ).first()
    return {
        column: quantiles or [None] * len(probabilities)
        for column, quantiles in zip(columns, row)
    }


def quantile_estimates(
    column: str, probabilities: Sequence[float], accuracy: int = ESTIMATE_ACCURACY
) -> Column:
    """Aggregate to an array of approximate quantiles using a mergeable sketch of bounded size."""
    return F.percentile_approx(
        nan_to_null(column), [float(p) for p in probabilities], accuracy
    )


def _interpolate(lower: float, upper: float, weight: float) -> float:
    """Interpolate linearly, starting from the nearer endpoint to minimize rounding error."""
    if math.isinf(lower) or math.isinf(upper):
        return lower if math.isinf(lower) else upper
    delta = upper - lower
    return lower + delta * weight if weight < 0.5 else upper - delta * (1 - weight)


def _interpolation_ranks(count: int, probabilities: Iterable[float]) -> set[int]:
    positions = [probability * (count - 1) for probability in probabilities if count]
    return {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }


def _split_bins(df: DataFrame, parent_bins: Sequence[_Bin]) -> dict[_Bin, list[_Bin]]:
    """Split all parent bins into sorted, non-empty child bins in a single pass over the input."""
    in_any_bin, entries = F.lit(False), []
    for parent in parent_bins:
        value = F.col(parent.column).cast("double")
        in_bin = value.between(parent.low, parent.high)
        in_any_bin |= in_bin
        entry = F.struct(value.alias("value"), _bin_id(value, parent).alias("label"))
        entries.append(F.when(in_bin, entry))
    histogram = (
        df.filter(in_any_bin)
        .select(F.posexplode(F.array(*entries)).alias("span", "entry"))
        .filter(F.col("entry").isNotNull())
        .groupBy("span", "entry.label")
        .agg(F.min("entry.value"), F.max("entry.value"), F.count("*"))
        .drop("label")
    )

    child_bins: dict[_Bin, list[_Bin]] = {parent: [] for parent in parent_bins}
    next_rank = [parent.first_rank for parent in parent_bins]
    for index, low, high, size in sorted(histogram.collect()):
        child_bins[parent_bins[index]].append(
            _Bin(parent_bins[index].column, low, high, next_rank[index], size)
        )
        next_rank[index] += size
    return child_bins


def _bin_id(value: Column, parent: _Bin) -> Column:
    """Return the unique id of the child bin of ``parent`` that contains the value."""
    if math.isfinite(parent.high - parent.low):
        return F.rint(
            (value - parent.low) / (parent.high - parent.low) * _BINS_PER_RANGE
        )
    # log2 of a positive double is always above -1075, so the bin id preserves the value's sign.
    return F.signum(value) * F.rint((F.log2(F.abs(value)) + 1075) * _BINS_PER_DOUBLING)

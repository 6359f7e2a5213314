"""Mix sources to target weights using weighted sampling without replacement.

Each source is first repeated for as many full epochs as its target allows. For the remaining
partial epoch, documents are sorted by an exponential random key divided by their quality weight
and sampled until their cumulative size reaches the target. See Efraimidis and Spirakis, "Weighted
Random Sampling with a Reservoir" (2006).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.draws import uniform
from shelfcast.llm.expressions import unique_column_name, text_or_empty, unpack_rows
from shelfcast.sources.workspace import materialize

SourceWeights = Mapping[str | None, float] | Sequence[float]

_LEAST_QUALITY, _MOST_QUALITY = 1e-100, 1e100


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_quality(text: str | Column) -> Column:
    """Score a text from 0 to 1, heavily penalizing its fraction of ASCII digits and symbols."""
    noise_count = F.regexp_count(text_or_empty(text), F.lit(r"[!-@\[-`{-~]"))
    return F.pow(1 - noise_count / F.greatest(F.octet_length(text), F.lit(1)), 8)


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    budget: float | None = None,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    size_col: str = "size",
    quality_col: str | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count, adding ``source_size``, ``target`` and ``copies``.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. A source's sampled
    size is within half a document of its target. The result depends on the seed and the rows, not
    on row order or partitioning. No task sorts an entire source; computing the targets moves only
    one row per source to a single partition. Sampling cutoffs depend only on keys and sizes, so
    the other columns are never sorted.

    A null source is treated as its own source. Null or negative sizes count as 0 and null quality
    as 1; documents with zero, negative or NaN quality are sampled last. Rows with duplicate or null
    ids get independent sampling keys. Empty input produces empty output, and existing columns with
    the output names are overwritten.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence of
            weights assigned round-robin to the sources in name order, nulls last.
        budget: Total size to sample. Defaults to ``budget_ratio`` times the input size.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget or 0, budget_ratio, max_epochs) < 0
    ):
        raise ValueError(
            "weights must be given, and no weight, budget or epoch limit be negative"
        )
    quality = F.col(quality_col).cast("double") if quality_col else F.lit(1.0)
    quality = F.nanvl(F.coalesce(quality, F.lit(1.0)), F.lit(0.0))
    input_df = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source_col).alias("name")).alias("source"),
        F.col(id_col).alias("id"),
        F.greatest(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
        F.least(F.greatest(quality, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY)).alias(
            "quality"
        ),
        F.monotonically_increasing_id().alias("serial"),
    )
    input_df = materialize(input_df, "mix-input", compression="zstd")
    sizes_df = input_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    sources_df = _with_epochs(
        _with_targets(sizes_df, weights, budget, budget_ratio, max_epochs)
    )
    sources_df = materialize(sources_df, "mix-targets")
    keyed_df = _with_sampling_keys(input_df, seed)
    cutoffs_df = materialize(
        sources_df.join(_find_sampling_cutoffs(keyed_df, sources_df), "source", "left"),
        "mix-cuts",
    )

    is_sampled = (_key_bucket() < F.col("last_slice")) | (
        _sampling_order() <= F.col("last_turn")
    )
    copies = (F.col("epochs") + F.when(is_sampled, 1).otherwise(0)).alias("copies")
    return unpack_rows(
        keyed_df.join(cutoffs_df, "source"), "source_size", "target", copies
    )


def explode_epochs(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a ``plan_mix`` result ``copies`` times and add its ``epoch`` index."""
    temp_col = unique_column_name(plan_df, "repeat")
    sampled_df = plan_df.filter(F.col("copies") > 0)
    exploded_df = sampled_df.withColumn(
        temp_col, F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return exploded_df.withColumn("epoch", F.col(temp_col)).drop(temp_col)


def _with_targets(
    sources_df: DataFrame,
    weights: SourceWeights,
    budget: float | None,
    budget_ratio: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate the budget across sources by water-filling. Expects one row per source.

    All sources below their limit get the same size per unit of weight, called the water level.
    With sources in saturation order, assuming that each prefix is saturated gives a lower bound
    on that level. The largest bound is the actual level.
    """
    global_window = Window.partitionBy()
    total_budget = (
        F.sum("source_size").over(global_window) * budget_ratio
        if budget is None
        else F.lit(budget)
    )
    sources_df = sources_df.withColumns(
        {
            "weight": _weight(weights),
            "limit": F.col("source_size") * float(max_epochs),
            "total": total_budget,
        }
    )
    saturation_window = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    saturated_size = F.sum("limit").over(saturation_window) - F.col("limit")
    reverse_window = Window.orderBy(
        F.try_divide("limit", "weight").desc_nulls_first(), F.desc("source")
    )
    water_level = F.try_divide(
        F.col("total") - saturated_size, F.sum("weight").over(reverse_window)
    )
    allocation = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return sources_df.withColumn("level", water_level).select(
        "source", "source_size", "n", F.least("limit", allocation).alias("target")
    )


def _with_epochs(sources_df: DataFrame) -> DataFrame:
    """Split each target into full ``epochs`` and a ``remainder`` to sample."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    return sources_df.withColumns({"epochs": epochs, "remainder": remainder})


def _weight(weights: SourceWeights) -> Column:
    source_name = F.col("source.name")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source_name.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _with_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's log sampling key. Row position affects the key only for duplicate rows."""
    df = df.withColumn("identity", F.xxhash64("id", "source", "size", "quality"))
    duplicates_df = df.groupBy("identity").count().filter(F.col("count") > 1)
    duplicate_salt = F.when(F.col("count").isNotNull(), F.col("serial"))
    exponential = -F.log(uniform(F.lit(seed), F.col("identity"), duplicate_salt))
    flagged_df = df.join(materialize(duplicates_df, "mix-repeats"), "identity", "left")
    return flagged_df.withColumn("key", F.log(exponential / F.col("quality")))


def _sampling_order() -> Column:
    """Return the sort key that defines the sampling order within a source."""
    return F.struct("key", "identity", "serial")


def _key_bucket() -> Column:
    """Return the range bucket of a row's sampling key.

    The density of a log key is below 1 regardless of the quality weights, so a bucket of width
    1 / sqrt(n) holds at most about sqrt(n) of a source's n rows.
    """
    return F.floor(F.col("key") * F.sqrt("n"))


def _find_sampling_cutoffs(keyed_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Find the bucket where each source reaches its remainder, and its last sampled row, if any.

    Uses a two-level prefix sum: first over bucket totals, then over the rows in the cutoff bucket.
    A row is sampled if the cumulative size at its midpoint is below the remainder. Sources with no
    remainder have no cutoff.
    """
    size = F.col("size")
    remainder = F.col("remainder")

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size

    bucketed_df = keyed_df.join(sources_df, "source").select(
        "source",
        size,
        remainder,
        _key_bucket().alias("slice"),
        _sampling_order().alias("turn"),
    )
    cutoff_buckets_df = (
        bucketed_df.groupBy("source", "remainder", "slice")
        .agg(F.sum(size).alias("size"))
        .withColumn("earlier", sum_preceding_sizes("slice"))
        .filter((F.col("earlier") < remainder) & (remainder <= F.col("earlier") + size))
        .select("source", "slice", "earlier")
    )
    midpoint = F.col("earlier") + sum_preceding_sizes("turn") + size / 2
    return (
        bucketed_df.join(
            materialize(cutoff_buckets_df, "mix-slices"), ["source", "slice"]
        )
        .withColumn("drawn", midpoint < remainder)
        .groupBy("source", F.col("slice").alias("last_slice"))
        .agg(F.max(F.when(F.col("drawn"), F.col("turn"))).alias("last_turn"))
    )

"""Single-pass approximations from mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, ITEM, SHOP_ITEM_KEY, PANEL_KEY
from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.quantiles import quantile_estimates

# A theta sketch retains 2^14 hashes: exact up to that cardinality, 0.8% standard error above it.
_SKETCH_BITS = 14
_QUARTILE_ACCURACY = 1_000


def percentile_estimates(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the value count and approximate percentile (``bound``) per column and ``pct``."""
    percentile_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(percentile).alias("pct"),
            F.count(nan_to_null(column)).alias("value_count"),
            quantile_estimates(column, [p / 100 for p in percentiles])[index].alias(
                "bound"
            ),
        )
        for column in columns
        for index, percentile in enumerate(percentiles)
    ]
    return df.agg(F.array(*percentile_structs).alias("rows")).select(F.inline("rows"))


def grouped_quartile_estimates(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the value count and approximate quartiles ``q1`` to ``q3`` for each group."""
    quartiles = quantile_estimates(column, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    return (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            *(quartiles[index].alias(f"q{index + 1}") for index in range(3)),
        )
    )


def grid_size_estimates(sales: DataFrame) -> DataFrame:
    """Estimate distinct counts of items, shop-item pairs and cumulative pairs for each block.

    ``known_pairs`` is the block's row count in the grid of active pairs. It is computed from a
    cumulative union of per-block sketches, so ``sales`` is scanned only once.
    """
    sketches = (
        sales.dropna(subset=list(PANEL_KEY))
        .groupBy(BLOCK)
        .agg(
            F.theta_sketch_agg(ITEM, _SKETCH_BITS).alias("items"),
            F.theta_sketch_agg(F.xxhash64(*SHOP_ITEM_KEY), _SKETCH_BITS).alias("pairs"),
        )
    )
    cumulative_sketch = F.theta_union_agg("pairs", _SKETCH_BITS).over(
        Window.orderBy(BLOCK)
    )
    return sketches.select(
        BLOCK,
        F.theta_sketch_estimate("items").alias("item_count"),
        F.theta_sketch_estimate("pairs").alias("pair_count"),
        F.theta_sketch_estimate(cumulative_sketch).alias("known_pairs"),
    )

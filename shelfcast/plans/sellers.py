"""Sales volume and price reports by item, category and shop.

``measures`` is the output of :func:`shelfcast.plans.rollups.sales_measures` or a rollup of it.
Names are matched exactly, and IDs that share a name are grouped together in reports by name.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    CATEGORY,
    CATEGORY_NAME,
    DAY_UNITS,
    ITEM,
    ITEM_NAME,
    PRICE,
    SHOP,
    SHOP_ATTRIBUTES,
    SHOP_NAME,
)
from shelfcast.functions.numeric import mean, nan_to_null
from shelfcast.operators.attributes import UNKNOWN, add_shop_attributes
from shelfcast.operators.cleaning import filter_positive
from shelfcast.operators.joins import label_items, lookup_columns, union_batches
from shelfcast.operators.ordering import with_rank, top_bottom_k, top_k
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.plans.rollups import (
    MEAN_PRICE,
    UNITS,
    mean_price,
    totals,
    with_category,
    with_category_name,
)
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.workspace import materialize, create_summary_table

# The categories that are known to be in high demand.
POPULAR_CATEGORIES = (19, 20, 23, 28, 30, 37, 40, 55, 71)


def category_totals_above(
    measures: DataFrame, items: DataFrame, threshold: float = 10_000
) -> DataFrame:
    """Return the categories whose total units are strictly above ``threshold``."""
    category_totals = totals(with_category(measures, items), [CATEGORY])
    return category_totals.filter(F.col(UNITS) > threshold).select(CATEGORY, UNITS)


def category_labels(
    sales: DataFrame,
    dimensions: Dimensions,
    category_ids: Collection[int] = POPULAR_CATEGORIES,
) -> DataFrame:
    """Return the ID and name of each category in ``category_ids`` that appears in the sales."""
    items = dimensions.items.filter(F.col(CATEGORY).isin(list(category_ids)))
    sold_categories = (
        items.join(sales.select(ITEM).distinct(), ITEM, "left_semi")
        .select(CATEGORY)
        .distinct()
    )
    return lookup_columns(
        sold_categories, dimensions.categories, CATEGORY, [CATEGORY_NAME]
    )


def top_categories(
    measures: DataFrame, dimensions: Dimensions, k: int = 10
) -> DataFrame:
    """Return the ``k`` best-selling category names."""
    totals_df = totals(with_category_name(measures, dimensions), [CATEGORY_NAME])
    return top_k(
        totals_df.select(CATEGORY_NAME, UNITS), [F.desc(UNITS), CATEGORY_NAME], k
    )


def top_categories_by_price(
    measures: DataFrame, dimensions: Dimensions, k: int = 30
) -> DataFrame:
    """Return the ``k`` category names with the highest mean price per sales row."""
    totals_df = totals(with_category_name(measures, dimensions), [CATEGORY_NAME])
    return top_k(
        totals_df.select(CATEGORY_NAME, mean_price()),
        [F.desc(MEAN_PRICE), CATEGORY_NAME],
        k,
    )


def top_items_labelled(
    measures: DataFrame, dimensions: Dimensions, k: int = 10
) -> DataFrame:
    """Select the ``k`` best-selling items, then join their item and category names."""
    top_items = top_k(
        totals(measures, [ITEM]).select(ITEM, UNITS), [F.desc(UNITS), ITEM], k
    )
    return label_items(top_items, dimensions.items, dimensions.categories)


def best_and_worst_sellers(
    measures: DataFrame, dimensions: Dimensions, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` items and shops by units, excluding those without a name."""

    def select_top_bottom(
        kind: str, dim_df: DataFrame, key: str, name_col: str
    ) -> DataFrame:
        sellers = lookup_columns(
            totals(measures, [key]), dim_df, key, [name_col]
        ).select(
            F.col(key).alias("seller_id"), F.col(name_col).alias("seller_name"), UNITS
        )
        ranked_df = top_bottom_k(
            sellers.filter(F.isnotnull("seller_name")), UNITS, ["seller_id"], k
        )
        return ranked_df.select(F.lit(kind).alias("kind"), "*")

    return union_batches(
        [
            select_top_bottom("item", dimensions.items, ITEM, ITEM_NAME),
            select_top_bottom("shop", dimensions.shops, SHOP, SHOP_NAME),
        ]
    )


def shop_totals(measures: DataFrame, shops: DataFrame) -> DataFrame:
    """Rank all shop names with sales by total units."""
    joined_df = lookup_columns(totals(measures, [SHOP]), shops, SHOP, [SHOP_NAME])
    return with_rank(
        totals(joined_df, [SHOP_NAME]).select(SHOP_NAME, UNITS),
        [F.desc(UNITS), SHOP_NAME],
    )


def shop_stats(raw: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of daily units per shop, ranked by mean."""
    stats = (
        raw.filter(F.isnotnull(SHOP))
        .groupBy(SHOP)
        .agg(
            mean(DAY_UNITS).alias("mean_count"),
            F.stddev_samp(nan_to_null(DAY_UNITS)).alias("std_count"),
        )
    )
    return with_rank(stats, [F.desc("mean_count"), SHOP])


def city_shop_type_totals(measures: DataFrame, shops: DataFrame) -> DataFrame:
    """Count shops and sum units by city and shop type, both 'unknown' for unmatched shops."""
    joined_df = lookup_columns(
        totals(measures, [SHOP]), add_shop_attributes(shops), SHOP, SHOP_ATTRIBUTES
    )
    return (
        joined_df.fillna(UNKNOWN, list(SHOP_ATTRIBUTES))
        .groupBy(*SHOP_ATTRIBUTES)
        .agg(F.count("*").alias("shop_count"), F.sum(UNITS).alias(UNITS))
    )


def item_month_price_volume(measures: DataFrame) -> DataFrame:
    """Compute the mean price and total units per item and block, across all shops."""
    return totals(measures, [BLOCK, ITEM]).select(BLOCK, ITEM, mean_price(), UNITS)


def price_volume_quantiles(item_months: DataFrame, percentile: int = 95) -> DataFrame:
    """Return one row with an exact percentile of price and units over materialized item months."""
    quantiles = exact_quantiles(item_months, [MEAN_PRICE, UNITS], [percentile / 100])
    schema = f"price_p{percentile} double, units_p{percentile} double"
    return create_summary_table(
        item_months.sparkSession, [quantiles[MEAN_PRICE] + quantiles[UNITS]], schema
    )


def essential_goods(raw: DataFrame, fraction: float = 0.25) -> DataFrame:
    """Flag roughly the cheapest ``fraction`` of items, capped at half, as essential goods.

    The threshold is that quantile of the items' mean prices, rounded to whole cents so that it
    reads as a price and is not affected by floating-point summation error.
    """
    by_item = filter_positive(raw).filter(F.isnotnull(ITEM)).groupBy(ITEM)
    items = materialize(by_item.agg(F.avg(PRICE).alias(MEAN_PRICE)), "item-prices")
    min_price, quantile, median = exact_quantiles(
        items, [MEAN_PRICE], [0, fraction, 0.5]
    )[MEAN_PRICE]
    cutoff = (
        None if quantile is None else min(max(round(quantile, 2), min_price), median)
    )
    threshold = F.lit(cutoff).cast("double")
    return items.withColumns(
        {"threshold": threshold, "is_essential": F.col(MEAN_PRICE) <= threshold}
    )

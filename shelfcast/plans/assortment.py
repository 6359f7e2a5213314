"""Shop assortment analysis by category.

``measures`` is :func:`shelfcast.plans.rollups.sales_measures` or a roll-up of it by shop and item.
A shop carries a category if it has any sales record in that category, including returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, CATEGORY_NAME, ITEM, SHOP, SHOP_NAME
from shelfcast.operators.aggregates import distinct_values
from shelfcast.operators.axes import observed_axis, expand_along_axis
from shelfcast.operators.joins import lookup_columns
from shelfcast.operators.ordering import RANK, top_k, top_k_per_group
from shelfcast.plans.rollups import (
    UNITS,
    roll_up,
    totals,
    with_category,
    with_category_name,
)
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.workspace import materialize


def category_shop_pivot(measures: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return units by category and shop name in long format, with 0 for missing combinations."""
    category_units = materialize(
        _units_by_category_and_shop(measures, dimensions), "category-cells"
    )
    dense_grid = expand_along_axis(
        distinct_values(category_units, [CATEGORY]),
        observed_axis(category_units, SHOP_NAME),
    )
    return dense_grid.join(category_units, [CATEGORY, SHOP_NAME], "left").fillna(
        {UNITS: 0.0}
    )


def category_shop_matrix(
    measures: DataFrame, dimensions: Dimensions, shop_names: Sequence[str] | None = None
) -> DataFrame:
    """Pivot units by category to one column per shop name, for a heat map of a few hundred shops.

    ``shop_names`` defaults to all shops, up to the session's ``spark.sql.pivotMaxValues``.
    """
    by_category = _units_by_category_and_shop(measures, dimensions).groupBy(CATEGORY)
    pivoted_df = by_category.pivot(SHOP_NAME, shop_names and list(shop_names)).agg(
        F.sum(UNITS)
    )
    # Shop names are free text, so use positional column names while filling nulls.
    renamed_df = pivoted_df.toDF(
        *(f"column_{index}" for index in range(len(pivoted_df.columns)))
    )
    return renamed_df.fillna(0.0).toDF(*pivoted_df.columns)


def shop_assortment(measures: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the categories carried per shop name, with the number of shop names carrying each."""
    shop_categories = _units_by_category_and_shop(measures, dimensions).select(
        SHOP_NAME, CATEGORY
    )
    enriched_df = lookup_columns(
        shop_categories, dimensions.categories, CATEGORY, [CATEGORY_NAME]
    )
    return enriched_df.withColumn(
        "selling_shops", F.count("*").over(Window.partitionBy(CATEGORY))
    )


def top_categories_per_shop(
    measures: DataFrame, dimensions: Dimensions, k: int = 10
) -> DataFrame:
    """Return the ``k`` best-selling category names for each shop name."""
    category_units = _units_by_shop_and_category_name(measures, dimensions).dropna(
        subset=[SHOP_NAME, CATEGORY_NAME]
    )
    top_categories = top_k_per_group(
        category_units, [SHOP_NAME], [F.desc(UNITS), CATEGORY_NAME], k
    )
    return top_categories.select(SHOP_NAME, RANK, CATEGORY_NAME, UNITS)


def assortment_gap(
    measures: DataFrame, dimensions: Dimensions, k: int = 10
) -> DataFrame:
    """Return the chain-wide top ``k`` categories that each shop name does not carry."""
    category_units = materialize(
        _units_by_shop_and_category_name(measures, dimensions), "name-cells"
    )
    expected_categories = distinct_values(category_units, [SHOP_NAME]).withColumn(
        "best", _top_categories_subquery(category_units, k)
    )
    return expected_categories.select(SHOP_NAME, F.inline("best")).join(
        category_units, [SHOP_NAME, CATEGORY_NAME], "left_anti"
    )


def shop_profiles(
    measures: DataFrame, dimensions: Dimensions, k: int = 10
) -> DataFrame:
    """Return each shop id's top item and category, and whether it carries all chain-wide top ``k``."""
    shop_items = with_category_name(measures, dimensions, by=[SHOP])
    category_stats = materialize(
        shop_items.groupBy(SHOP, CATEGORY_NAME).agg(
            F.sum(UNITS).alias(UNITS), F.min(_units_rank_key(ITEM)).alias("item")
        ),
        "shop-cells",
    )
    is_top_category = F.array_contains(
        F.col("best")[CATEGORY_NAME], F.col(CATEGORY_NAME)
    )
    shop_stats = (
        category_stats.filter(F.isnotnull(SHOP))
        .withColumn("best", _top_categories_subquery(category_stats, k))
        .groupBy(SHOP)
        .agg(
            F.min("item").alias("item"),
            F.min(_units_rank_key(CATEGORY_NAME)).alias("category"),
            (F.count_if(is_top_category) == F.max(F.size("best"))).alias(
                "carries_top_categories"
            ),
        )
    )
    return shop_stats.select(
        SHOP,
        F.col("item.key").alias("best_item_id"),
        F.col("item.units").alias("best_item_units"),
        F.col("category.key").alias("best_category_name"),
        F.col("category.units").alias("best_category_units"),
        "carries_top_categories",
    )


def _units_by_category_and_shop(
    measures: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Sum units by non-null category and shop name."""
    shop_items = with_category(measures, dimensions.items, by=[SHOP])
    enriched_df = lookup_columns(shop_items, dimensions.shops, SHOP, [SHOP_NAME])
    return totals(enriched_df, [CATEGORY, SHOP_NAME]).select(CATEGORY, SHOP_NAME, UNITS)


def _units_by_shop_and_category_name(
    measures: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Sum units by shop name and category name, either of which may be null."""
    shop_items = with_category_name(measures, dimensions, by=[SHOP])
    enriched_df = lookup_columns(shop_items, dimensions.shops, SHOP, [SHOP_NAME])
    return roll_up(enriched_df, [SHOP_NAME, CATEGORY_NAME]).select(
        SHOP_NAME, CATEGORY_NAME, UNITS
    )


def _top_categories_subquery(category_units: DataFrame, k: int) -> Column:
    """Build a scalar subquery for an array of the ``k`` best-selling category names and ranks."""
    by_category = category_units.dropna(subset=[CATEGORY_NAME]).groupBy(CATEGORY_NAME)
    top_categories = top_k(
        by_category.agg(F.sum(UNITS).alias(UNITS)), [F.desc(UNITS), CATEGORY_NAME], k
    )
    return top_categories.agg(F.collect_list(F.struct(CATEGORY_NAME, RANK))).scalar()


def _units_rank_key(key: str) -> Column:
    """Build a struct that sorts by units descending, then key ascending; null for a null key."""
    negated_units = (-F.col(UNITS)).alias("rank")
    return F.when(
        F.isnotnull(key), F.struct(negated_units, F.col(key).alias("key"), UNITS)
    )

"""Exploratory reports on the raw sales. Returns and duplicates are included, so units are net."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import BLOCK, ITEM, PRICE
from shelfcast.operators import statistics, timeseries
from shelfcast.operators.attributes import MONTH_START
from shelfcast.operators.cleaning import RETURNS, derive_returns
from shelfcast.operators.ordering import sample_n
from shelfcast.plans import assortment, sellers, trends
from shelfcast.plans.cleaning import repair_sales
from shelfcast.plans.exploration import run_exploration
from shelfcast.plans.rollups import MEAN_PRICE, UNITS, sales_measures
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir, materialize


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source table for each exploratory chart and return the row counts."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, "exploration", output_dir)
    return run_exploration(tables.sales, tables.dimensions, output_path)


def sales_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units by month block."""
    return trends.sales_by_block(_load_sales_measures(spark, data_dir))


def sales_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units by calendar month, as input to the trend and seasonality reports."""
    return trends.sales_by_calendar_month(_load_sales_measures(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing three-month moving average of total monthly units."""
    return timeseries.moving_average(
        sales_by_calendar_month(spark, data_dir), MONTH_START, UNITS
    )


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose total monthly units into trend, yearly seasonality and residual."""
    monthly_df = sales_by_calendar_month(spark, data_dir)
    return timeseries.seasonal_decompose(monthly_df, MONTH_START, UNITS)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of total monthly units at every lag, with confidence bands."""
    return timeseries.autocorrelation(
        sales_by_calendar_month(spark, data_dir), MONTH_START, UNITS
    )


def item_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and seasonal decomposition of each item's monthly units."""
    return trends.item_seasonal_decompose(_load_sales_measures(spark, data_dir))


def pair_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute autocorrelation per shop-item pair at lags 1 to 12 to help select lag features."""
    return trends.pair_autocorrelation(_load_sales_measures(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each category's mean units per sales row by month of the year."""
    return trends.category_month_pivot(
        _load_sales_measures(spark, data_dir), Tables(spark, data_dir).items
    )


def category_totals_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories that sold more than 10,000 units."""
    return sellers.category_totals_above(
        _load_sales_measures(spark, data_dir), Tables(spark, data_dir).items
    )


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the names of the predefined popular categories that appear in the sales."""
    tables = Tables(spark, data_dir)
    return sellers.category_labels(tables.sales, tables.dimensions)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling categories."""
    return sellers.top_categories(
        _load_sales_measures(spark, data_dir), Tables(spark, data_dir).dimensions
    )


def top_categories_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 30 categories with the highest mean price."""
    dimensions = Tables(spark, data_dir).dimensions
    return sellers.top_categories_by_price(
        _load_sales_measures(spark, data_dir), dimensions
    )


def top_items_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling items, with their names and categories."""
    dimensions = Tables(spark, data_dir).dimensions
    return sellers.top_items_labelled(_load_sales_measures(spark, data_dir), dimensions)


def best_and_worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten and bottom ten items and shops by units sold."""
    dimensions = Tables(spark, data_dir).dimensions
    return sellers.best_and_worst_sellers(
        _load_sales_measures(spark, data_dir), dimensions
    )


def shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shop names by total units sold."""
    return sellers.shop_totals(
        _load_sales_measures(spark, data_dir), Tables(spark, data_dir).shops
    )


def shop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by mean daily item count and include the standard deviation."""
    return sellers.shop_stats(Tables(spark, data_dir).sales)


def city_shop_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops and sum units by city and shop type."""
    return sellers.city_shop_type_totals(
        _load_sales_measures(spark, data_dir), Tables(spark, data_dir).shops
    )


def item_month_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and total units per item and month."""
    return sellers.item_month_price_volume(_load_sales_measures(spark, data_dir))


def price_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 95th percentiles of monthly item price and units, as scatter plot limits."""
    item_month_df = materialize(item_month_price_volume(spark, data_dir), "item-months")
    return sellers.price_volume_quantiles(item_month_df)


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of monthly item price and units."""
    item_month_df = item_month_price_volume(spark, data_dir)
    return statistics.correlation_matrix(item_month_df, [MEAN_PRICE, UNITS])


def price_volume_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 5,000 item-month rows for the price-volume scatter plot."""
    return sample_n(item_month_price_volume(spark, data_dir), [BLOCK, ITEM])


def returns_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of returned units on price, using the repaired returns."""
    returns_df = derive_returns(Tables(spark, data_dir).sales, only_returns=True)
    return statistics.linear_fit(repair_sales(returns_df), PRICE, RETURNS)


def essential_goods_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items in the lowest price quartile as essential goods."""
    return sellers.essential_goods(Tables(spark, data_dir).sales)


def category_shop_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units for every category and shop combination, in long format."""
    dimensions = Tables(spark, data_dir).dimensions
    return assortment.category_shop_pivot(
        _load_sales_measures(spark, data_dir), dimensions
    )


def shop_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories each shop sells, with the number of shops selling each category."""
    dimensions = Tables(spark, data_dir).dimensions
    return assortment.shop_assortment(_load_sales_measures(spark, data_dir), dimensions)


def top_categories_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling categories in each shop."""
    dimensions = Tables(spark, data_dir).dimensions
    return assortment.top_categories_per_shop(
        _load_sales_measures(spark, data_dir), dimensions
    )


def assortment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the overall top ten categories missing from each shop's assortment."""
    dimensions = Tables(spark, data_dir).dimensions
    return assortment.assortment_gap(_load_sales_measures(spark, data_dir), dimensions)


def shop_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top item and category, and whether it carries all top ten categories."""
    return assortment.shop_profiles(
        _load_sales_measures(spark, data_dir), Tables(spark, data_dir).dimensions
    )


def _load_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_measures(Tables(spark, data_dir).sales)

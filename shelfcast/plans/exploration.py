"""Exploratory analysis job that writes the source table for every chart."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SHOP_ITEM_KEY
from shelfcast.operators import timeseries
from shelfcast.operators.attributes import MONTH_START
from shelfcast.operators.joins import union_batches
from shelfcast.operators.statistics import correlation_matrix
from shelfcast.plans import assortment, sellers, trends
from shelfcast.plans.rollups import MEAN_PRICE, UNITS, roll_up, sales_measures
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.workspace import materialize

Reports = Mapping[str, Callable[[], DataFrame]]


def run_exploration(
    raw: DataFrame, dimensions: Dimensions, output_dir: str
) -> DataFrame:
    """Write each report to ``output_dir/<name>`` and return the ``row_count`` per ``report``.

    Only five reports and one shop-item rollup scan the sales, each reading just the columns it
    needs. The other fourteen reports are derived from those much smaller tables.
    """
    spark = raw.sparkSession
    measures = sales_measures(raw)
    base_reports = {
        "sales_by_calendar_month": lambda: trends.sales_by_calendar_month(measures),
        "item_month_price_volume": lambda: sellers.item_month_price_volume(measures),
        "category_month_pivot": lambda: trends.category_month_pivot(
            measures, dimensions.items
        ),
        "sales_by_block": lambda: trends.sales_by_block(measures),
        "shop_stats": lambda: sellers.shop_stats(raw),
    }

    def write_time_reports() -> dict[str, DataFrame]:
        base_tables = _write_reports(spark, base_reports, output_dir)
        months = base_tables["sales_by_calendar_month"]
        item_months = base_tables["item_month_price_volume"]
        return base_tables | _write_reports(
            spark, _series_reports(months, item_months), output_dir
        )

    def write_pair_reports() -> dict[str, DataFrame]:
        pairs = materialize(roll_up(measures, SHOP_ITEM_KEY), "pair-totals")
        return _write_reports(spark, _pair_reports(pairs, dimensions), output_dir)

    time_tables, pair_tables = run_concurrently(
        spark, write_time_reports, write_pair_reports
    )
    return union_batches(
        table.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, table in (time_tables | pair_tables).items()
    )


def _series_reports(months: DataFrame, item_months: DataFrame) -> Reports:
    return {
        "moving_average": lambda: timeseries.moving_average(months, MONTH_START, UNITS),
        "seasonal_decompose": lambda: timeseries.seasonal_decompose(
            months, MONTH_START, UNITS
        ),
        "autocorrelation": lambda: timeseries.autocorrelation(
            months, MONTH_START, UNITS
        ),
        "price_volume_quantiles": lambda: sellers.price_volume_quantiles(item_months),
        "price_volume_correlation": lambda: correlation_matrix(
            item_months, [MEAN_PRICE, UNITS]
        ),
    }


def _pair_reports(pairs: DataFrame, dimensions: Dimensions) -> Reports:
    return {
        "assortment_gap": lambda: assortment.assortment_gap(pairs, dimensions),
        "category_shop_pivot": lambda: assortment.category_shop_pivot(
            pairs, dimensions
        ),
        "shop_assortment": lambda: assortment.shop_assortment(pairs, dimensions),
        "best_and_worst_sellers": lambda: sellers.best_and_worst_sellers(
            pairs, dimensions
        ),
        "category_totals_above": lambda: sellers.category_totals_above(
            pairs, dimensions.items
        ),
        "shop_totals": lambda: sellers.shop_totals(pairs, dimensions.shops),
        "top_categories": lambda: sellers.top_categories(pairs, dimensions),
        "top_categories_by_price": lambda: sellers.top_categories_by_price(
            pairs, dimensions
        ),
        "top_items_labelled": lambda: sellers.top_items_labelled(pairs, dimensions),
    }


def _write_reports(
    spark: SparkSession, reports: Reports, output_dir: str
) -> dict[str, DataFrame]:
    def write(name: str) -> DataFrame:
        return write_parquet(reports[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(write, name) for name in reports)),
        )
    )

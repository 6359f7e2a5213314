"""Data quality checks on raw sales, before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORY,
    DATE,
    DAY_UNITS,
    ITEM,
    LINE,
    MEASURES,
    PRICE,
    SHOP,
)
from shelfcast.config import CleaningConfig
from shelfcast.operators import profiling
from shelfcast.operators.cleaning import (
    RETURNS,
    derive_returns,
    filter_positive,
    first_null_column,
    nans_to_nulls,
    parse_dates,
)
from shelfcast.operators.joins import enrich, union_batches
from shelfcast.plans.cleaning import REQUIRED, clean_sales_keep_returns, typed_sales
from shelfcast.session import run_concurrently
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.tables import ITEMS, SALES, SCORING_PAIRS, Dimensions
from shelfcast.sources.workspace import materialize, create_summary_table

_SUMMARY_SCHEMA = (
    "total_rows bigint, rows_with_nulls bigint, duplicate_rows bigint, first_date date, "
    "last_date date, max_price double, repaired_rows bigint, return_rows bigint, max_returns double"
)


def extreme_rows(raw: DataFrame) -> DataFrame:
    """Find rows with the highest price or largest positive-price return, tagged by ``kind``."""
    returns = derive_returns(filter_positive(raw), only_returns=True)
    extremes = {
        "price": profiling.rows_at_max(raw, PRICE),
        "return": profiling.rows_at_max(returns, RETURNS),
    }
    return union_batches(
        df.select(F.lit(kind).alias("kind"), LINE, SHOP, ITEM, *MEASURES)
        for kind, df in extremes.items()
    ).transform(nans_to_nulls)


def unknown_ids(raw: DataFrame, pairs: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find referenced shop, item and category IDs that are missing from their dimension tables."""
    foreign_keys = [
        (SALES.name, raw, SHOP, dimensions.shops),
        (SALES.name, raw, ITEM, dimensions.items),
        (SCORING_PAIRS.name, pairs, SHOP, dimensions.shops),
        (SCORING_PAIRS.name, pairs, ITEM, dimensions.items),
        (ITEMS.name, dimensions.items, CATEGORY, dimensions.categories),
    ]
    return union_batches(
        profiling.find_unknown_ids(df, dim_df, key).select(
            F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for table_name, df, key, dim_df in foreign_keys
    )


def run_quality_report(
    raw: DataFrame,
    dimensions: Dimensions,
    output_dir: str,
    config: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Write one table per quality check and return the single-row ``summary`` table."""
    spark = raw.sparkSession
    # Every check rescans the sales, so parse the dates once and materialize the result.
    raw = materialize(
        parse_dates(raw, extra_formats=config.extra_date_formats), "dated-sales"
    )
    sales = typed_sales(raw, config)

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{output_dir}/{name}")

    def write_nulls() -> int:
        nulls_df = write_report(
            "rows_with_nulls", profiling.rows_with_nulls(enrich(sales, *dimensions))
        )
        write_report("null_counts", profiling.null_counts(nulls_df.drop(LINE)))
        return nulls_df.count()

    def write_returns() -> tuple:
        returns_df = clean_sales_keep_returns(
            raw.filter(F.col(DAY_UNITS) < 0), dimensions, config
        )
        return (
            write_report("returns", returns_df)
            .agg(F.count("*"), F.max(RETURNS))
            .first()
        )

    # Cleaning keeps parseable rows with a positive price, minus any duplicates among them.
    valid_count_expr = F.count_if(
        F.isnull(first_null_column(REQUIRED)) & (F.col(PRICE) > 0)
    )

    def write_duplicates() -> tuple:
        duplicates_df = write_report("duplicate_rows", profiling.duplicate_rows(sales))
        return duplicates_df.agg(F.count("*"), valid_count_expr).first()

    (
        (duplicates, valid_duplicates),
        null_rows,
        (total, valid_rows, *extremes),
        return_stats,
        *_,
    ) = run_concurrently(
        spark,
        write_duplicates,
        write_nulls,
        sales.agg(
            F.count("*"), valid_count_expr, F.min(DATE), F.max(DATE), F.max(PRICE)
        ).first,
        write_returns,
        lambda: write_report("box_stats", profiling.box_stats(raw, MEASURES)),
        lambda: write_report("extreme_rows", extreme_rows(raw)),
    )
    repaired_rows, (return_rows, max_returns) = (
        valid_rows - valid_duplicates,
        return_stats,
    )
    if repaired_rows and not return_rows:
        max_returns = 0.0
    metrics = (
        total,
        null_rows,
        duplicates,
        *extremes,
        repaired_rows,
        return_rows,
        max_returns,
    )
    return write_report(
        "summary", create_summary_table(spark, [metrics], _SUMMARY_SCHEMA)
    )

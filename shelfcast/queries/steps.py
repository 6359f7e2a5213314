"""Queries that run individual pipeline steps in isolation to show their effect on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import validation
from shelfcast.columns import (
    BLOCK,
    CATEGORY,
    CATEGORY_NAME,
    DATE,
    DAY_UNITS,
    ITEM,
    ITEM_NAME,
    LINE,
    MEASURES,
    MONTH_UNITS,
    SHOP_ITEM_KEY,
    PAIR_ID,
    PRICE,
    SALE_KEY,
    SHOP,
    SHOP_ATTRIBUTES,
    UPLOAD_LINE,
)
from shelfcast.config import FORECAST_BLOCK
from shelfcast.operators import (
    aggregates,
    attributes,
    cleaning,
    joins,
    narrowing,
    ordering,
    profiling,
    quantiles,
    scoring,
    shaping,
    statistics,
    windows,
)
from shelfcast.plans import rollups, sellers
from shelfcast.plans.cleaning import repair_sales, typed_sales
from shelfcast.plans.uploads import coerce_line_types
from shelfcast.queries.features import build_features
from shelfcast.sources import sinks
from shelfcast.sources.fingerprints import input_fingerprint
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import resolve_output_dir
from shelfcast.validation import Contract, Field
from shelfcast.validation.enforce import RAW_VALUES, FAILED_COLUMNS


def write_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed sales to a Parquet table and read it back."""
    output_path = resolve_output_dir(spark, "typed-sales", output_dir)
    return sinks.write_parquet(
        _read_typed_sales(spark, data_dir), f"{output_path}/sales"
    )


def checkpoint_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Checkpoint monthly totals of the repaired sales, reusing them if the input is unchanged."""
    raw_df = _read_raw_sales(spark, data_dir)
    return sinks.checkpoint_table(
        spark,
        f"{resolve_output_dir(spark, 'monthly-checkpoint', output_dir)}/monthly_sales",
        lambda: aggregates.monthly_sales(repair_sales(raw_df)),
        input_fingerprint(raw_df),
    )


def remap_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap duplicate shop IDs in the scoring pairs to their canonical IDs."""
    return cleaning.remap_ids(Tables(spark, data_dir).scoring_pairs)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sales dates, accepting both day-first and ISO formats."""
    dates_df = _read_raw_sales(spark, data_dir).select(LINE, DATE)
    return cleaning.parse_dates(dates_df, extra_formats=["yyyy-MM-dd"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the month block, shop ID and item ID of each uploaded row to integers."""
    id_columns = (BLOCK, SHOP, ITEM)
    uploads_df = (
        Tables(spark, data_dir).uploads.select(UPLOAD_LINE, *id_columns).distinct()
    )
    return cleaning.coerce_numeric(uploads_df, dict.fromkeys(id_columns, "bigint"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales by date, shop and item, keeping the first row."""
    return cleaning.dedup_by_key(
        shaping.repartition_for_aggregation(
            _read_typed_sales(spark, data_dir), *SALE_KEY
        ),
        SALE_KEY,
    )


def merge_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge identical sales rows, summing their units."""
    return cleaning.merge_duplicate_sales(_read_typed_sales(spark, data_dir))


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the sales rows whose price and units are both non-negative."""
    return cleaning.filter_non_negative(_read_raw_sales(spark, data_dir))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the sales rows with a positive price."""
    return cleaning.filter_positive(_read_typed_sales(spark, data_dir))


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the sales rows dated 2013 to 2015."""
    return cleaning.filter_year_range(_read_typed_sales(spark, data_dir))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices and units with 0."""
    return cleaning.fill_nulls(_read_raw_sales(spark, data_dir))


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the raw prices and units to their exact 1% and 99% quantiles."""
    return cleaning.winsorize(_read_raw_sales(spark, data_dir))


def cap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the prices at 50,000."""
    return cleaning.cap_values(_read_typed_sales(spark, data_dir))


def derive_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the returned units to every sales row."""
    return cleaning.derive_returns(_read_typed_sales(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the date and the sales columns that would cause target leakage."""
    return cleaning.drop_columns(
        _read_typed_sales(spark, data_dir), [DATE, DAY_UNITS, MONTH_UNITS]
    )


def downcast_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the sales columns to the narrowest types that fit their values."""
    return narrowing.downcast_by_range(_read_raw_sales(spark, data_dir))


def downcast_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast units and prices in the net monthly sales to 32-bit types."""
    return narrowing.downcast_fixed(
        _aggregate_monthly_sales(spark, data_dir),
        dict.fromkeys(SHOP_ITEM_KEY, "bigint"),
    )


def column_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sale dates."""
    return profiling.column_extent(_read_typed_sales(spark, data_dir), DATE)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily unit values by frequency."""
    return profiling.value_counts(_read_raw_sales(spark, data_dir), DAY_UNITS)


def coerce_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw sales to the sales contract's types, recording the columns that fail."""
    typed_df = validation.coerce_to_contract(
        _read_raw_sales(spark, data_dir), validation.sales_contract()
    )
    return typed_df.drop(RAW_VALUES)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null month blocks, shop IDs and item IDs in the raw sales."""
    id_fields = [Field(BLOCK, "int"), Field(SHOP, "bigint"), Field(ITEM, "bigint")]
    return _get_failure_cases(
        _read_raw_sales(spark, data_dir), Contract("required ids", id_fields)
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw sales whose month block is outside the historical range."""
    block_field = Field(
        BLOCK, "int", [validation.check_range(0, FORECAST_BLOCK - 1)], nullable=True
    )
    return _get_failure_cases(
        _read_raw_sales(spark, data_dir),
        Contract("blocks of the history", [block_field]),
    )


def check_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales dated in a year other than 2013, 2014 or 2015."""
    year_field = Field(
        "sale_year", "int", [validation.check_isin([2013, 2014, 2015])], nullable=True
    )
    return _get_failure_cases(
        attributes.add_date_parts(_read_typed_sales(spark, data_dir)),
        Contract("years", [year_field]),
    )


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single pass/fail result for whether all daily units are whole numbers."""
    integer_check = validation.check_predicate(
        lambda units: units == F.rint(units), "must be whole"
    )
    contract = Contract(
        "whole units", [Field(DAY_UNITS, "double", [integer_check], nullable=True)]
    )
    return validation.check_verdicts(_read_raw_sales(spark, data_dir), contract)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring pairs that duplicate the shop-item key of a row with a lower ID."""
    pairs_df = Tables(spark, data_dir).scoring_pairs
    contract = Contract("pairs", [], unique=SHOP_ITEM_KEY)
    return validation.split_by_contract(pairs_df, contract, [PAIR_ID]).failed.select(
        *pairs_df.columns
    )


def sales_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales contract violations in the raw sales."""
    return _get_failure_cases(
        _read_raw_sales(spark, data_dir), validation.sales_contract()
    )


def features_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table-level pass/fail result for each value check in the feature contract."""
    features_df = build_features(spark, data_dir)
    return validation.check_verdicts(features_df, validation.features_contract())


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales violations of the first failing contract, checking legacy then current."""
    contracts = [validation.legacy_sales_contract(), validation.sales_contract()]
    failures_df = validation.first_failures(
        _read_raw_sales(spark, data_dir), contracts, [LINE]
    )
    return failures_df.drop("failure_case")


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scoring pairs to the item, category and shop dimensions."""
    tables = Tables(spark, data_dir)
    return joins.enrich(tables.scoring_pairs, *tables.dimensions)


def lookup_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the category name for each catalog item."""
    tables = Tables(spark, data_dir)
    return joins.lookup_columns(
        tables.items, tables.categories, CATEGORY, [CATEGORY_NAME]
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the exported sales and the uploaded rows into one typed table."""
    exported_df = cleaning.nans_to_nulls(
        cleaning.parse_dates(_read_raw_sales(spark, data_dir))
    )
    uploads_df = coerce_line_types(Tables(spark, data_dir).uploads).drop(FAILED_COLUMNS)
    return joins.union_batches([exported_df, uploads_df])


def lags_at_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each scoring pair's net units 1, 2, 3 and 12 months before the forecast period."""
    return scoring.lags_at_period(
        Tables(spark, data_dir).scoring_pairs, _aggregate_monthly_sales(spark, data_dir)
    )


def rolling_median_at_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 3- and 6-month medians per scoring pair, ignoring months without sales."""
    pairs_df = Tables(spark, data_dir).scoring_pairs
    return scoring.rolling_median_at_period(
        pairs_df, _aggregate_monthly_sales(spark, data_dir)
    )


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5%, 50% and 95% quantiles of the raw prices and units."""
    return quantiles.column_quantiles(
        _read_raw_sales(spark, data_dir), MEASURES, [0.05, 0.5, 0.95]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of month block, price and units in the raw sales."""
    return statistics.correlation_matrix(
        _read_raw_sales(spark, data_dir), [BLOCK, *MEASURES]
    )


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of monthly item units on mean price."""
    item_months_df = sellers.item_month_price_volume(
        rollups.sales_measures(_read_raw_sales(spark, data_dir))
    )
    return statistics.linear_fit(item_months_df, rollups.MEAN_PRICE, rollups.UNITS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct shop-item pairs with at least one return."""
    return aggregates.distinct_values(
        _read_raw_sales(spark, data_dir), SHOP_ITEM_KEY, F.col(DAY_UNITS) < 0
    )


def add_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item's all-time net units to each sales row."""
    sales_df = cleaning.nans_to_nulls(
        _read_raw_sales(spark, data_dir).select(LINE, ITEM, DAY_UNITS)
    )
    return aggregates.add_group_total(sales_df, [ITEM], name="item_units")


def sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 30 earliest sales rows."""
    return ordering.sort_limit(_read_typed_sales(spark, data_dir), [DATE, LINE], 30)


def top_bottom_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 and bottom 10 shop-item pairs by net units."""
    pair_totals_df = rollups.totals(
        rollups.sales_measures(_read_raw_sales(spark, data_dir)), SHOP_ITEM_KEY
    )
    return ordering.top_bottom_k(
        pair_totals_df.select(*SHOP_ITEM_KEY, rollups.UNITS),
        rollups.UNITS,
        SHOP_ITEM_KEY,
    )


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 sales rows."""
    return typed_sales(ordering.sample_n(_read_raw_sales(spark, data_dir), [LINE]))


def add_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags 1, 2, 3 and 12 of net units per pair, counting only months with sales."""
    return windows.add_lags(_aggregate_monthly_sales(spark, data_dir))


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling medians over each pair's previous 3 and 6 months with sales."""
    return windows.rolling_median(_aggregate_monthly_sales(spark, data_dir))


def rolling_median_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same medians as ``rolling_median``, allowing partial windows."""
    return windows.rolling_median_partial(_aggregate_monthly_sales(spark, data_dir))


def item_month_median_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the median of lagged units per item and month, across shops with sales."""
    return windows.item_month_median_lag(_monthly_sales_with_lag(spark, data_dir))


def pair_median_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the median of lagged units over the pair's history to each monthly row."""
    return windows.pair_median_lag(_monthly_sales_with_lag(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing monthly prices within each item."""
    return windows.forward_fill(
        _aggregate_monthly_sales(spark, data_dir), [ITEM], PRICE, [BLOCK, SHOP]
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing monthly prices within each item."""
    return windows.backward_fill(
        _aggregate_monthly_sales(spark, data_dir), [ITEM], PRICE, [BLOCK, SHOP]
    )


def pair_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's price change since its previous month with sales."""
    return windows.pair_price_change(_aggregate_monthly_sales(spark, data_dir))


def item_price_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price increases in each item's monthly sales, across shops."""
    return windows.add_price_increase_flag(_aggregate_monthly_sales(spark, data_dir))


def item_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the range of the item's monthly prices to each monthly row."""
    return windows.item_price_range(_aggregate_monthly_sales(spark, data_dir))


def add_shop_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add city and shop type to each scoring pair whose shop is in the shops table."""
    tables = Tables(spark, data_dir)
    shops_df = attributes.add_shop_attributes(tables.shops)
    return joins.lookup_columns(tables.scoring_pairs, shops_df, SHOP, SHOP_ATTRIBUTES)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim the catalog's item names."""
    return attributes.normalize_text(Tables(spark, data_dir).items, [ITEM_NAME])


def add_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar table of distinct sale dates with week, weekday and a weekend flag."""
    raw_dates_df = aggregates.distinct_values(_read_raw_sales(spark, data_dir), [DATE])
    dates_df = aggregates.distinct_values(cleaning.parse_dates(raw_dates_df), [DATE])
    return attributes.add_date_parts(dates_df)


def add_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the season to the net monthly sales."""
    return attributes.add_season(_aggregate_monthly_sales(spark, data_dir))


def add_cyclical_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sine/cosine encoding of the month to the net monthly sales."""
    return attributes.add_cyclical_month(_aggregate_monthly_sales(spark, data_dir))


def add_log1p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ln(1 + units) to the net monthly sales."""
    return attributes.add_log1p(_aggregate_monthly_sales(spark, data_dir), MONTH_UNITS)


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).sales


def _read_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_sales(_read_raw_sales(spark, data_dir))


def _aggregate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw sales to net units and mean price for each pair's months with sales."""
    return aggregates.monthly_sales(_read_raw_sales(spark, data_dir))


def _monthly_sales_with_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.add_lags(
        _aggregate_monthly_sales(spark, data_dir).repartition(ITEM), lags=[1], fill=0.0
    )


def _get_failure_cases(sales: DataFrame, contract: Contract) -> DataFrame:
    return validation.failure_cases(sales, contract, [LINE]).drop("failure_case")

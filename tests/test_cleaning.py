"""Test the cleaning pipelines and their operators against hand-computed results."""

from __future__ import annotations

import logging
import math
from datetime import date

import pytest

from shelfcast import CleaningConfig
from shelfcast.operators import cleaning as steps
from shelfcast.operators import narrowing
from shelfcast.plans import cleaning
from shelfcast.queries import quality
from shelfcast.queries.steps import downcast_by_range
from tests.comparison import assert_same_rows, collect_sorted_rows

UNCLIPPED_CONFIG = CleaningConfig(clip_quantiles=(0, 1))
VALID_SALES = [
    ("05.01.2013", 0, 0, 1, 100.0, 2.0),
    ("5.1.2013", 0, 57, 1, 999.0, 9.0),
    ("03.02.2013", 1, 5, 1, 120.0, -1.0),
    ("03.02.2013", 1, 5, 1, 120.0, 4.0),
    ("04.02.2013", 1, 5, 2, math.nan, 1.0),
    ("05.02.2013", 1, 5, 2, 0.0, 1.0),
    ("01.01.2016", 36, 5, 2, 50.0, 1.0),
]
MALFORMED_SALES = [
    ("31.02.2013", 1, 0, 2, 5.0, 1.0),
    ("31.02.2013", 1, 0, 2, 5.0, 1.0),
    ("06.02.2013", None, 5, None, 5.0, -1.0),
]


def test_merges_duplicate_shops_and_deduplicates_before_dropping_returns(raw_sales):
    assert collect_sorted_rows(
        cleaning.clean_sales(raw_sales(*VALID_SALES), UNCLIPPED_CONFIG)
    ) == [
        (date(2013, 1, 5), 57, 1, 0, 2, 100),
        (date(2013, 2, 5), 5, 2, 1, 1, 0),
    ]


def test_legacy_cleaning_keeps_duplicate_shops_and_sale_after_return(raw_sales):
    assert collect_sorted_rows(
        cleaning.clean_sales_legacy(raw_sales(*VALID_SALES))
    ) == [
        (date(2013, 1, 5), 0, 1, 0, 2, 100),
        (date(2013, 1, 5), 57, 1, 0, 9, 999),
        (date(2013, 2, 3), 5, 1, 1, 4, 120),
        (date(2013, 2, 5), 5, 2, 1, 1, 0),
    ]


def test_drops_malformed_rows_before_deduplication(raw_sales):
    raw_df = raw_sales(
        ("05.01.2013", None, 5, 1, 1.0, 1.0), ("05.01.2013", 0, 5, 1, 2.0, 2.0)
    )
    assert collect_sorted_rows(cleaning.clean_sales(raw_df), "item_price") == [(2,)]


def test_repair_aggregates_duplicates_before_capping_prices(raw_sales):
    prices = [60_000.0, 60_000.0, 70_000.0, 0.0]
    raw_df = raw_sales(*(("05.01.2013", 0, 5, 1, price, -2.0) for price in prices))
    repaired = collect_sorted_rows(
        cleaning.repair_sales(raw_df), "line_no", "item_price", "returns"
    )
    assert repaired == [(1, 50_000, 4), (3, 50_000, 2)]


def test_cleaning_job_quarantines_malformed_rows_and_logs_counts(
    spark, raw_sales, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "shelfcast"):
        for _ in range(2):
            cleaned_df = cleaning.run_cleaning(
                raw_sales(*VALID_SALES, *MALFORMED_SALES), tmp_path
            )
    assert cleaned_df.count() == 2
    assert "duplicate=2, negative_or_missing=2, outside_years=1, kept=2" in caplog.text
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable")
    assert collect_sorted_rows(
        quarantined_df, "line_no", "date", "shop_id", "reason"
    ) == [
        (8, "31.02.2013", 0, "unreadable date"),
        (9, "31.02.2013", 0, "unreadable date"),
        (10, "06.02.2013", 5, "unreadable item_id"),
    ]


def test_repair_job_quarantines_malformed_rows(spark, raw_sales, dimensions, tmp_path):
    assert (
        cleaning.run_repair(
            raw_sales(*VALID_SALES, *MALFORMED_SALES), dimensions, tmp_path
        ).count()
        == 5
    )
    assert spark.read.parquet(f"{tmp_path}/unreadable").count() == 3


@pytest.mark.parametrize(("legacy", "count"), [(False, 3), (True, 2)])
def test_strict_job_raises_with_malformed_count_and_writes_nothing(
    raw_sales, tmp_path, legacy, count
):
    raw_df = raw_sales(*VALID_SALES, *MALFORMED_SALES)
    strict_config = CleaningConfig(strict=True)
    with pytest.raises(
        steps.UnreadableRowsError, match=f"^{count} unreadable rows: 2 by date"
    ):
        cleaning.run_cleaning(raw_df, tmp_path, strict_config, legacy)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "recipe", [cleaning.clean_sales, cleaning.clean_sales_legacy, cleaning.repair_sales]
)
def test_strict_mode_raises_only_on_malformed_rows(raw_sales, recipe):
    strict_config = CleaningConfig(strict=True)
    assert recipe(raw_sales(*VALID_SALES), strict_config).count()
    with pytest.raises(ValueError, match="unreadable"):
        recipe(raw_sales(*MALFORMED_SALES), strict_config)


def test_years_shop_mapping_and_date_formats_are_configurable(raw_sales):
    config = CleaningConfig(
        {5: 6}, extra_date_formats=("yyyy-MM-dd",), years=(2020, 2020)
    )
    raw_df = raw_sales(("2020-03-04", 2, 5, 1, 1.0, 1.0), VALID_SALES[0])
    assert collect_sorted_rows(
        cleaning.clean_sales(raw_df, config), "date", "shop_id"
    ) == [(date(2020, 3, 4), 6)]


def test_id_remapping_is_not_transitive_and_preserves_precision(table):
    ids_df = table("id bigint", (1,), (2,), (2**53,), (2**53 + 1,), (None,))
    remapped_df = steps.remap_ids(ids_df, "id", {1: 2, 2: 3, 2**53: 4})
    assert collect_sorted_rows(remapped_df) == [(None,), (2,), (3,), (4,), (2**53 + 1,)]


def test_strict_coercion_reports_invalid_column(table):
    raw_df = table("shop string, item string", (" 3.0", "7"), ("4", "abc"))
    with pytest.raises(steps.UnreadableRowsError) as exc_info:
        steps.coerce_numeric(raw_df, {"shop": "int", "item": "int"}, strict=True)
    assert exc_info.value.counts == {"item": 1}


def test_dropping_missing_column_raises_unless_missing_ok(table):
    with pytest.raises(KeyError, match="b"):
        steps.drop_columns(table("a int"), ["a", "b"], missing_ok=False)


def test_downcast_respects_exact_type_bounds(table):
    df = table(
        "a bigint, b bigint, c int, d bigint, e bigint, x double, y double, z double, name string",
        (-128, 128, -32769, 2**31, None, 0.1, 123456.785, 1e300, "kept"),
        (127, 0, 0, 0, None, math.inf, math.nan, 0.0, None),
    )
    assert [dtype for _, dtype in narrowing.downcast_by_range(df).dtypes] == [
        *("tinyint", "smallint", "int", "bigint", "tinyint"),
        *("float", "double", "double", "string"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_downcast_raises_on_id_overflow(table, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="id does not fit int: 2147483648"):
        narrowing.downcast_fixed(table("id bigint", (2**31,))).collect()


def test_downcasting_sales_preserves_rows_and_ids(spark, awkward, tmp_path):
    profile_df = quality.narrowest_types(spark, awkward.folder, tmp_path)
    dtypes = dict(collect_sorted_rows(profile_df, "column_name", "narrow_type"))
    saved_df = spark.read.parquet(f"{tmp_path}/sales")
    assert dict(saved_df.dtypes) == {**dtypes, "date": "string"}
    key_columns = ("line_no", "date", "date_block_num", "shop_id", "item_id")
    assert collect_sorted_rows(saved_df, *key_columns) == collect_sorted_rows(
        awkward.sales, *key_columns
    )
    assert_same_rows(downcast_by_range(spark, awkward.folder), saved_df)

"""Tests for data contracts and the ingestion jobs enforcing them. Invalid values are synthetic."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from shelfcast import SalesBounds, validation
from shelfcast.plans.delivered_files import run_ingest
from shelfcast.plans.features import build_features
from shelfcast.plans.uploads import run_upload_validation
from shelfcast.sources.tables import SALES_FILES, UPLOADS
from shelfcast.sources.workspace import materialize
from shelfcast.validation import Contract, Field, RowCheck, ValidationError, validate
from tests.comparison import collect_sorted_rows

SALES = validation.sales_contract()
LEGACY = validation.legacy_sales_contract()
ID_COLUMNS = ["line_no"]


def get_validation_failures(df, contract, ids=()):
    with pytest.raises(ValidationError) as exc_info:
        validate(df, contract, ids=ids)
    return sorted((case.column_name, case.rule) for case in exc_info.value.cases)


@pytest.fixture(scope="module")
def features(raw_sales, dimensions):
    daily_df = raw_sales(("", 0, 5, 1, 9.0, 1.0), ("", 1, 57, 2, 9.0, 1.0))
    return materialize(
        build_features(daily_df, dimensions).filter("shop_id = 57"), "features"
    )


def test_boundary_values_pass_and_are_cast_to_contract_types(raw_sales):
    raw_df = raw_sales(
        ("1.2.2013", 34, 70, 23_000, 4e5, 3e3), ("1.2.2013", 0, 0, 0, None, math.nan)
    )
    sale_date = datetime.date(2013, 2, 1)
    assert collect_sorted_rows(validate(raw_df, [LEGACY, SALES], ids=ID_COLUMNS)) == [
        (1, sale_date, 34, 70, 23_000, 4e5, 3e3),
        (2, sale_date, 0, 0, 0, None, None),
    ]


def test_reports_all_failures_for_a_row(raw_sales):
    raw_df = raw_sales(("31.2.2013", 35, None, 23_001, 400_001.0, -1.0))
    assert get_validation_failures(raw_df, SALES, ID_COLUMNS) == [
        ("date", "type"),
        ("date_block_num", "range"),
        ("item_cnt_day", "range"),
        ("item_id", "range"),
        ("item_price", "range"),
        ("shop_id", "not_null"),
    ]


def test_bounds_are_configurable(raw_sales):
    raw_df = raw_sales(("1.2.2013", 35, 71, 1, 1.0, 1.0))
    relaxed_contract = validation.sales_contract(
        SalesBounds(shop_id=None, date_block_num=40)
    )
    assert validate(raw_df, [LEGACY, relaxed_contract], ids=ID_COLUMNS).count() == 1


def test_strict_contract_rejects_missing_and_extra_columns(raw_sales):
    failures = get_validation_failures(raw_sales().drop("item_price"), SALES)
    assert failures == [("item_price", "missing_column"), ("line_no", "extra_column")]


def test_error_reports_only_first_failing_contract_and_truncates_cases(raw_sales):
    raw_df = raw_sales(*[("1.2.2013", 35, 1, 1, 1.0, 1.0)] * 500)
    failing_contract = Contract(
        "never", [Field("shop_id", "long", [validation.check_isin([9])])]
    )
    with pytest.raises(
        ValueError, match="^till has 500 failures of contract 1"
    ) as exc_info:
        validate(raw_df, [LEGACY, SALES, failing_contract], "till", ID_COLUMNS)
    assert len(exc_info.value.cases) == 20
    assert set(
        collect_sorted_rows(exc_info.value.failures, "column_name", "failure_case")
    ) == {("date_block_num", "35")}


@pytest.mark.parametrize(
    ("column", "value", "rule"),
    [
        ("month_sin", "float(1.5)", "range"),
        ("item_name", "string(NULL)", "not_null"),
        ("item_cnt_month", "float('NaN')", "not_null"),
        ("item_price", "double(item_price)", "type"),
    ],
)
def test_feature_contract_detects_violations(features, column, value, rule):
    invalid_df = features.withColumn(column, F.expr(value))
    assert get_validation_failures(invalid_df, validation.features_contract()) == [
        (column, rule)
    ]


def test_feature_contract_allows_null_lags_and_extra_columns(features):
    contract = validation.features_contract()
    assert len(contract.fields) == 27
    df = features.withColumns(
        {"item_cnt_month_lag_2": F.expr("float(NULL)"), "x": F.lit(1)}
    )
    assert validate(df, contract).count() == 1


def test_duplicate_keys_fail_validation(features):
    failures = get_validation_failures(
        features.union(features).union(features), validation.features_contract()
    )
    assert failures == [("shop_id, item_id, date_block_num", "unique")] * 2


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_uniqueness_check_is_exact(table, kind):
    values = [None, 0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    rows = [(group, value) for group in (None, 1) for value in values]

    def is_unique(*extra_rows):
        df = table("a int, b bigint", *rows, *extra_rows).withColumn(
            "b", F.col("b").cast(kind)
        )
        return validation.check_unique(df, ["a", "b"])

    assert is_unique()
    assert not any(
        is_unique(duplicate) for duplicate in [(None, None), (1, 63), (1, -65)]
    )


def test_predicate_check_skips_nulls(table):
    check = validation.check_predicate(
        lambda name: F.length(name).eqNullSafe(1), "must be short"
    )
    contract = Contract("names", [Field("name", "string", [check], nullable=True)])
    results_df = validation.check_verdicts(
        table("name string", ("a",), ("bb",), (None,)), contract
    )
    assert collect_sorted_rows(results_df) == [("name must be short", 2, 1, False)]


def test_upload_validation_is_all_or_nothing(spark, table, tmp_path):
    def make_row(line_no, upload_id, shop_id):
        received_at = datetime.datetime(2015, 1, 1)
        return (
            line_no,
            upload_id,
            received_at,
            "1.2.2013",
            "1",
            shop_id,
            "1",
            "9.5",
            "NA",
        )

    cases = [
        (1, " 07"),
        (1, "8"),
        (2, "071"),
        (2, "8"),
        (3, "71"),
        (3, "x"),
        (4, "8"),
        (4, "8.0"),
    ]
    rows = [make_row(line_no, *case) for line_no, case in enumerate(cases)]
    unique_shop_contract = Contract("one line per shop", [], unique=["shop_id"])
    uploads_df = table(UPLOADS.schema, *rows, rows[0])
    results_df = run_upload_validation(
        uploads_df, [LEGACY, SALES, unique_shop_contract], tmp_path
    )

    assert collect_sorted_rows(results_df) == [
        (1, 2, None, 0, 0, True),
        (2, 2, 1, 1, 1, False),
        (3, 2, 0, 1, 1, False),
        (4, 2, 2, 1, 1, False),
    ]
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    assert collect_sorted_rows(accepted_df, "upload_line_no", "shop_id") == [
        (0, 7),
        (1, 8),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/failures")) == [
        (2, 1, 2, "shop_id", "range", "071"),
        (3, 0, 5, "shop_id", "type", "x"),
        (4, 2, 7, "shop_id", "unique", "8"),
    ]


def test_each_contract_validates_output_of_previous_contract(table, tmp_path):
    row = (1, 1, datetime.datetime(2015, 1, 1), "1.2.2013", "1", "8", "1", "9.5", "2")
    uploads_df = table(UPLOADS.schema, row)
    double_contract, string_contract = (
        Contract(dtype, [Field("item_price", dtype)]) for dtype in ("double", "string")
    )
    assert (
        run_upload_validation(uploads_df, [LEGACY, double_contract], tmp_path)
        .first()
        .accepted
    )
    with pytest.raises(ValidationError) as exc_info:
        run_upload_validation(uploads_df, [LEGACY, string_contract], tmp_path)
    assert exc_info.value.schema_index == 1


def test_unique_constraint_keeps_first_row_per_key(table):
    df = table(
        "id int, key string",
        (3, "a"),
        (1, "a"),
        (2, "a"),
        (4, None),
        (4, None),
        (5, "b"),
    )
    contract = Contract("once", [], unique=["key"])
    valid_df, invalid_df = validation.split_by_contract(df, contract, ["id"])
    assert collect_sorted_rows(valid_df) == [(1, "a"), (4, None), (5, "b")]
    assert collect_sorted_rows(invalid_df, "id") == [(2,), (3,), (4,)]
    assert collect_sorted_rows(
        validation.split_by_contract(df, contract).passed, "id"
    ) == [(3,), (4,), (5,)]


def test_row_check_compares_coerced_values_and_skips_nulls(table):
    order_check = RowCheck("ordered", ["low", "high"], lambda low, high: low <= high)
    fields = [Field(name, "int", nullable=True) for name in ("low", "high")]
    contract = Contract("spans", fields, coerce=True, row_checks=[order_check])
    df = table("low string, high string", ("9", "10"), ("10", "9"), (None, "1"))
    assert collect_sorted_rows(validation.failure_cases(df, contract)) == [
        ("low, high", "ordered", "10, 9")
    ]
    no_fields_contract = Contract("spans", [], row_checks=[order_check])
    assert get_validation_failures(df.drop("high"), no_fields_contract) == [
        ("high", "missing_column")
    ]


def test_malformed_files_and_lines_are_saved_with_rejection_reason(
    spark, table, tmp_path
):
    header = "item_cnt_day,date,date_block_num,shop_id,item_id,item_price"
    valid_header_csv = f'{header}\r\n\r\n2,1.2.2013,1,5,"7",x\r\n1,2\r\n1,"2,3,4,5,6'
    contents = [valid_header_csv, None, "date,date\n1,2"]
    files_df = table(
        SALES_FILES.schema, *((n, "a.csv", text) for n, text in enumerate(contents))
    )
    sales_df = run_ingest(files_df, tmp_path)
    assert collect_sorted_rows(sales_df) == [
        (0, 3, datetime.date(2013, 2, 1), 1, 5, 7, None, 2)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected")) == [
        (0, 4, "another number of fields than the header", "1,2"),
        (0, 5, "unclosed quote", '1,"2,3,4,5,6'),
        (1, 1, "no content", ""),
        (2, 1, "header does not name each field exactly once", "date,date"),
    ]

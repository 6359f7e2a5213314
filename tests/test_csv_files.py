"""Test reading and writing CSV files with headers."""

from __future__ import annotations

import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast import Tables
from shelfcast.sources.csv_files import scan_csv
from shelfcast.sources.sinks import write_csv
from tests.comparison import collect_sorted_rows

NAMES_SCHEMA = "id bigint, name string, last string"


def assert_round_trip(spark, table, path, names):
    rows = [(row_id, name, name) for row_id, name in enumerate(names)]
    write_csv(table(NAMES_SCHEMA, *rows), path)
    assert collect_sorted_rows(scan_csv(spark, path, NAMES_SCHEMA)) == rows


def test_special_character_combinations_round_trip(spark, table, tmp_path):
    combinations = (
        itertools.product('a,"\\ \t\n\r#', repeat=length) for length in range(4)
    )
    names = ["".join(chars) for chars in itertools.chain(*combinations)]
    assert_round_trip(
        spark, table, tmp_path / "names", [None, "NA", "null", "x" * 50_000, *names]
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=30))
def test_arbitrary_text_round_trips(spark, table, tmp_path_factory, names):
    assert_round_trip(spark, table, tmp_path_factory.mktemp("names"), names)


def test_numbers_round_trip_without_precision_loss(spark, table, tmp_path):
    rows = [
        (-(2**63), 1 / 3),
        (0, math.inf),
        (1, None),
        (2**53 + 1, 5e-324),
        (2**63 - 1, 1e308),
    ]
    write_csv(table("id bigint, x double", *rows), tmp_path)
    assert collect_sorted_rows(scan_csv(spark, tmp_path, "id bigint, x double")) == rows


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_columns_by_name(spark, tmp_path, multiline):
    path = tmp_path / "till.csv"
    path.write_bytes('\ufeffx,note,id\r\n1.5,"a ""b"", c",7.0\r\nNA,,abc\r\n'.encode())
    df = scan_csv(spark, path, "id bigint, note string, x double", multiline=multiline)
    assert collect_sorted_rows(df) == [(None, None, None), (7, 'a "b", c', 1.5)]


def test_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "till.csv").write_text("id,x,name\n1,1.5,a\n")
    df = scan_csv(spark, tmp_path / "till.csv")
    assert df.dtypes == [("id", "int"), ("x", "double"), ("name", "string")]


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        scan_csv(spark, tmp_path / "absent.csv", NAMES_SCHEMA)
    (tmp_path / "till.csv").write_text("id,NAME\n1,a\n")
    with pytest.raises(ValueError, match="name, last"):
        scan_csv(spark, tmp_path / "till.csv", NAMES_SCHEMA)


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("shop,item\n1,2\n")
    (tmp_path / "b.csv").write_text("item,shop\n2,1\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        scan_csv(spark, tmp_path, "shop int, item int").collect()


def test_row_positions_follow_file_order_across_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    set_conf("spark.sql.files.openCostInBytes", "1")
    for name, numbers in (
        ("a", range(40)),
        ("b", range(40, 900)),
        ("c", range(900, 1000)),
    ):
        (tmp_path / f"{name}.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in numbers)
        )
    df = scan_csv(
        spark, tmp_path, "n bigint", multiline=False, position_column="line_no"
    )
    assert collect_sorted_rows(df) == [(n, n) for n in range(1000)]


def test_loads_tables_from_csv_directory(spark, tmp_path):
    (tmp_path / "sales_train.csv").write_text(
        "date,date_block_num,shop_id,item_id,item_price,item_cnt_day\n02.01.2013,0,5,1,9.5,1.0\n"
    )
    (tmp_path / "test.csv").write_text("ID,shop_id,item_id\n900,5,1\n17,5,2\n")
    tables = Tables(spark, tmp_path)
    assert collect_sorted_rows(tables.sales) == [(0, "02.01.2013", 0, 5, 1, 9.5, 1.0)]
    assert collect_sorted_rows(tables.scoring_pairs) == [
        (17, 5, 2, "17"),
        (900, 5, 1, "900"),
    ]


def test_generates_missing_pair_ids_and_preserves_extra_columns(spark, tmp_path):
    (tmp_path / "test.csv").write_text("order no.,shop_id,item_id\n007,5,1\n,5,2\n")
    assert collect_sorted_rows(Tables(spark, tmp_path).scoring_pairs) == [
        (0, 5, 1, "007"),
        (1, 5, 2, None),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_gzip_output_respects_rows_per_file(spark, table, tmp_path, multiline):
    rows = [
        (row_id, ' a,"b" ', "c\r\nd" if multiline else None) for row_id in range(10)
    ]
    write_csv(table(NAMES_SCHEMA, *rows).coalesce(1), tmp_path, "gzip", rows_per_file=4)
    assert len(list(tmp_path.glob("part-*.csv.gz"))) == 3
    assert (
        collect_sorted_rows(
            scan_csv(spark, tmp_path, NAMES_SCHEMA, multiline=multiline)
        )
        == rows
    )

"""End-to-end tests for the CSV-to-feature-table job and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfcast.cli import main
from shelfcast.plans.feature_table import (
    CsvInputs,
    ValidationResult,
    RunReport,
    run_feature_table,
)
from shelfcast.sources.workspace import get_shared_dir
from tests.comparison import collect_sorted_rows

GOOD_SALES = [
    "02.01.2013,0,0,1,100.0,1.0",
    "02.01.2013,0,57,1,100.0,-1.0",
    "03.02.2013,1,57,1,100.0,1.0",
]
# Synthetic errors: an invalid date, an invalid item ID, an out-of-range block and an unnamed item.
BAD_SALES = [
    "31.02.2013,1,57,1,100.0,1.0",
    "04.02.2013,1,57,abc,100.0,1.0",
    "05.02.2013,35,57,1,100.0,1.0",
    "06.02.2013,1,57,2,100.0,1.0",
]


@pytest.fixture
def inputs(tmp_path):
    def write_inputs(sales, items=('"Pot, ""XL""",1,3', ",2,3")):
        files = {
            "sales": [
                "date,date_block_num,shop_id,item_id,item_price,item_cnt_day",
                *sales,
            ],
            "items": ["item_name,item_id,item_category_id", *items],
            "categories": ["item_category_name,item_category_id", "Kitchen,3"],
            "shops": ["shop_name,shop_id", "Омск ТЦ Север,57"],
        }
        for name, lines in files.items():
            (tmp_path / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
        return CsvInputs(*(str(tmp_path / f"{name}.csv") for name in files))

    return write_inputs


def test_invalid_rows_are_quarantined_per_validation_step(spark, inputs, tmp_path):
    output_path = f"{tmp_path}/out/features"
    report = run_feature_table(spark, inputs(GOOD_SALES + BAD_SALES), output_path)
    assert report.gates == [
        ("date", 7, 1),
        ("item_id", 6, 1),
        ("shop_id", 5, 0),
        ("date_block_num", 5, 0),
        ("sales_contract", 4, 1),
        ("features_contract", 3, 1),
    ]
    output_df = spark.read.parquet(output_path)
    assert len(output_df.columns) == 29
    assert collect_sorted_rows(
        output_df, "date_block_num", "item_name", "item_cnt_month_lag_1"
    ) == [
        (0, 'pot, "xl"', 0),
        (1, 'pot, "xl"', 1),
    ]

    def read_rejects(step, reason_col):
        return collect_sorted_rows(
            spark.read.parquet(f"{output_path}_rejects/{step}"), "gate", reason_col
        )

    assert read_rejects("unreadable", "reason") == [
        ("unreadable", "unreadable date"),
        ("unreadable", "unreadable item_id"),
    ]
    for step, column in (
        ("sales_contract", "date_block_num"),
        ("features_contract", "item_name"),
    ):
        assert read_rejects(step, "failures.column_name") == [(step, [column])]


def test_line_numbers_are_stored_only_for_malformed_rows(spark, inputs, tmp_path):
    def list_staging_dirs():
        return set(Path(get_shared_dir(spark)).glob("screened-sales-*/rows"))

    existing_dirs = list_staging_dirs()
    run_feature_table(spark, inputs(GOOD_SALES + BAD_SALES), f"{tmp_path}/features")
    (staging_dir,) = list_staging_dirs() - existing_dirs
    malformed_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/features_rejects/unreadable"), "line_no"
    )
    assert malformed_rows == [(3,), (4,)]
    assert (
        collect_sorted_rows(spark.read.parquet(str(staging_dir)), "line_no")
        == [(None,)] * 4 + malformed_rows
    )


def test_duplicate_catalog_item_is_published_once(spark, inputs, tmp_path):
    files = inputs(
        [*GOOD_SALES, BAD_SALES[-1]], items=["Pot,1,3", "Mug,2,3", "Cup,2,3"]
    )
    report = run_feature_table(spark, files, f"{tmp_path}/features")
    assert report.first_failure == ("features_contract", 4, 1)
    assert collect_sorted_rows(report.table, "item_id") == [(1,), (1,), (2,)]
    rejected_df = spark.read.parquet(f"{tmp_path}/features_rejects/features_contract")
    assert collect_sorted_rows(rejected_df, "item_id", "failures.rule") == [
        (2, ["unique"])
    ]


def test_rows_are_generated_once_and_each_file_is_parsed_once(spark, inputs, tmp_path):
    def get_status_store():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore()

    spark.range(1).count()
    start_id = get_status_store().executionsList().last().executionId() + 1
    run_feature_table(spark, inputs(GOOD_SALES + BAD_SALES), f"{tmp_path}/features")
    executions = map(get_status_store().execution, range(start_id, start_id + 100))
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert (
        sum("explode(sequence(greatest(first_position" in plan for plan in plans) == 1
    )
    assert sum("Scan csv" in plan for plan in plans) == 4


@pytest.mark.parametrize("options", [["--strict"], []])
def test_sort_parallelism_scales_with_row_count(
    spark, inputs, tmp_path, monkeypatch, options
):
    monkeypatch.setattr("shelfcast.operators.shaping._SORTED_ROWS_PER_TASK", 20)
    sales = [f"02.01.2013,0,57,{item},100.0,1.0" for item in range(400)]
    files = inputs(sales, items=[f"Pot,{item},3" for item in range(400)])
    assert main(["feature-table", *files, f"{tmp_path}/features", *options]) == 0
    output_df = spark.read.parquet(f"{tmp_path}/features")
    rows_per_file = [
        count for _, count in output_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 400 and max(rows_per_file) <= 40


def test_only_first_failed_validation_stops_strict_run(spark):
    results = [
        ValidationResult("date", 9, 0),
        ValidationResult("item_id", 9, 2),
        ValidationResult("shop_id", 7, 1),
    ]
    aborted_report = RunReport(results, None)
    published_report = RunReport(results, spark.range(1))
    assert collect_sorted_rows(
        aborted_report.verdicts(spark).filter("stops_run"), "gate_no"
    ) == [(2,)]
    assert published_report.verdicts(spark).filter("stops_run").count() == 0


def test_strict_run_publishes_all_or_nothing(spark, inputs, tmp_path, caplog):
    output_path = tmp_path / "features"
    valid_inputs = inputs(GOOD_SALES)
    assert (
        main(
            [
                "feature-table",
                *valid_inputs,
                str(output_path),
                "--strict",
                "--compact-ids",
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(output_path)).dtypes[0] == ("shop_id", "tinyint")
    published_files = set(output_path.iterdir())

    invalid_inputs = inputs(GOOD_SALES + BAD_SALES[2:])
    assert main(["feature-table", *invalid_inputs, str(output_path), "--strict"]) == 1
    assert "1 rows failed gate sales_contract" in caplog.text
    assert set(output_path.iterdir()) == published_files


def test_job_fails_fast_on_missing_input(spark, inputs, tmp_path, caplog):
    files = inputs(GOOD_SALES)._replace(shops=f"{tmp_path}/absent.csv")
    assert main(["feature-table", *files, f"{tmp_path}/out/features"]) == 1
    assert "missing input" in caplog.text and "absent.csv" in caplog.text
    assert not (tmp_path / "out").exists()


def test_cli_lists_shows_and_saves_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert main(["query", "cleaning_audit", awkward_dir]) == 0
    stdout = capsys.readouterr().out
    assert "build_features " in stdout and "outside_years" in stdout

    assert (
        main(["query", "clean_sales", awkward_dir, "--output", str(tmp_path), "--csv"])
        == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "cleaned",
        "unreadable",
        "result",
    }

"""Check that streaming jobs reach the same state regardless of batching, order and restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import Tables, streaming
from shelfcast.queries import streams_sql
from shelfcast.queries.cleaning_sql import PARSED_SALES, IS_READABLE
from shelfcast.queries.deliveries_sql import LEGACY_CONTRACT_FAILURES
from shelfcast.sources.tables import SALES, UPLOADS
from tests import made_up
from tests.comparison import assert_matches_sql, count_written_rows


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Run a job on three batches of randomly ordered rows, failing once just after a write."""

    def run(job_type, spec):
        rows = made_up.generate_edge_case_tables()[spec]
        random.Random(3).shuffle(rows)
        landing_dir = tmp_path / f"{spec.name}.parquet"
        landing_dir.mkdir()

        def process_available(job):
            job.catch_up(Tables(spark, tmp_path).stream(spec, files_per_batch=1))
            return job

        class FailingJob(job_type):
            def process(self, batch, batch_no):
                super().process(batch, batch_no)
                if batch_no == 1:
                    raise InterruptedError("stopped before the progress was saved")

        for part in (0, 1):
            made_up.write_table(landing_dir / f"{part}.parquet", spec, rows[part::3])
        with pytest.raises(StreamingQueryException, match="stopped before"):
            process_available(FailingJob(spark, tmp_path / "job"))
        made_up.write_table(landing_dir / "2.parquet", spec, rows[2::3])
        return process_available(job_type(spark, tmp_path / "job"))

    return run


def test_clean_sales_match_sql_after_restart(run_roughly, awkward_dir):
    job = run_roughly(streaming.CleanSalesStream, SALES)
    assert_matches_sql(job.read(), streams_sql.STREAM_CLEAN_SALES, awkward_dir)
    malformed_sql = f"SELECT line_no FROM ({PARSED_SALES}) WHERE NOT ({IS_READABLE})"
    assert_matches_sql(
        job.unreadable.read().select("line_no"), malformed_sql, awkward_dir
    )


def test_monthly_sales_match_sql_after_restart(run_roughly, awkward_dir):
    job = run_roughly(streaming.MonthlySalesStream, SALES)
    assert_matches_sql(job.read(), streams_sql.STREAM_MONTHLY_SALES, awkward_dir)


def test_item_prices_match_sql_after_restart(run_roughly, awkward_dir):
    job = run_roughly(streaming.ItemPriceStream, SALES)
    assert_matches_sql(job.read(), streams_sql.STREAM_ITEM_PRICE_STATE, awkward_dir)


def test_upload_validation_matches_sql_after_restart(run_roughly, awkward_dir):
    job = run_roughly(streaming.UploadGateStream, UPLOADS)
    assert_matches_sql(job.read(), streams_sql.STREAM_UPLOAD_GATE, awkward_dir)
    failures_df = job.refused.read().selectExpr(
        "upload_line_no", "upload_id", "inline(failures)"
    )
    assert_matches_sql(failures_df, LEGACY_CONTRACT_FAILURES, awkward_dir)


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "sales_train.parquet").mkdir()
    job = streaming.MonthlySalesStream(spark, tmp_path / "job")
    assert job.catch_up(Tables(spark, tmp_path).stream(SALES)).count() == 0


@pytest.mark.parametrize(
    "job_type",
    [
        streaming.CleanSalesStream,
        streaming.MonthlySalesStream,
        streaming.ItemPriceStream,
    ],
)
def test_small_late_batches_have_bounded_write_amplification(
    spark, raw_sales, tmp_path, job_type
):
    job = job_type(spark, tmp_path)
    job.process(
        raw_sales(*(("2.1.2013", 0, 5, item_id, 9.0, 1.0) for item_id in range(1000))),
        0,
    )
    for batch_no in range(1, 18):
        job.process(raw_sales(("1.1.2013", 0, 5, 1000 + batch_no, 9.0, 1.0)), batch_no)
    assert job.read().count() == 1017
    assert count_written_rows(tmp_path) <= 1000 + 2 * 17

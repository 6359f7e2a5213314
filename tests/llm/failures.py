"""Fault injection: tasks fail mid-partition and return rows in a different order on retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _task_name() -> Column:
    """Return the task's thread name, e.g. "... for task 3.0 in stage 7.0 (TID 42)"."""
    return F.java_method(F.lit("java.lang.Thread"), F.lit("currentThread"))


def task_attempt_number() -> Column:
    """Return the zero-based attempt number of the running task."""
    return F.regexp_extract(_task_name(), r"task \d+\.(\d+) ", 1).cast("int")


def unreliable(rows: DataFrame) -> DataFrame:
    """Reorder the rows on every evaluation and fail each task's first attempt on its fourth row."""
    row_id = F.monotonically_increasing_id()
    shuffled_df = rows.repartition(2).sortWithinPartitions(
        F.xxhash64(_task_name(), row_id)
    )
    should_succeed = (task_attempt_number() > 0) | (row_id % 4 < 3)
    return shuffled_df.filter(F.assert_true(should_succeed, "lost on purpose").isNull())


def reliable(rows: DataFrame) -> DataFrame:
    return rows

"""Fixtures providing small corpora for the text operator tests."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for temporary columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row fields results repeats doc checksum content code root identity id key slice origin rank "
    "target_ lot found parts classes document copy a.b"
).split() + ["two words"]


@pytest.fixture(scope="session")
def docs(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from texts, with IDs starting at 0."""
    return lambda *texts: table("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def sample_rows(sample_dir: str) -> Callable[[str], list[dict]]:
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def assert_columns_pass() -> Callable[..., None]:
    """Return a check that an operator preserves extra columns and overwrites its output columns."""

    def check(
        operator: Callable[[DataFrame], DataFrame], df: DataFrame, *output_cols: str
    ) -> None:
        input_df = df.withColumns(
            {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *output_cols]}
        )
        output_df = operator(input_df)
        first_row = output_df.first()
        assert sorted(output_df.columns) == sorted(
            set(output_df.columns) | set(input_df.columns)
        )
        assert all(first_row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)
        assert all(first_row[name] != "mine" for name in output_cols)

    return check

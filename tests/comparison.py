"""Helpers for comparing Spark results against DuckDB queries on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def count_written_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with one view for each Parquet table in the folder."""
    conn = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return conn


def assert_matches_sql(actual: DataFrame, query: str, folder: str | Path) -> None:
    """Assert that schema and rows match the query, ignoring row order and floating-point error."""
    with connect_duckdb(folder) as conn:
        assert_same_tables(actual.toArrow(), conn.sql(query).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            rtol = 1e-9 if actual_col.type == pa.float64() else 2e-7
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            mismatch = next(pair for pair in pairs if pair[0] != pair[1])
            raise AssertionError(
                f"{name} holds {mismatch[0]!r} instead of {mismatch[1]!r}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    with duckdb.connect() as conn:
        order_by = ", ".join(
            f"#{table.column_names.index(field.name) + 1}" for field in fields
        )
        renamed_table = table.rename_columns(
            [f"c{index}" for index in range(table.num_columns)]
        )
        sorted_table = conn.from_arrow(renamed_table).order(order_by).to_arrow_table()
    return sorted_table.rename_columns(table.column_names)

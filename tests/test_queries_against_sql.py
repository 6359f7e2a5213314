"""Every query that SQL can state gives the rows of its DuckDB statement."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries.catalog import available_queries
from tests.comparison import assert_matches_sql

QUERIES = available_queries()
STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Runs the selected comparisons a few at a time, since each mostly waits for planning."""

    def compare(name, folder):
        assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    selected = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_statement.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(compare, name, request.getfixturevalue(data))
        for name, data in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if statement]
)
def test_query_matches_its_statement(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if not statement]
)
def test_query_without_a_statement_copes_with_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        4 if name == "approx_clip_bounds" else 0
    )

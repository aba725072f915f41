"""Tests that each catalog query with reference SQL returns the same rows as that SQL.

Each query runs on the sample data, empty tables and edge-case tables. The edge-case run forces the code paths for hot
groups and large lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from faultlens.plans.catalog import get_all_queries
from tests.compare import assert_same_rows, run_sql
from tests.rows import write_tables

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def runs(
    spark, spark_at_scale, small_data, odd_data, tmp_path_factory
) -> dict[str, tuple]:
    empty_data = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": (spark, small_data),
        "odd": (spark_at_scale, odd_data),
        "empty": (spark, empty_data),
    }


@pytest.fixture(scope="module")
def results(request, runs) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected queries to a thread pool up front, because one small query leaves most cores idle."""

    def run_query(name: str, data: str):
        return QUERIES[name](*runs[data]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(name, data, runs, results):
    _, data_dir = runs[data]
    assert_same_rows(
        results[name, data].result(), run_sql(REFERENCE_SQL[name], data_dir)
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(name, odd_data):
    assert run_sql(REFERENCE_SQL[name], odd_data).num_rows > 0


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []

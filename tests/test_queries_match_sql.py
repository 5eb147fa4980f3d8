"""Test that every query with a reference SQL statement matches DuckDB's brute-force result."""

from __future__ import annotations

import importlib.util

import pytest

from reelkin.queries.catalog import discover_queries
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()

# Fixture names for each scenario's Spark session and data directory.
SCENARIOS = {
    "generated": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "odd-as-if-huge": ("tight", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.runs_ahead
@pytest.mark.parametrize(
    ("session", "folder"), list(SCENARIOS.values()), ids=list(SCENARIOS)
)
@pytest.mark.parametrize("name", list(filter(statement, QUERIES)))
def test_query_matches_sql(request, query_results, name, session, folder):
    expected = run_sql(request.getfixturevalue(folder), statement(name))
    assert_same_rows(query_results[name, session, folder].result(), expected)

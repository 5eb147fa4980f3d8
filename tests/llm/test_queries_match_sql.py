"""Test that the exact text queries match brute-force DuckDB SQL, including digests and column types."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelkin.llm import queries, queries_sql
from tests.llm import corpora
from tests.support import assert_same_rows, get_data_dir, run_sql

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
}


@pytest.fixture(scope="module", params=["sf0.01", "made-up", "empty"])
def folder(request, documents, tmp_path_factory) -> Path:
    if request.param == "sf0.01":
        return Path(get_data_dir(request.param))
    data_dir = tmp_path_factory.mktemp(request.param)
    # Synthetic benchmark whose IDs sort differently as numbers and as strings.
    items = {
        9: documents[40][1],
        10: documents[40][1],
        2: "ONE, two!",
        3: "",
        4: None,
        None: "a b",
    }
    pq.write_table(
        pa.table({"item_id": list(items), "text": list(items.values())}),
        data_dir / "benchmark.parquet",
    )
    pq.write_table(
        corpora.table(documents if request.param == "made-up" else []),
        data_dir / "documents.parquet",
    )
    return data_dir


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, query, folder):
    tables = {
        name: pq.read_table(folder / f"{name}.parquet")
        for name in ("documents", "benchmark")
    }
    assert_same_rows(
        query(spark, str(folder)), run_sql(str(folder), SQL_BY_QUERY[query], **tables)
    )

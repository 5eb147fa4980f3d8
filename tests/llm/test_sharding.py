"""Test sharding by extendible hashing against a reference that recursively splits buckets one hash bit at a time."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from reelkin.llm import queries
from reelkin.llm.corpus import row_hash
from reelkin.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import to_multiset, create_documents_df, read_table_rows
from tests.support import get_physical_plan


def brute_force(docs_df, max_bytes):
    def split_bucket(bucket, prefix):
        if sum(size for _, size, _ in bucket) <= max_bytes:
            return [
                (doc_id, size, f"s{prefix}", len(prefix)) for doc_id, size, _ in bucket
            ]
        if len(set(bucket)) == 1:
            doc_id, size, _ = bucket[0]
            overflow_pages = (
                row_idx // max(max_bytes // size, 1) for row_idx in range(len(bucket))
            )
            return [
                (
                    doc_id,
                    size,
                    f"s{prefix}-{page}" if page else f"s{prefix}",
                    len(prefix),
                )
                for page in overflow_pages
            ]
        children = (
            (prefix + bit, [row for row in bucket if row[2].startswith(prefix + bit)])
            for bit in "01"
        )
        return [
            assignment
            for child_prefix, child_bucket in children
            for assignment in split_bucket(child_bucket, child_prefix)
        ]

    rows = docs_df.select("doc_id", "text", row_hash()).collect()
    assignments = split_bucket(
        [
            (doc_id, len((text or "").encode()), f"{hash_value % 2**64:064b}")
            for doc_id, text, hash_value in rows
        ],
        "",
    )
    return [(*row, max(depth for *_, depth in assignments)) for row in assignments]


@pytest.mark.parametrize("max_bytes", [2_000, 10**9])
def test_edge_case_documents_match_brute_force_without_python_udfs(
    session, documents, max_bytes
):
    docs_df = create_documents_df(session, [*documents, *[(7, "x" * 900)] * 5])
    assigned_df = assign_shards(docs_df, max_bytes)
    assert to_multiset(assigned_df) == to_multiset(brute_force(docs_df, max_bytes))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(assigned_df))


def test_adding_documents_only_splits_existing_shards(spark):
    documents = [(doc_id, "x" * (doc_id % 90)) for doc_id in range(900)]
    assigned_dfs = (
        assign_shards(create_documents_df(spark, documents[:n]), 2_300)
        for n in (800, 900)
    )
    before, after = (
        dict(assigned_df.select("doc_id", "shard").collect())
        for assigned_df in assigned_dfs
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before) / 2
    )


def test_write_shards_preserves_rows_and_respects_size_limit(
    spark, documents, tmp_path
):
    docs_df = create_documents_df(spark, [*documents, *[(7, "x" * 9_000)] * 5])
    sizes_by_shard = defaultdict(list)
    for row in write_shards(docs_df, str(tmp_path), 20_000).collect():
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 20_000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select("row.*")
    ) == to_multiset(docs_df)
    manifest = to_multiset(
        spark.read.parquet(str(tmp_path / "manifest")), "shard", "n_docs", "n_bytes"
    )
    assert manifest == to_multiset(
        (shard, len(sizes), sum(sizes)) for shard, sizes in sizes_by_shard.items()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert write_shards(create_documents_df(spark, []), str(tmp_path)).isEmpty()


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    expected = [
        (doc_id, len(text.encode()))
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert to_multiset(
        queries.document_shards(spark, small_dir), "doc_id", "n_bytes"
    ) == to_multiset(expected)

"""Test repeated-span removal against a brute-force index of all byte windows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries
from reelkin.llm.kernels.suffixes import build_suffix_array
from reelkin.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import to_multiset, create_documents_df, runs, read_table_rows


def brute_force(documents, length):
    rows = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in documents
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removed_mask[start : start + length] = True
        yield doc_id, len(data), runs(removed_mask.tolist()), np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"\xff" * 11]), max_size=40).map(
        b"".join
    ),
    st.integers(8, 70),
)
def test_suffix_array_is_sorted_and_bucketed_by_prefix(data, depth):
    suffix_array, bucket_pointers = build_suffix_array(
        np.frombuffer(data, np.uint8), depth
    )
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    assert bucket_pointers[suffix_array].tolist() == [
        prefixes.index(prefix) + 1 for prefix in prefixes
    ]


@pytest.mark.parametrize("length", [8, 21, 50])
def test_edge_case_documents_match_brute_force(session, documents, length):
    assert to_multiset(
        remove_repeated_spans(create_documents_df(session, documents), length)
    ) == to_multiset(brute_force(documents, length))


def test_spans_match_original_input_and_never_cross_document_boundaries(spark):
    first, second, third = (
        "".join(chr(start + i) for i in range(30)) for start in (33, 63, 93)
    )
    documents = [
        (1, first),
        (2, second),
        (3, first + second),
        (4, first + second + third),
        (5, second + third),
    ]
    spans = to_multiset(
        remove_repeated_spans(create_documents_df(spark, documents)), "doc_id", "spans"
    )
    assert spans == to_multiset(
        [(1, []), (2, []), (3, []), (4, [(0, 60)]), (5, [(0, 60)])]
    )


@pytest.mark.parametrize(
    "documents", [[], [(1, None)], [(None, ""), (2, "short"), (3, "short")]]
)
def test_empty_input_or_texts_shorter_than_window(spark, documents):
    assert to_multiset(
        remove_repeated_spans(create_documents_df(spark, documents))
    ) == to_multiset(brute_force(documents, 50))


def test_query_digests_match_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force(
            read_table_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert any(row[2] for row in expected)
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )

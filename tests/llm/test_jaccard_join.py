"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from reelkin.llm import jaccard_join, queries
from reelkin.llm.jaccard_join import drop_near_duplicates, cluster_documents
from tests.llm.corpora import (
    to_multiset,
    make_near_duplicate,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_connected_components(documents, n, threshold):
    """Return each row's shingle set, its degree and the row indices in its connected component."""
    shingle_sets = [shingles(text, n) for _, text in documents]
    components = [{row_idx} for row_idx in range(len(shingle_sets))]
    degrees = [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and Fraction(
            n_shared, len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ) >= Fraction(str(threshold)):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for row_idx in (merged := components[a] | components[b]):
                components[row_idx] = merged
    return zip(shingle_sets, degrees, components)


def brute_force(documents, n, threshold):
    for (doc_id, _), (shingle_set, degree, component) in zip(
        documents, find_connected_components(documents, n, threshold)
    ):
        member_ids = [
            documents[row_idx][0]
            for row_idx in component
            if documents[row_idx][0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None), degree


@pytest.mark.parametrize("n, threshold, n_fragments", [(3, 0.9, 4), (1, 0.5, 7)])
def test_edge_case_documents_match_brute_force(
    session, documents, n, threshold, n_fragments
):
    clusters_df = cluster_documents(
        create_documents_df(session, documents), n, threshold, n_fragments
    )
    assert to_multiset(clusters_df) == to_multiset(brute_force(documents, n, threshold))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    documents = [
        (1, make_text("a", 10)),
        (2, make_text("a", 9)),
        (3, make_text("b", 109)),
        (4, make_text("b", 98)),
    ]
    clusters_df = cluster_documents(create_documents_df(spark, documents), 3, 0.9)
    assert to_multiset(clusters_df) == to_multiset(
        [(1, 10, 1, 1), (2, 9, 1, 1), (3, 109, 3, 0), (4, 98, 4, 0)]
    )


def test_large_cluster_does_not_materialize_all_pairs(spark):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    documents = [
        (doc_id, make_near_duplicate(rng, original, 1)) for doc_id in range(400)
    ]
    with mock.patch.object(
        jaccard_join, "lowest_connected", wraps=jaccard_join.lowest_connected
    ) as components_spy:
        actual = to_multiset(
            cluster_documents(create_documents_df(spark, documents), 3, 0.9)
        )
    assert actual == to_multiset(brute_force(documents, 3, 0.9))
    assert components_spy.call_args.args[0].count() < 0.05 * sum(
        row[-1] for row in actual
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " "), (2, " ")]])
def test_empty_or_blank_input(spark, documents):
    assert to_multiset(
        cluster_documents(create_documents_df(spark, documents))
    ) == to_multiset(brute_force(documents, 5, 0.8))


def test_deduplication_keeps_lowest_id_per_component_and_preserves_schema(
    spark, documents
):
    components = {
        frozenset(component)
        for _, _, component in find_connected_components(documents, 5, 0.8)
    }
    expected_rows = [
        min(
            (documents[row_idx] for row_idx in component),
            key=lambda row: (row[0] is None, row[0]),
        )
        for component in components
    ]
    docs_df = create_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and to_multiset(
        deduplicated_df
    ) == to_multiset(create_documents_df(spark, expected_rows))


def test_query_matches_brute_force(spark, small_dir):
    expected = to_multiset(
        brute_force(read_table_rows(small_dir, "documents", "doc_id", "text"), 3, 0.9)
    )
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.near_duplicate_components(spark, small_dir)) == expected

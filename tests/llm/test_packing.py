"""Test best-fit bin packing against an exhaustive search of all bins, and check packing invariants."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.llm import packing, queries
from reelkin.llm.kernels import bins
from tests.llm.corpora import to_multiset, create_documents_df, read_table_rows


@pytest.fixture(scope="module")
def tokenizer():
    return bins.load_tokenizer(
        Path(os.environ["TOKENIZER_DIR"], packing.DEFAULT_RANK_FILE).read_bytes()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from([0, 1, 2, 4]),
            st.sampled_from([0, 1, 2, 4, 2**70]),
        )
    )
)
def test_best_fit_picks_fullest_non_conflicting_bin(chunks):
    bin_contents = []
    for (size, source, cluster), (bin_id, offset) in zip(
        chunks, bins.pack_best_fit(chunks, 12), strict=True
    ):
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), candidate_id)
            for candidate_id, bin_chunks in enumerate([*bin_contents, []])
            if sum(chunk[0] for chunk in bin_chunks) + size <= 12
            and not any(s & source or c & cluster for _, s, c in bin_chunks)
        ]
        assert (-offset, bin_id) == min(candidates)
        bin_contents += [[]] if bin_id == len(bin_contents) else []
        bin_contents[bin_id].append((size, source, cluster))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text(" ab's1.é\n\xa0\x1f😀", max_size=16), max_size=6))
def test_per_word_token_counts_match_full_text_encoding(tokenizer, texts):
    counts = bins.token_counts(tokenizer, pa.array(texts, pa.string()))
    assert counts.tolist() == [len(tokenizer.encode_ordinary(text)) for text in texts]


def validate_and_count_sequences(packed_df, documents, tokenizer, capacity):
    """Assert that every token is packed exactly once, without gaps or conflicts, and return the number of sequences."""
    rows = packed_df.collect()
    sequences = defaultdict(list)
    token_counts = [
        (doc_id, len(tokenizer.encode_ordinary(text or "")) + 1)
        for doc_id, text in documents
    ]
    expected_chunks = [
        (doc_id, start, min(capacity, n - start))
        for doc_id, n in token_counts
        for start in range(0, n, capacity)
    ]
    assert to_multiset(
        (row.doc_id, row.token_start, row.n_tokens) for row in rows
    ) == to_multiset(expected_chunks)
    for row in sorted(rows, key=lambda row: row.offset):
        preceding_rows = sequences[row.sequence_id]
        assert (
            row.offset
            == sum(other.n_tokens for other in preceding_rows)
            <= capacity - row.n_tokens
        )
        assert all(
            row[key] is None or row[key] != other[key]
            for other in preceding_rows
            for key in ("source", "cluster")
        )
        preceding_rows.append(row)
    return len(sequences)


def test_edge_case_documents_are_fully_packed_regardless_of_input_order(
    spark, documents, tokenizer
):
    documents = [*documents, (9_999, "<|endoftext|>")]
    packed_df = packing.pack(
        create_documents_df(spark, documents), 700, group_pieces=100
    )
    validate_and_count_sequences(packed_df, documents, tokenizer, 700)
    assert to_multiset(
        packing.pack(
            create_documents_df(spark, documents[::-1]).repartition(3),
            700,
            group_pieces=100,
        )
    ) == to_multiset(packed_df)


def test_filled_sequences_decode_to_original_texts(spark, documents, tokenizer):
    docs_df = create_documents_df(spark, documents)
    packed_df = packing.pack(docs_df, 700)
    sequences = dict(packing.fill_sequences(docs_df, packed_df, 700).collect())
    chunks_by_doc = defaultdict(dict)
    for row in packed_df.orderBy("token_start").collect():
        chunks_by_doc[row.doc_id, row.row_hash][row.token_start] = sequences[
            row.sequence_id
        ][row.offset :][: row.n_tokens]
    doc_tokens = [
        (doc_id, sum(chunks.values(), []))
        for (doc_id, _), chunks in chunks_by_doc.items()
    ]
    assert all(token_ids[-1] == tokenizer.n_vocab for _, token_ids in doc_tokens)
    decoded = {
        (doc_id, tokenizer.decode(token_ids[:-1])) for doc_id, token_ids in doc_tokens
    }
    assert decoded == {(doc_id, text or "") for doc_id, text in documents}


def test_documents_with_same_text_source_or_cluster_are_packed_separately(
    spark, tokenizer
):
    def count_sequences(documents, **options):
        return validate_and_count_sequences(
            packing.pack(create_documents_df(spark, documents), **options),
            documents,
            tokenizer,
            2_048,
        )

    same_source_docs = [(doc_id, f"text {doc_id}") for doc_id in (3, 6, 9, 12)]
    assert (
        count_sequences(same_source_docs) == 4
        and count_sequences(same_source_docs, source=None) == 1
    )
    assert (
        count_sequences(same_source_docs, source=None, cluster=F.col("doc_id") % 2) == 2
    )
    assert count_sequences([(1, "same"), (2, "same"), (4, "same"), (5, "other")]) == 3
    assert count_sequences([]) == 0


def test_query_achieves_high_packing_efficiency(spark, medium_dir, tokenizer):
    packed_df = queries.packed_sequences(spark, medium_dir)
    documents = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert packed_df.agg(F.sum("n_tokens")).first()[
        0
    ] > 0.95 * 2_048 * validate_and_count_sequences(
        packed_df, documents, tokenizer, 2_048
    )

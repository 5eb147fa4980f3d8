"""End-to-end pipeline tests on a synthetic corpus with one test case per stage. The credential in it is fake."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelkin.llm import packing
from reelkin.sources.scratch import materialize
from tests.llm.corpora import (
    to_multiset,
    make_near_duplicate,
    create_documents_df,
    generate_text,
    table,
)

RNG = random.Random(7)
BENCHMARK_QUESTION = generate_text(RNG, 20)
CLEAN_DOCS = [(doc_id, generate_text(RNG, 80)) for doc_id in range(60)] + [
    (60, generate_text(RNG, 30_000))
]
EDGE_CASE_DOCS = [(70, None), (71, ""), (72, ""), (None, generate_text(RNG, 80))]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(RNG, 80).replace(" ", "!!! ")) for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, CLEAN_DOCS[0][1]),
    (201, make_near_duplicate(RNG, CLEAN_DOCS[0][1], 1)),
    (202, make_near_duplicate(RNG, CLEAN_DOCS[60][1], 50)),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(RNG, 40)} {BENCHMARK_QUESTION} {generate_text(RNG, 40)}")
]
DOC_WITH_SECRET = 400, f"{generate_text(RNG, 80)} password=made-up-for-the-test"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labeled_ids = [
        doc_id for doc_id, _ in [*CLEAN_DOCS, *EDGE_CASE_DOCS[:3], *LOW_QUALITY_DOCS]
    ]
    pq.write_table(
        table(
            [
                *CLEAN_DOCS,
                *EDGE_CASE_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                *CONTAMINATED_DOCS,
                DOC_WITH_SECRET,
            ]
        ),
        path / "documents.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "doc_id": labeled_ids,
                "quality": [int(doc_id < 100) for doc_id in labeled_ids],
            }
        ),
        path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_affects_only_target_rows_and_preserves_schema(
    spark, folder, tmp_path
):
    redacted_doc = DOC_WITH_SECRET[0], DOC_WITH_SECRET[1].replace(
        "password=made-up-for-the-test", "[SECRET]"
    )
    remaining_by_stage = [
        [*DUPLICATE_DOCS, *CONTAMINATED_DOCS, DOC_WITH_SECRET],
        [*CONTAMINATED_DOCS, DOC_WITH_SECRET],
        [DOC_WITH_SECRET],
        [redacted_doc],
    ]
    docs_df = create_documents_df(
        spark, [*CLEAN_DOCS, *EDGE_CASE_DOCS, *LOW_QUALITY_DOCS, *remaining_by_stage[0]]
    )
    for (name, stage), remaining_docs in zip(
        corpus_pipeline.STAGES, remaining_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        expected_df = create_documents_df(
            spark, [*CLEAN_DOCS, *EDGE_CASE_DOCS, *remaining_docs]
        )
        assert docs_df.dtypes == expected_df.dtypes and to_multiset(
            docs_df
        ) == to_multiset(expected_df), name
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert to_multiset(packed_df.filter("token_start = 0"), "doc_id") == to_multiset(
        docs_df, "doc_id"
    )
    corpus_pipeline.main([folder, f"{tmp_path}/packed"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/packed")) == to_multiset(
        packed_df
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/packed-sequences")
    assert to_multiset(sequences_df) == to_multiset(
        packing.fill_sequences(docs_df, packed_df)
    )
    assert sum(len(row.tokens) for row in sequences_df.collect()) == sum(
        row.n_tokens for row in packed_df.collect()
    )


def test_fill_sequences_raises_if_text_changed_since_packing(spark):
    packed_df = packing.pack(
        create_documents_df(spark, [CLEAN_DOCS[0], (DOC_WITH_SECRET[0], "[SECRET]")])
    )
    with pytest.raises(Exception, match="document 400 is not among"):
        packing.fill_sequences(
            create_documents_df(spark, [CLEAN_DOCS[0], DOC_WITH_SECRET]), packed_df
        ).collect()


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        stage(spark, create_documents_df(spark, []), folder).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )

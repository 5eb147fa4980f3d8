"""Tests for the language and quality classifiers: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelkin.llm import language, quality, queries
from reelkin.llm.corpus import read
from reelkin.llm.kernels.linear import softmax
from reelkin.llm.kernels.ngram_regression import (
    NgramHasher,
    FtrlOptimizer,
    fit_temperature,
)
from reelkin.llm.kernels.subword_model import SgdOptimizer, SubwordHasher
from reelkin.llm.sampling import TrainingSample, sampling_columns
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ne su ta", "bb": "ka lo ré vo zu ßi", "cc": "да не ко ми"}
FAST_TRAINING_PARAMS = quality.Params(optimiser=SgdOptimizer(n_steps=1_500))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def create_multilingual_df(spark, docs_per_language, seed):
    rng = random.Random(seed)
    rows = [
        (generate_text(rng, rng.randint(8, 40), syllables=SYLLABLES[lang]), lang)
        for lang in [*SYLLABLES] * docs_per_language
    ]
    rows += [(None, "aa"), ("", "dd"), ("123", "dd"), (rows[0][0], None), rows[0]]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return add_conflicting_columns(
        spark.createDataFrame(rows_with_ids, "doc_id long, text string, lang string")
    )


def test_language_accuracy_on_holdout(spark, medium_dir):
    predictions = (
        queries.document_languages(spark, medium_dir)
        .join(read(spark, medium_dir, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == 1_000
        and (
            predictions.held_out
            == [assign_fold(doc_id, 4) == 2 for doc_id in predictions.doc_id]
        ).all()
    )
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert (
        accuracy > 0.97
        and predictions.score.between(0, 1).all()
        and abs(held_out.score.mean() - accuracy) < 0.03
    )


def test_language_detection_handles_edge_cases(spark, documents):
    model = language.fit(create_multilingual_df(spark, 60, seed=1))
    assert model.languages == [*SYLLABLES]
    test_df = create_multilingual_df(spark, 30, seed=2).limit(90)
    assert to_multiset(
        language.detect_language(test_df, model), "doc_id", "lang_pred"
    ) == to_multiset(test_df, "doc_id", "lang")
    prediction_by_text = {}
    for (doc_id, text), row in zip(
        documents,
        language.detect_language(
            create_documents_df(spark, documents), model
        ).collect(),
        strict=True,
    ):
        assert (
            row.doc_id == doc_id
            and prediction_by_text.setdefault(text, row[1:]) == row[1:]
        )
        assert (
            row.score >= 1 / 3
            if any(map(str.isalpha, text or ""))
            else row[1:] == ("und", 0)
        )
    assert language.detect_language(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_language_fit_with_zero_or_one_class(spark, lang, expected):
    docs_df = create_documents_df(spark, [(1, "some text")]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    assert to_multiset(
        language.detect_language(docs_df, language.fit(docs_df))
    ) == to_multiset([(1, *expected)])


def test_ngram_hasher_counts_character_ngrams_over_full_text():
    texts = ["Abab é😀", "", None, "b" * 100_000 + "c"]
    counts = NgramHasher((1, 2, 3), 20).counts(pa.array(texts))
    for row_idx, padded in enumerate(f" {(text or '').lower()} " for text in texts):
        ngrams = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts.between(row_idx, row_idx + 1).values) == sorted(
            ngrams.values()
        )


def test_l1_sparsifies_and_l2_shrinks_weights():
    rng, labels = random.Random(1), np.arange(200) % 2
    texts = pa.array(
        [
            generate_text(rng, 20, syllables=SYLLABLES[("aa", "bb")[label]])
            for label in labels
        ]
    )
    features = NgramHasher((1, 2, 3), 12).tf_idf(texts, np.ones(2**12, np.float32))
    baseline_weights, l1_weights, l2_weights = (
        FtrlOptimizer(l1=l1, l2=l2).fit(features, labels, 2, 2**12)
        for l1, l2 in ((0, 0), (1, 0), (0, 50))
    )
    assert (
        0 < np.count_nonzero(l1_weights) < np.count_nonzero(baseline_weights) / 2
        and abs(l2_weights).max() < abs(baseline_weights).max() / 2
    )
    assert all(
        (features.times(weights).argmax(axis=1) == labels).all()
        for weights in (baseline_weights, l1_weights, l2_weights)
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(4_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((4_000, 1))).sum(axis=1)
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.1)


@pytest.mark.parametrize("bits", [3, 18])
def test_subword_weights_are_summed_per_hash_bucket(bits):
    hasher = SubwordHasher((3, 4), bits)
    texts = ["to be or not to be é😀", "", None, "one", "ab " * 50_000]
    feature_weights = hasher.shares(pa.array(texts))
    for row_idx, text in enumerate(texts):
        feature_groups = hasher.of(pa.array([text], pa.string()))
        expected = sum(
            weight[0] * np.bincount(hashes, minlength=2**bits)
            for hashes, _, weight in feature_groups
        )
        feature_ids, values, _ = feature_weights.between(row_idx, row_idx + 1)
        assert feature_ids.tolist() == np.flatnonzero(
            expected
        ).tolist() and values == pytest.approx(expected[feature_ids])


def test_quality_recall_per_class_on_holdout(spark, medium_dir):
    scored_df = queries.document_quality(spark, medium_dir)
    predictions = scored_df.join(
        read(spark, medium_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert (
        len(predictions) == 1_000
        and (
            predictions.held_out
            == [assign_fold(doc_id, 3) == 1 for doc_id in predictions.doc_id]
        ).all()
    )
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    assert all(
        (
            predictions.predicted[predictions.held_out & (predictions.quality == label)]
            == label
        ).mean()
        > 0.94
        for label in (0, 1)
    )


def test_quality_scoring_handles_edge_cases(spark, documents):
    rng = random.Random(2)
    doc_rows = [
        (doc_id, generate_text(rng, 30).replace(" ", " " if doc_id % 2 else "$$$ "))
        for doc_id in range(80)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    labels_df = add_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    model = quality.fit(
        create_documents_df(spark, [*doc_rows, doc_rows[0], (5, None), (None, "x")]),
        labels_df,
        FAST_TRAINING_PARAMS,
    )
    assert to_multiset(
        quality.filter_by_quality(create_documents_df(spark, doc_rows[60:]), model)
    ) == to_multiset(create_documents_df(spark, doc_rows[61::2]))

    score_by_text = {}
    for (doc_id, text), row in zip(
        documents,
        quality.score(create_documents_df(spark, documents), model).collect(),
        strict=True,
    ):
        assert (
            row.doc_id == doc_id
            and 0 <= row.score <= 1
            and score_by_text.setdefault(text or "", row.score) == row.score
        )
    feature_ids, weights, _ = model.features.shares(pa.array([documents[0][1]]))
    expected_score = softmax(
        model.output @ (weights @ model.vectors[feature_ids]) + model.bias
    )[quality.GOOD]
    assert score_by_text[documents[0][1]] == pytest.approx(expected_score, rel=1e-4)
    assert quality.score(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "label, expected", [(None, (0.5, 1)), (0, (0.0, 0)), (1, (1.0, 1))]
)
def test_quality_fit_with_zero_or_one_class(spark, label, expected):
    docs_df = create_documents_df(spark, [(1, "some text")])
    labels_df = spark.createDataFrame([(1, label)], "doc_id long, quality int")
    assert to_multiset(
        quality.score(docs_df, quality.fit(docs_df, labels_df))
    ) == to_multiset([(1, *expected)])


@pytest.mark.parametrize(
    "query, name, column, lie, holdout",
    [
        (
            queries.document_languages,
            "documents",
            "lang",
            "xx",
            queries.LANGUAGE_HOLDOUT,
        ),
        (queries.document_quality, "labels", "quality", 0, queries.QUALITY_HOLDOUT),
    ],
)
def test_no_leakage_from_holdout_labels_or_source_column(
    spark, small_dir, tmp_path, query, name, column, lie, holdout
):
    tables = {
        table_name: pq.read_table(f"{small_dir}/{table_name}.parquet").to_pandas()
        for table_name in ("documents", "labels")
    }
    tables[name].loc[
        [
            assign_fold(doc_id, holdout[0]) == holdout[1]
            for doc_id in tables[name].doc_id
        ],
        column,
    ] = lie
    tables["documents"]["source"] = "elsewhere"
    for table_name, pdf in tables.items():
        pdf[::-1].to_parquet(tmp_path / f"{table_name}.parquet", index=False)
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, small_dir)
    )


def test_sample_respects_limits_and_keeps_minority_class(spark):
    rows = (
        [(f"common {i:03}", "a") for i in range(300)]
        + [("rare", "b")] * 3
        + [("long" * 500, "b")]
    )
    docs_df = spark.createDataFrame(rows, "text string, label string")
    for max_rows, max_bytes, n_common in ((40, 1_000, 20), (40, 200, 10)):
        sample = TrainingSample.draw(
            docs_df, docs_df.select("label", *sampling_columns()), max_rows, max_bytes
        )
        assert sample.classes == ["a", "b"] and np.bincount(sample.labels).tolist() == [
            n_common,
            1,
        ]
        assert np.exp(sample.prior_shift) == pytest.approx([300 / n_common, 4])


def test_sampling_continues_past_texts_that_exceed_byte_budget(spark):
    texts = [f"{i:03}" * 200 for i in range(900)] + [f"short {i}" for i in range(12)]
    docs_df = spark.createDataFrame(
        [(text, "a") for text in texts], "text string, label string"
    )
    expected = []
    for _, size, text in sorted(docs_df.select(*sampling_columns(), "text").collect()):
        if len(expected) < 10 and sum(map(len, expected)) + size <= 1_000:
            expected.append(text)
    sample = TrainingSample.draw(
        docs_df, docs_df.select("label", *sampling_columns()), 10, 1_000
    )
    assert len(expected) == 10 and sorted(sample.texts.to_pylist()) == sorted(expected)

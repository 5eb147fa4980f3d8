"""Test bottom-k sketch estimates against exact shingle sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from reelkin.llm import fingerprints as prints
from tests.llm.corpora import to_multiset, create_documents_df, generate_text, words
from tests.support import get_physical_plan


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def compute_sketch_estimates(spark, pairs):
    sketches_df = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(*map(prints.sketch, "ab"))
        .toDF(*"ab")
    )
    a, b = F.col("a"), F.col("b")
    metrics = (
        prints.estimate_jaccard(a, b),
        prints.containment(a, b),
        prints.estimate_distinct_count(prints.merge(a, b)),
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def compute_exact_metrics(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a | b),
    )


def test_sketches_edge_case_documents_without_python_udfs_or_shuffle(spark, documents):
    sketches_df = prints.compute_sketches(create_documents_df(spark, documents))
    sketch_by_shingle_set = {}
    for (doc_id, text), row in zip(documents, sketches_df.collect(), strict=True):
        n_shingles = len(shingles(text))
        assert (
            row.doc_id == doc_id
            and row.sketch == sorted(set(row.sketch))
            and len(row.sketch) == min(n_shingles, 128)
        )
        assert row.n_shingles == (
            n_shingles if n_shingles < 128 else pytest.approx(n_shingles, rel=0.3)
        )
        assert (
            sketch_by_shingle_set.setdefault(frozenset(shingles(text)), row.sketch)
            == row.sketch
        )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(sketches_df))
    assert prints.compute_sketches(create_documents_df(spark, [])).isEmpty()


def test_estimates_are_exact_for_short_texts(spark):
    tokens = words(random.Random(2), 60)
    texts = [
        None,
        "",
        "one",
        "One",
        " ".join(tokens),
        "\n".join(tokens[20:]),
        " ".join(tokens[:30] + tokens[:30]),
    ]
    pairs = [(text_a, text_b) for text_a in texts for text_b in texts]
    assert compute_sketch_estimates(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_unbiased_and_within_tolerance_for_long_texts(spark):
    rng = random.Random(4)
    token_lists = [words(rng, 3_000) for _ in range(40)]
    pairs = [
        (" ".join(tokens[:1_500]), " ".join(tokens[rng.randrange(1_500) :]))
        for tokens in token_lists
    ]
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            compute_sketch_estimates(spark, pairs),
            (compute_exact_metrics(*pair) for pair in pairs),
        )
    ]
    for metric_errors, tolerance in zip(zip(*errors), (0.15, 0.2, 0.3)):
        assert (
            abs(sum(metric_errors) / len(metric_errors)) < tolerance / 6
            and max(map(abs, metric_errors)) < tolerance
        )


def test_merged_sketches_equal_sketch_of_union(session):
    rng = random.Random(6)
    rows = [(key, generate_text(rng, 200)) for key in ("a", "a", "a", None, None)] + [
        ("a", None),
        ("empty", None),
    ]
    df = session.createDataFrame(rows, "hash string, text string")
    sketch_col = prints.sketch("text", shingle_words=1).alias("sketch")
    expected_df = (
        df.groupBy("hash")
        .agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
        .select("hash", sketch_col)
    )
    assert to_multiset(
        prints.merge_sketches(df.select("hash", sketch_col), ["hash"]), "hash", "sketch"
    ) == to_multiset(expected_df)


def test_sketch_hex_round_trip(spark, documents):
    sketches_df = prints.compute_sketches(create_documents_df(spark, documents))
    assert sketches_df.where(
        ~prints.sketch_from_hex(prints.sketch_to_hex(F.col("sketch"))).eqNullSafe(
            F.col("sketch")
        )
    ).isEmpty()

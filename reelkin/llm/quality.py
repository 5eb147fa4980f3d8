"""Document quality classifier based on supervised subword embeddings.

Each hashed word, word bigram and character n-gram has a learned embedding. A document is represented by the mean of
its embeddings, and a softmax layer on that mean gives the probability that it is good. The embeddings and the layer
are trained jointly by stochastic gradient descent on a bounded sample of the labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import make_arrow_udf, select_texts, sanitize_text
from reelkin.llm.kernels.subword_model import SgdOptimizer, SubwordModel, SubwordHasher
from reelkin.llm.sampling import TrainingSample, sampling_columns

POOR, GOOD = 0, 1
THRESHOLD = 0.5


@dataclass(frozen=True)
class Params:
    """Settings for the character n-gram features, the optimiser and the training sample size limits."""

    ngram_lengths: tuple[int, ...] = (3, 4)
    bits: int = 18
    optimiser: SgdOptimizer = SgdOptimizer()
    sample_rows: int = 10_000
    sample_bytes: int = 12 * 2**20


def fit(docs: DataFrame, labels: DataFrame, params: Params = Params()) -> SubwordModel:
    """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null labels, other label values and labels with no matching document are ignored. Duplicate labels count once,
    and a document with both labels counts for both classes. If only one class is present, the model always predicts
    that class. If there are no labels, every text scores 0.5.
    """
    docs = select_texts(docs)
    hasher = SubwordHasher(params.ngram_lengths, params.bits)
    valid_labels_df = (
        labels.select("doc_id", F.col("quality").alias("label"))
        .filter(F.col("label").isin(POOR, GOOD))
        .distinct()
    )
    candidates_df = (
        docs.select("doc_id", *sampling_columns())
        .distinct()
        .join(valid_labels_df, "doc_id")
    )
    sample = TrainingSample.draw(
        docs, candidates_df, params.sample_rows, params.sample_bytes
    )
    if len(sample.classes) < 2:
        bias = [
            0 if label in (sample.classes or [label]) else -np.inf
            for label in (POOR, GOOD)
        ]
        return SubwordModel(
            hasher,
            [POOR, GOOD],
            np.zeros((2**params.bits, 1)),
            np.zeros((2, 1)),
            np.array(bias),
        )
    embeddings, output_weights, bias = params.optimiser.fit(
        hasher, sample.texts, sample.labels, len(sample.classes)
    )
    return SubwordModel(
        hasher, sample.classes, embeddings, output_weights, bias + sample.prior_shift
    )


def _score(model: SubwordModel) -> Column:
    return make_arrow_udf(model.scorer(GOOD), "double")(sanitize_text())


def score(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` and ``predicted`` label (1 if score >= threshold, else 0).

    Scoring uses only the text and runs row by row without a shuffle, so null ids and duplicate rows pass through. A
    null or empty text has no features, so its score depends only on the bias. Empty input gives empty output, and
    extra columns are ignored.
    """
    scored_df = select_texts(docs).select("doc_id", _score(model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score`` predicts to be good, preserving all columns."""
    return docs.filter(_score(model) >= threshold)

"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The weights are fitted on 80% of a bounded sample using
follow-the-regularised-leader (FTRL) with elastic-net penalties. The remaining 20% is held out for temperature
scaling, which converts the logits to calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import make_arrow_udf, select_texts, sanitize_text
from reelkin.llm.kernels import texts
from reelkin.llm.kernels.linear import SparseRows
from reelkin.llm.kernels.ngram_regression import (
    MAX_HASH_BITS,
    NgramHasher,
    FtrlOptimizer,
    LanguageModel,
    fit_temperature,
)
from reelkin.llm.sampling import TrainingSample, sampling_columns

_CALIBRATION_FRACTION = 1 / 5


@dataclass(frozen=True)
class Params:
    """Settings for the n-gram features, the optimiser and the training sample size limits."""

    ngram_lengths: tuple[int, ...] = (1, 2, 3)
    bits: int = 18
    optimiser: FtrlOptimizer = FtrlOptimizer()
    sample_rows: int = 20_000
    sample_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not 1 <= self.bits <= MAX_HASH_BITS or min(self.ngram_lengths) < 1:
            raise ValueError(
                f"bits must be from 1 to {MAX_HASH_BITS}, and n-grams must have characters: {self}"
            )


def fit(docs: DataFrame, params: Params = Params()) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate texts are fitted only once. If no rows qualify, the model has no languages.
    """
    hasher = NgramHasher(params.ngram_lengths, params.bits)
    n_features = 2**params.bits
    labelled_df = docs.select(
        sanitize_text().alias("text"), F.col("lang").cast("string").alias("label")
    )
    labelled_df = labelled_df.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )

    counts_df = labelled_df.select("text").mapInArrow(
        hasher.document_frequencies, "feature long, n long"
    )
    totals = counts_df.groupBy("feature").sum("n").toArrow()
    frequencies = np.bincount(*map(np.asarray, totals.columns), n_features + 1)
    idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )

    sample = TrainingSample.draw(
        labelled_df,
        labelled_df.select("label", *sampling_columns()),
        params.sample_rows,
        params.sample_bytes,
    )
    if not sample.classes:
        return LanguageModel(
            hasher,
            idf,
            [],
            np.zeros((0, n_features), np.float32),
            1.0,
            sample.prior_shift,
        )
    features = SparseRows.stacked(
        hasher.tf_idf(text_slice, idf) for text_slice in texts.iter_slices(sample.texts)
    )
    n_train = features.n_rows - int(_CALIBRATION_FRACTION * features.n_rows)
    weights = params.optimiser.fit(
        features.between(0, n_train), sample.labels, len(sample.classes), n_features
    )
    temperature = fit_temperature(
        features.between(n_train, features.n_rows).times(weights),
        sample.labels[n_train:],
    )
    return LanguageModel(
        hasher, idf, sample.classes, weights, temperature, sample.prior_shift
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the most likely language of its full text as ``lang_pred``, and its ``score``.

    Prediction uses only the text and runs row by row without a shuffle, so null ids and duplicate rows pass through.
    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Empty input gives empty output, and extra columns are ignored.
    """
    predict_udf = make_arrow_udf(model.predict, "language string, score double")
    predictions_df = select_texts(docs).select(
        "doc_id", predict_udf(sanitize_text()).alias("best")
    )
    return predictions_df.select(
        "doc_id", F.col("best.language").alias("lang_pred"), "best.score"
    )

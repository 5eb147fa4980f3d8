"""Size-bounded stratified sampling of whole labelled texts for classifier training."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import sanitize_text
from reelkin.sources.scratch import materialize

MAX_CLASSES = 256


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sampling_columns() -> list[Column]:
    """Return the columns used for sampling: the hash of ``text`` as ``lot``, and its size as ``n_bytes``."""
    return [
        F.xxhash64(sanitize_text()).alias("lot"),
        F.octet_length(sanitize_text()).alias("n_bytes"),
    ]


@dataclass(frozen=True)
class TrainingSample:
    """Shuffled training texts, with ``labels`` as indices into ``classes``.

    ``prior_shift`` holds the logit offsets that correct a model fitted on the sample to the full data's class priors.
    """

    texts: pa.ChunkedArray
    labels: np.ndarray
    classes: list
    prior_shift: np.ndarray

    @classmethod
    def draw(
        cls, docs: DataFrame, candidates: DataFrame, max_rows: int, max_bytes: int
    ) -> TrainingSample:
        """Sample distinct texts by hash, splitting the row and byte budgets equally between the classes.

        ``candidates`` has the ``sampling_columns`` and ``label`` of the labelled documents. Only the sampled texts
        are shuffled and collected.
        """
        distinct_df = materialize(
            candidates.dropna(subset="label").groupBy("label", "lot", "n_bytes").count()
        )
        totals = (
            distinct_df.groupBy("label")
            .agg(F.sum("count"), F.count("*"))
            .limit(MAX_CLASSES + 1)
            .collect()
        )
        if len(totals) > min(MAX_CLASSES, max_rows):
            raise ValueError(
                f"There are more than {min(MAX_CLASSES, max_rows)} different labels"
            )
        if not totals:
            return cls(
                pa.chunked_array([], pa.string()), np.zeros(0, int), [], np.zeros(0)
            )
        class_sizes, text_counts = (
            {row[0]: row[column] for row in totals} for column in (1, 2)
        )
        sampled_keys = _sample_by_lowest_hash(
            distinct_df, text_counts, max_rows // len(totals), max_bytes // len(totals)
        )

        texts = docs.select(sanitize_text().alias("text"), *sampling_columns()).join(
            F.broadcast(sampled_keys), "lot"
        )
        # Rare classes are sampled up to higher hash values than common ones, so sort by a second hash to mix them.
        sample = (
            texts.distinct()
            .withColumn("turn", F.xxhash64("lot", "label"))
            .toArrow()
            .sort_by("turn")
        )
        classes, labels, counts = np.unique(
            np.asarray(sample["label"]), return_inverse=True, return_counts=True
        )
        prior_shift = np.log(
            [class_sizes[label] for label in classes.tolist()]
        ) - np.log(counts)
        return cls(sample["text"], labels, classes.tolist(), prior_shift)


def _sample_by_lowest_hash(
    distinct_df: DataFrame, text_counts: dict, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``lot, label`` for each class's lowest-hash texts within both budgets, skipping texts that do not fit.

    Hashes are uniform, so a threshold selects slightly more candidates than needed without shuffling a class into
    one partition. The threshold is raised while a class has row budget left and another text that fits.
    """

    def lookup_by_label(values: dict) -> Column:
        return F.create_map(
            *(F.lit(part) for entry in values.items() for part in entry)
        )[F.col("label")]

    oversample_size = max_rows + 5 * math.sqrt(max_rows) + 5
    quantile = F.col("lot") / 2.0**64 + 0.5
    rows_left, bytes_left, thresholds = (
        dict.fromkeys(text_counts, initial) for initial in (max_rows, max_bytes, 0.0)
    )
    sampled = []
    eligible_df = distinct_df.filter(F.col("n_bytes") <= max_bytes).select(
        "lot", "label", "n_bytes"
    )
    remaining_df = eligible_df
    while text_counts:
        thresholds = {
            label: thresholds[label] + (1 - thresholds[label]) * oversample_size / n
            for label, n in text_counts.items()
        }
        for text_hash, label, n_bytes in sorted(
            remaining_df.filter(quantile <= lookup_by_label(thresholds)).collect()
        ):
            if rows_left[label] and n_bytes <= bytes_left[label]:
                sampled.append({"lot": text_hash, "label": label})
                rows_left[label] -= 1
                bytes_left[label] -= n_bytes
        thresholds = {
            label: threshold
            for label, threshold in thresholds.items()
            if rows_left[label] and threshold < 1
        }
        if not thresholds:
            break
        remaining_df = eligible_df.filter(
            (quantile > lookup_by_label(thresholds))
            & (F.col("n_bytes") <= lookup_by_label(bytes_left))
        )
        text_counts = dict(remaining_df.groupBy("label").count().collect())
    empty_df = distinct_df.select("lot", "label").limit(0)
    return (
        distinct_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(sampled), empty_df.schema
        )
        if sampled
        else empty_df
    )

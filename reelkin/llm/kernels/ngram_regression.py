"""Multinomial logistic regression on TF-IDF character n-grams: features, training and calibration."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels import texts
from reelkin.llm.kernels.arrays import (
    factorize,
    group_sums,
    sizes_to_group_ids,
    run_offsets,
)
from reelkin.llm.kernels.linear import SparseRows, softmax

UNDETERMINED_LANGUAGE = "und"
# The row index within a slice and the n-gram hash are packed into one 32-bit key.
MAX_HASH_BITS = 32 - texts.MAX_SLICE_ROWS.bit_length()
_TEMPERATURE_GRID = np.geomspace(1 / 32, 32, 241)


class NgramHasher(NamedTuple):
    """Hash lower-cased character n-grams of the given ``lengths`` into ``2**bits`` features."""

    lengths: tuple[int, ...]
    bits: int

    def counts(self, text_slice: texts.TextArray) -> SparseRows:
        """Return the n-gram counts for each text in a slice."""
        code_points, offsets = texts.to_code_points(pc.utf8_lower(text_slice))
        row_keys = np.arange(len(text_slice) + 1, dtype=np.uint32) << self.bits
        keys = []
        for length in self.lengths:
            hashes, counts = texts.hash_char_ngrams(
                code_points, offsets, length, self.bits
            )
            keys.append(np.repeat(row_keys[:-1], counts) | hashes)
        keys = np.concatenate(keys)
        keys.sort()
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        return SparseRows(
            keys & (2**self.bits - 1),
            np.diff(key_offsets).astype(np.float32),
            np.searchsorted(keys, row_keys),
        )

    def tf_idf(self, text_slice: texts.TextArray, idf: np.ndarray) -> SparseRows:
        """Return L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
        counts = self.counts(text_slice)
        values = (1 + np.log(counts.values)) * idf[counts.columns]
        norms = np.sqrt(group_sums(values * values, counts.offsets))
        return counts._replace(
            values=values / np.repeat(norms, np.diff(counts.offsets))
        )

    def document_frequencies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the texts containing each ``feature``. The extra feature ``2**bits`` holds the total text count."""
        doc_counts = np.zeros(2**self.bits + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text_slice in texts.iter_slices(batch["text"]):
                np.add.at(doc_counts, self.counts(text_slice).columns, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "n": doc_counts[doc_counts > 0]}
        )


class FtrlOptimizer(NamedTuple):
    """Follow-the-regularised-leader with per-coordinate learning rates and elastic net (McMahan et al. 2013)."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 16

    def _weights(
        self, linear_terms: np.ndarray, sq_grad_sums: np.ndarray
    ) -> np.ndarray:
        thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def fit(
        self, features: SparseRows, labels: np.ndarray, n_classes: int, n_features: int
    ) -> np.ndarray:
        """Fit one row of weights per class. The L1 penalty leaves most weights exactly zero."""
        linear_terms, sq_grad_sums = np.zeros((2, n_classes, n_features), np.float32)
        for start in [*range(0, features.n_rows, self.batch_rows)] * self.epochs:
            batch = features.between(start, start + self.batch_rows)
            active_features, local_columns = factorize(batch.columns)
            old_sums = sq_grad_sums[:, active_features]
            weights = self._weights(linear_terms[:, active_features], old_sums)
            errors = softmax(batch._replace(columns=local_columns).times(weights))
            errors[np.arange(batch.n_rows), labels[start : start + batch.n_rows]] -= 1
            row_ids = sizes_to_group_ids(np.diff(batch.offsets))
            gradient = np.array(
                [
                    np.bincount(local_columns, error[row_ids] * batch.values)
                    for error in errors.T
                ]
            )
            sq_grad_sums[:, active_features] = new_sums = old_sums + gradient**2
            linear_terms[:, active_features] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
            )
        return self._weights(linear_terms, sq_grad_sums)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out rows (Guo et al. 2017).

    Labels are smoothed with one pseudo-observation to avoid overconfidence when every row is classified correctly.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1 / n_classes) / (n_rows + 1)
    eps = np.finfo(float).tiny
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda temperature: -np.sum(
                targets * np.log(softmax(logits / temperature) + eps)
            ),
        )
    )


class LanguageModel(NamedTuple):
    """A fitted language classifier with a row of ``weights`` and a ``prior_shift`` for each of its ``languages``."""

    features: NgramHasher
    idf: np.ndarray
    languages: list[str]
    weights: np.ndarray
    temperature: float
    prior_shift: np.ndarray

    def predict(self, batch: texts.TextArray) -> pa.StructArray:
        """Return each text's most likely ``language`` and its probability as ``score``."""
        probs = np.zeros((len(batch), 1 + len(self.languages)))
        if self.languages:
            logits = [
                self.features.tf_idf(text_slice, self.idf).times(self.weights)
                for text_slice in texts.iter_slices(batch)
            ]
            probs[:, 1:] = softmax(
                np.concatenate(logits).astype(float) / self.temperature
                + self.prior_shift
            )
            probs[~np.asarray(pc.match_substring_regex(batch, r"\pL"))] = 0
        predictions = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["language", "score"]
        )

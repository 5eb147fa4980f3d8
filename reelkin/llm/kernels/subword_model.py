"""A softmax classifier on averaged embeddings of hashed words and character n-grams (Joulin et al. 2017)."""

from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels import texts
from reelkin.llm.kernels.arrays import (
    group_sums,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    run_offsets,
)
from reelkin.llm.kernels.linear import SparseRows, softmax

_CASE_SENSITIVE_TABLE = texts.make_translation_table(texts.WHITESPACE, fold_case=False)
# The bias is updated on every step, so it uses a fraction of the learning rate.
_BIAS_LEARNING_RATE = 0.1
_TRAINING_SLICE_BYTES = 2**17
_MAX_CACHED_FEATURES = 1_500_000


class SubwordHasher(NamedTuple):
    """Hash words, word bigrams and character n-grams of the given ``lengths`` into ``2**bits`` features."""

    lengths: tuple[int, ...]
    bits: int

    def of(
        self, text_slice: texts.TextArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the flattened hashes, per-text counts and per-text feature weights for each feature group.

        Groups are weighted equally in a text's average so that the more numerous character n-grams do not dominate.
        """
        word_hashes, offsets = texts.hash_words(text_slice, _CASE_SENSITIVE_TABLE)
        is_bigram, n_bigrams = texts.valid_ngram_mask(offsets, 2)
        # Hashing the difference preserves word order and maps all bigrams of a repeated word to one embedding.
        groups = [
            (word_hashes, np.diff(offsets)),
            (mix64(np.diff(word_hashes)[is_bigram]), n_bigrams),
        ]
        groups = [(hashes >> (64 - self.bits), counts) for hashes, counts in groups]
        code_points, offsets = texts.to_code_points(text_slice)
        groups += [
            texts.hash_char_ngrams(code_points, offsets, length, self.bits)
            for length in self.lengths
        ]
        for hashes, counts in groups:
            yield hashes.astype(np.intp), counts, 1 / (
                len(groups) * np.maximum(counts, 1)
            )

    def shares(self, text_slice: texts.TextArray) -> SparseRows:
        """Return the weight of each feature in each text's average embedding."""
        n_groups = 2 + len(self.lengths)
        keys = []
        weights = []
        # Pack the row, feature and group into one integer key so that an in-place sort is enough to count them.
        for group_id, (hashes, counts, weight) in enumerate(self.of(text_slice)):
            keys.append(
                (sizes_to_group_ids(counts) << self.bits | hashes) * n_groups + group_id
            )
            weights.append(weight)
        keys = np.concatenate(keys)
        keys.sort()
        key_offsets = run_offsets(keys)
        entry_keys, group_ids = np.divmod(keys[key_offsets[:-1]], n_groups)
        entry_offsets = run_offsets(entry_keys)
        values = group_sums(
            np.diff(key_offsets)
            * np.array(weights)[group_ids, entry_keys >> self.bits],
            entry_offsets,
        )
        entry_keys = entry_keys[entry_offsets[:-1]]
        offsets = np.searchsorted(
            entry_keys, np.arange(len(text_slice) + 1) << self.bits
        )
        return SparseRows(
            (entry_keys & (2**self.bits - 1)).astype(np.int32),
            values.astype(np.float32),
            offsets,
        )


def _iter_examples(
    hasher: SubwordHasher, sample: texts.TextArray, rng: np.random.Generator
) -> Iterator[tuple[int, SparseRows]]:
    """Cycle through the texts indefinitely, yielding each row index and its features, shuffled within each slice.

    Features use far more memory than the texts, so only some slices are cached and the rest are recomputed.
    """
    slices = list(texts.iter_slices(sample, _TRAINING_SLICE_BYTES))
    cache = {}
    capacity = _MAX_CACHED_FEATURES
    for start, text_slice in cycle(
        zip(
            sizes_to_offsets(
                np.array([len(text_slice) for text_slice in slices])
            ).tolist(),
            slices,
        )
    ):
        matrix = cache[start] if start in cache else hasher.shares(text_slice)
        if start not in cache and len(matrix.values) <= capacity:
            cache[start], capacity = matrix, capacity - len(matrix.values)
        for row in rng.permutation(matrix.n_rows).tolist():
            yield start + row, matrix.between(row, row + 1)


class SgdOptimizer(NamedTuple):
    """Stochastic gradient descent with one text per step and a learning rate that decays linearly to zero."""

    dimensions: int = 16
    rate: float = 1.0
    n_steps: int = 12_000
    seed: int = 0

    def fit(
        self,
        hasher: SubwordHasher,
        sample: texts.TextArray,
        labels: np.ndarray,
        n_classes: int,
    ) -> tuple[np.ndarray, ...]:
        """Fit the feature embeddings and per-class output weights and biases. Unseen features keep zero embeddings."""
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((2**hasher.bits, self.dimensions), np.float32)
        bias = np.zeros(n_classes, np.float32)
        output_weights = rng.standard_normal((n_classes, self.dimensions), np.float32)
        for step, (row, (feature_ids, feature_weights, _)) in zip(
            range(self.n_steps), _iter_examples(hasher, sample, rng)
        ):
            active_embeddings = embeddings.take(feature_ids, axis=0)
            mean_embedding = feature_weights @ active_embeddings
            error = softmax(output_weights @ mean_embedding + bias)
            error[labels[row]] -= 1
            error *= self.rate * (1 - step / self.n_steps)
            embeddings[feature_ids] = active_embeddings - np.outer(
                feature_weights, error @ output_weights
            )
            output_weights -= np.outer(error, mean_embedding)
            bias -= _BIAS_LEARNING_RATE * error
        return embeddings, output_weights, bias


class SubwordModel(NamedTuple):
    """A fitted classifier: feature embeddings (``vectors``), plus ``output`` weights and a ``bias`` per class."""

    features: SubwordHasher
    classes: list
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self, label) -> "Scorer":
        return Scorer(
            self.features,
            self.output @ self.vectors.T,
            self.bias,
            self.classes.index(label),
        )


class Scorer(NamedTuple):
    """Predict the probability of one class. Averaging is linear, so the output layer is folded into the embeddings."""

    features: SubwordHasher
    logits: np.ndarray
    bias: np.ndarray
    target: int

    def __call__(self, batch: texts.TextArray) -> pa.Array:
        return pa.array(
            np.concatenate(
                [self._chances(text_slice) for text_slice in texts.iter_slices(batch)]
            )
        )

    def _chances(self, text_slice: texts.TextArray) -> np.ndarray:
        logits = np.zeros((len(text_slice), len(self.bias))) + self.bias
        for hashes, counts, weight in self.features.of(text_slice):
            for class_logits, feature_logits in zip(logits.T, self.logits):
                class_logits += weight * group_sums(
                    feature_logits[hashes], sizes_to_offsets(counts)
                )
        return softmax(logits)[:, self.target]

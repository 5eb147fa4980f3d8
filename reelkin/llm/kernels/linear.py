"""Sparse feature matrix and softmax shared by the two text classifiers."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from reelkin.llm.kernels.arrays import group_sums, sizes_to_offsets


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix: flat ``columns`` and ``values`` arrays, indexed by row ``offsets``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, matrices: Iterable["SparseRows"]) -> "SparseRows":
        columns, values, offsets = zip(*matrices)
        row_sizes = np.concatenate(
            [np.diff(matrix_offsets) for matrix_offsets in offsets]
        )
        return cls(
            np.concatenate(columns), np.concatenate(values), sizes_to_offsets(row_sizes)
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def between(self, start: int, stop: int) -> "SparseRows":
        """Return the rows in the range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.columns[entries], self.values[entries], offsets - offsets[0]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the transpose of the dense ``weights`` matrix."""
        columns = self.columns.astype(np.intp)
        return np.column_stack(
            [group_sums(row[columns] * self.values, self.offsets) for row in weights]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

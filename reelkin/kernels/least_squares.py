"""Batched solvers for small unconstrained and non-negative least-squares systems."""

import numpy as np
import pyarrow as pa

_TOLERANCE = 1e-12
_BLOCK_STEPS = 10
_MAX_STEPS = 1_000


def solve_nonnegative(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize ``x'Ax/2 - b'x`` subject to ``x >= 0`` for positive definite A, using block principal pivoting.

    Each step swaps all infeasible variables between the free and active sets. Systems that have not converged
    after ``_BLOCK_STEPS`` steps fall back to single pivots, which cannot cycle (Judice and Pires 1994).
    """
    solutions = np.zeros(targets.shape)
    free_mask = targets > 0
    pending = np.arange(len(targets))
    for step in range(_MAX_STEPS):
        matrix = matrices[pending]
        target = targets[pending]
        is_free = free_mask[pending]
        reduced = np.where(
            is_free[:, :, None] & is_free[:, None, :], matrix, np.eye(targets.shape[1])
        )
        x = np.linalg.solve(reduced, (target * is_free)[:, :, None])
        gradient = (matrix @ x)[:, :, 0] - target
        infeasible = np.where(
            is_free,
            x[:, :, 0] < 0,
            gradient < -_TOLERANCE * np.abs(target).max(axis=1, keepdims=True),
        )
        if step >= _BLOCK_STEPS:
            infeasible &= np.cumsum(infeasible, axis=1) == 1
        solutions[pending], free_mask[pending] = x[:, :, 0], is_free ^ infeasible
        pending = pending[infeasible.any(axis=1)]
        if not len(pending):
            return solutions
    raise ArithmeticError(
        f"{len(pending)} non-negative least-squares systems did not settle in {_MAX_STEPS} steps."
    )


def solve_ridge_systems(
    systems: pa.Array, penalties: pa.Array, shared_matrix: np.ndarray, nonnegative: bool
) -> pa.Array:
    """Solve flattened ``[A | b]`` systems after adding ``shared_matrix`` and each row's ridge penalty to A."""
    rank = len(shared_matrix)
    augmented = systems.flatten().to_numpy().reshape(-1, rank, rank + 1)
    matrices = (
        augmented[:, :, :rank]
        + shared_matrix
        + penalties.to_numpy()[:, None, None] * np.eye(rank)
    )
    if nonnegative:
        solutions = solve_nonnegative(matrices, augmented[:, :, rank])
    else:
        solutions = np.linalg.solve(matrices, augmented[:, :, rank:])
    offsets = np.arange(0, solutions.size + 1, rank, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, solutions.astype(np.float32).ravel())

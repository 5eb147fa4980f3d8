"""Test the NumPy kernels against pure-Python reference implementations, on inputs with many ties."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.kernels import least_squares, links, overlaps

IDS = st.integers(-40, 40)
VECTORS = st.lists(st.integers(-2, 3).map(float), min_size=3, max_size=3)
ID_LISTS = pa.list_(pa.int64())
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_vector_table(
    vectors: dict[int, list[float]], **extra_columns: pa.Array
) -> pa.Table:
    values = pa.array(list(vectors.values()), pa.list_(pa.float32()))
    return pa.table(
        {"id": pa.array(list(vectors), pa.int64()), "vector": values, **extra_columns}
    )


@deterministic_settings
@given(st.integers(0, 10**6), st.integers(1, 8))
def test_non_negative_solutions_are_optimal(seed, rank):
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(30, rank, rank))
    matrices = factors @ factors.transpose(0, 2, 1) + 1e-3 * np.eye(rank)
    targets = rng.normal(size=(30, rank))
    x = least_squares.solve_nonnegative(matrices, targets)
    gradient = np.einsum("nij,nj->ni", matrices, x) - targets
    assert (
        (x >= 0).all()
        and (gradient > -1e-7).all()
        and np.abs(gradient[x > 0]).max(initial=0) < 1e-7
    )


def test_solver_raises_when_it_does_not_converge():
    matrices = np.array([[[1.0, 0.9], [0.9, 1.0]]])
    targets = np.array([[1.0, 0.1]])
    assert least_squares.solve_nonnegative(matrices, targets).tolist() == [[1.0, 0.0]]
    with mock.patch.object(least_squares, "_MAX_STEPS", 1), pytest.raises(
        ArithmeticError, match="did not settle"
    ):
        least_squares.solve_nonnegative(matrices, targets)


@deterministic_settings
@given(st.lists(st.tuples(IDS, IDS), min_size=1, max_size=70))
def test_connected_components_are_labeled_by_min_node_id(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    labels = links.label_components(*(np.array(edges).T + 40), n_nodes=81) - 40
    assert labels.tolist() == [
        min(components.get(node, [node])) for node in range(-40, 41)
    ]


@deterministic_settings
@given(st.lists(st.sets(IDS)), st.lists(st.sets(IDS)), st.sampled_from([0, 8, 200]))
def test_intersection_counts_match_python_sets(rows, columns, dense_speedup):
    def to_memberships(sets: list[set[int]]) -> overlaps.Memberships:
        pairs = [
            (set_index, member)
            for set_index, members in enumerate(sets)
            for member in members
        ]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    with mock.patch.multiple(overlaps, _DENSE_SPEEDUP=dense_speedup, _CELLS_PER_STEP=3):
        counts = overlaps.count_intersections(
            to_memberships(rows), to_memberships(columns), (len(rows), len(columns))
        )
    assert counts.tolist() == [
        [len(row & column) for column in columns] for row in rows
    ]

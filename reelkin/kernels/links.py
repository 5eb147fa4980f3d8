"""Connected components over the edges within one tile."""

import numpy as np


def label_components(first: np.ndarray, second: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node ``0 .. n_nodes - 1`` with the smallest node in its connected component.

    ``first`` and ``second`` hold the two endpoints of each edge.
    """
    root = np.arange(n_nodes)
    while len(first):
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while (root[root] != root).any():
            root = root[root]
        first, second = root[first], root[second]
        first, second = first[first != second], second[first != second]
    return root

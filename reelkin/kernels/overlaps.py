"""Pairwise intersection sizes between two blocks of sets, forming one tile of a user-user or movie-movie matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Set memberships in coordinate (COO) format: parallel arrays of set indices and members.
Memberships = tuple[np.ndarray, np.ndarray]

# Approximate number of cells a dense matrix product processes in the time of one sparse cell update.
_DENSE_SPEEDUP = 200
_CELLS_PER_STEP = 250_000
_ROWS_PER_BATCH = 50_000


def count_intersections(
    rows: Memberships, columns: Memberships, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the intersection size of every row set with every column set.

    Frequent members are counted with a dense matrix product, and rare members with sparse cell updates.
    """
    (row_idx, row_member), (column_idx, column_member) = rows, columns
    members, member_idx = np.unique(
        np.concatenate([row_member, column_member]), return_inverse=True
    )
    row_member, column_member = np.split(member_idx, [len(row_member)])
    row_freq, column_freq = (
        np.bincount(side, minlength=len(members))
        for side in (row_member, column_member)
    )
    is_frequent = row_freq * column_freq * _DENSE_SPEEDUP > shape[0] * shape[1]

    def to_dense(set_idx: np.ndarray, member: np.ndarray, n_sets: int) -> np.ndarray:
        matrix = np.zeros((n_sets, is_frequent.sum()), np.float32)
        mask = is_frequent[member]
        matrix[set_idx[mask], (np.cumsum(is_frequent) - 1)[member[mask]]] = 1
        return matrix

    counts = (
        to_dense(row_idx, row_member, shape[0])
        @ to_dense(column_idx, column_member, shape[1]).T
    ).astype(np.int32)
    postings = column_idx[np.argsort(column_member, kind="stable")]
    posting_offsets = np.cumsum(column_freq) - column_freq
    rare_idx = np.flatnonzero(~is_frequent[row_member])
    for chunk in np.split(
        rare_idx,
        np.flatnonzero(
            np.diff(np.cumsum(column_freq[row_member[rare_idx]]) // _CELLS_PER_STEP)
        ),
    ):
        lengths = column_freq[row_member[chunk]]
        positions = np.repeat(
            posting_offsets[row_member[chunk]] - (np.cumsum(lengths) - lengths), lengths
        ) + np.arange(lengths.sum())
        np.add.at(
            counts.ravel(),
            np.repeat(row_idx[chunk] * shape[1], lengths) + postings[positions],
            np.int32(1),
        )
    return counts


def flatten_lists(lists: pa.ChunkedArray) -> Memberships:
    """Flatten a list column into parallel arrays of row indices and elements."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(
        lists
    ).to_numpy().astype(np.int64)


def top_k_mask(similarity: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the cells in the top k of their row or column. Ties go to the lowest index."""

    def top_k_per_row(values: np.ndarray) -> np.ndarray:
        if values.shape[1] <= k:
            return np.ones(values.shape, bool)
        kth_value = np.partition(values, -k, axis=1)[:, [-k]]
        above = values > kth_value
        tied = values == kth_value
        return above | (
            tied
            & (
                np.cumsum(tied, axis=1, dtype=np.int32)
                <= k - above.sum(axis=1, keepdims=True)
            )
        )

    return top_k_per_row(similarity) | top_k_per_row(similarity.T.copy()).T


def to_batched_table(columns: dict[str, np.ndarray]) -> pa.Table:
    """Build an Arrow table that is passed to Spark in record batches of bounded size."""
    table = pa.table(columns)
    return pa.Table.from_batches(table.to_batches(_ROWS_PER_BATCH), table.schema)


def _compress_counts(task: pa.Scalar, counts: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "task": pa.repeat(task, 1),
            "counts": [pa.compress(counts.ravel(), "zstd", asbytes=True)],
        }
    )


def _sum_block_counts(blocks: pa.Table, tile_size: int) -> np.ndarray:
    total = np.zeros(tile_size * tile_size, np.uint32)
    for block in blocks["counts"]:
        total += np.frombuffer(
            pa.decompress(block.as_buffer(), total.nbytes, "zstd"), np.uint32
        )
    return total.reshape(tile_size, tile_size)


def count_cooccurrences(users: pa.Table, tile_size: int) -> pa.Table:
    """Compute a tile's partial movie co-occurrence matrix for a subset of users, as one compressed row.

    Each user lists the tile offsets of the movies they rated in ``rows`` and ``columns``.
    """
    counts = count_intersections(
        flatten_lists(users["rows"])[::-1],
        flatten_lists(users["columns"])[::-1],
        (tile_size, tile_size),
    )
    return _compress_counts(users["task"][0], counts)


def merge_blocks(blocks: pa.Table, tile_size: int) -> pa.Table:
    """Sum a subset of a tile's partial count blocks into one block."""
    return _compress_counts(blocks["task"][0], _sum_block_counts(blocks, tile_size))


def top_k_movie_pairs(
    blocks: pa.Table, movies: pa.Table, tile_size: int, k: int
) -> pa.Table:
    """Sum all of a tile's blocks and return the distinct pairs in the top k by similarity for either movie.

    ``movies`` indexes the tile's rows and columns by ``offset``, which increases with the movie id.
    """
    movies = movies.sort_by("offset")
    row_movies, column_movies = (
        movies.filter(movies[axis]) for axis in ("is_row", "is_column")
    )
    counts = _sum_block_counts(blocks, tile_size)[
        : len(row_movies), : len(column_movies)
    ]
    is_diagonal = len(row_movies) == len(movies)
    if is_diagonal:
        np.fill_diagonal(counts, 0)
    unions = (
        np.add.outer(
            row_movies["audience"].to_numpy(), column_movies["audience"].to_numpy()
        )
        - counts
    )
    mask = (counts > 0) & top_k_mask(counts / unions, k)
    row, column = np.nonzero(np.triu(mask) if is_diagonal else mask)
    ids = {
        "movie1": row_movies["movie_id"].to_numpy()[row],
        "movie2": column_movies["movie_id"].to_numpy()[column],
    }
    return to_batched_table({**ids, "n_shared": counts[row, column].astype(np.int64)})

"""Kernels for one tile of an oversized LSH bucket: compare two blocks of users and reduce the matching pairs."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.kernels.links import label_components
from reelkin.kernels.overlaps import (
    Memberships,
    top_k_mask,
    count_intersections,
    to_batched_table,
    flatten_lists,
)

_MOVIES_PER_STEP = 2_000


class Block(NamedTuple):
    """A block of users, indexed in ascending order of ``ids``. ``pieces`` has one row per chunk of a user's history."""

    pieces: pa.Table
    ids: np.ndarray
    first_piece: np.ndarray
    user_of: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Table) -> "Block":
        return cls(
            pieces,
            *np.unique(
                pieces["user_id"].to_numpy(), return_index=True, return_inverse=True
            ),
        )

    def values(self, name: str) -> np.ndarray:
        return self.pieces[name].to_numpy()[self.first_piece]

    def members(self, name: str, index: int | None = None) -> Memberships:
        """Return the users' set memberships from a list column, or from element ``index`` of a nested list column."""
        chunk_idx, member = flatten_lists(
            self.pieces[name]
            if index is None
            else pc.list_element(self.pieces[name], index)
        )
        return self.user_of[chunk_idx], member


class Tile(NamedTuple):
    """Pairwise intersection and union sizes between a row block (``down``) and a column block (``across``).

    ``meet`` masks the pairs that reach the similarity threshold and first collide in this bucket.
    """

    down: Block
    across: Block
    shared: np.ndarray
    unions: np.ndarray
    meet: np.ndarray

    @classmethod
    def of(cls, probes: pa.Table, candidates: pa.Table, threshold: Fraction) -> "Tile":
        """Compare two blocks of users, skipping pairs that are handled by a shared ``earlier`` bucket."""
        row_block = Block.of(probes)
        column_block = Block.of(candidates)
        shape = len(row_block.ids), len(column_block.ids)
        shared, prior_collisions = (
            count_intersections(row_block.members(x), column_block.members(x), shape)
            for x in ("movies", "earlier")
        )
        unions = (
            np.add.outer(row_block.values("n_movies"), column_block.values("n_movies"))
            - shared
        )
        is_match = (
            _meets_threshold(shared, unions, threshold)
            & (prior_collisions == 0)
            & np.not_equal.outer(row_block.ids, column_block.ids)
        )
        return cls(row_block, column_block, shared, unions, is_match)

    @property
    def once(self) -> np.ndarray:
        """The ``meet`` mask, deduplicated by excluding pairs that the transposed tile emits."""
        return self.meet & (
            np.less.outer(self.down.ids, self.across.ids) | ~self.across.values("probe")
        )


def _meets_threshold(
    shared: np.ndarray, unions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return shared * np.int64(threshold.denominator) >= unions * threshold.numerator


def pairs(tile: Tile, k: int | None) -> pa.Table:
    """Return matching pairs with both users' sizes and ``n_shared``, limited to either user's top k if k is set."""
    mask = tile.once
    if k is not None:
        mask &= top_k_mask(np.where(mask, tile.shared / tile.unions, -1.0), k)
    row, column = np.nonzero(mask)
    output = {"user1": tile.down.ids[row], "user2": tile.across.ids[column]}
    for name in ("n_movies", "n_copies"):
        output[f"{name}1"], output[f"{name}2"] = (
            tile.down.values(name)[row],
            tile.across.values(name)[column],
        )
    return to_batched_table(
        {**output, "n_shared": tile.shared[row, column].astype(np.int64)}
    )


def forest(tile: Tile) -> pa.Table:
    """Map each matched ``user1`` to ``user2``, the smallest id in its connected component within the tile.

    ``n_partners`` counts the direct matches of ``user1``, weighted by ``n_copies``.
    """
    row, column = np.nonzero(tile.once)
    ids = np.union1d(tile.down.ids, tile.across.ids)
    src = np.searchsorted(ids, tile.down.ids)[row]
    dst = np.searchsorted(ids, tile.across.ids)[column]
    n_partners = np.zeros(len(ids), np.int64)
    np.add.at(n_partners, src, tile.across.values("n_copies")[column])
    np.add.at(n_partners, dst, tile.down.values("n_copies")[row])
    roots = ids[label_components(src, dst, len(ids))]
    return pa.table({"user1": ids, "user2": roots, "n_partners": n_partners}).filter(
        n_partners > 0
    )


def tally(tile: Tile, cutoffs: Sequence[Fraction], n_bandings: int) -> pa.Table:
    """Count user pairs by ``banding``, number of shared bands (``n_bands``) and number of cutoffs met (``level``)."""
    row, column = cells = np.nonzero(tile.once)
    level = sum(
        (
            _meets_threshold(tile.shared[cells], tile.unions[cells], cutoff)
            for cutoff in cutoffs
        ),
        np.zeros_like(row),
    )
    weights = tile.down.values("n_copies")[row] * tile.across.values("n_copies")[column]
    n_levels, histograms = len(cutoffs) + 1, []
    for banding in range(n_bandings):
        buckets = (
            block.members("bandings", banding) for block in (tile.down, tile.across)
        )
        bins, bin_idx = np.unique(
            count_intersections(*buckets, tile.meet.shape)[cells] * n_levels + level,
            return_inverse=True,
        )
        n_pairs = np.zeros(len(bins), np.int64)
        np.add.at(n_pairs, bin_idx, weights)
        keys = {
            "banding": np.full(len(bins), banding),
            "n_bands": bins // n_levels,
            "level": bins % n_levels,
        }
        histograms.append(pa.table({**keys, "n_pairs": n_pairs}))
    return pa.concat_tables(histograms)


def backing(tile: Tile, k: int, decimals: int) -> pa.Table:
    """Compute partial recommendation scores for each row user (``user1``) and movie they have not rated.

    ``n_twins`` counts the matching users in this tile who liked the movie, and ``score`` sums their similarities.
    Each column user lists their ``liked`` movies, the votes for each from their exact duplicates (``n_backers``)
    and the total votes across tiles (``n_backers_in_all``). A movie is pruned if k others outrank its score upper
    bound, which gives full weight to all of its votes outside this tile.
    """
    (voter_idx, liked_movies), (rater_idx, rated_movies) = tile.across.members(
        "liked"
    ), tile.down.members("movies")
    n_votes, total_votes = (
        tile.across.members(name)[1] for name in ("n_backers", "n_backers_in_all")
    )
    movies, first_idx, movie_idx = np.unique(
        liked_movies, return_index=True, return_inverse=True
    )
    adjacency = tile.meet.astype(float)
    similarity = adjacency * tile.shared / tile.unions
    partial_scores = []
    for start in range(0, max(len(movies), 1), _MOVIES_PER_STEP):
        chunk = slice(start, start + _MOVIES_PER_STEP)
        liked_in_chunk = (movie_idx >= chunk.start) & (movie_idx < chunk.stop)
        rated_in_chunk = np.isin(rated_movies, movies[chunk])
        votes = np.zeros((len(tile.across.ids), len(movies[chunk])))
        votes[voter_idx[liked_in_chunk], movie_idx[liked_in_chunk] - start] = n_votes[
            liked_in_chunk
        ]
        n_neighbors = adjacency @ votes
        scores = similarity @ votes
        scores[
            rater_idx[rated_in_chunk],
            np.searchsorted(movies[chunk], rated_movies[rated_in_chunk]),
        ] = -1
        mask = (n_neighbors > 0) & (scores >= 0)
        if votes.shape[1] > k:
            lower_bound = np.round(np.where(mask, scores, -1), decimals)
            upper_bound = np.round(
                scores + (total_votes[first_idx[chunk]] - n_neighbors), decimals
            )
            kth_idx = np.argsort(-lower_bound, axis=1, kind="stable")[:, [k - 1]]
            kth_score = np.take_along_axis(lower_bound, kth_idx, axis=1)
            mask &= (upper_bound > kth_score) | (
                (upper_bound == kth_score) & (np.arange(votes.shape[1]) <= kth_idx)
            )
        row, column = cells = np.nonzero(mask)
        ids = {"user1": tile.down.ids[row], "movie_id": movies[chunk][column]}
        partial_scores.append(
            to_batched_table(
                {
                    **ids,
                    "n_twins": n_neighbors[cells].astype(np.int64),
                    "score": scores[cells],
                }
            )
        )
    return pa.concat_tables(partial_scores)

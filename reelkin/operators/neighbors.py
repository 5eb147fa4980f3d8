"""Nearest-neighbor search over users and neighbor-based recommendations.

Users with identical histories are deduplicated to one representative, stored in the ``leader`` column.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import (
    NUM_RECOMMENDATIONS,
    NEIGHBOR_ROWS_PER_BAND,
    NEIGHBOR_NUM_BANDS,
    NUM_NEIGHBORS,
    SIMILARITY_SEED,
)
from reelkin.functions.hashing import hash_bucket
from reelkin.functions.ratings import is_relevant
from reelkin.kernels import user_tiles
from reelkin.operators.buckets import Buckets, add_parity_bitmaps
from reelkin.operators.cleaning import clean_ratings
from reelkin.operators.histories import UserHistories, movie_chunk_id
from reelkin.operators.lsh import BandIndex
from reelkin.operators.minhash import HashFamily, compute_band_minhashes
from reelkin.operators.pairs import PAIR_KEYS, SIZED_PAIR_COLUMNS, symmetrize_pairs
from reelkin.operators.ranking import select_top_k_per_group
from reelkin.operators.skew import lookup_join
from reelkin.sources.scratch import materialize, materialize_with_stats

_SCORE_DECIMALS = 9
_TWIN_SUPPORT_SCHEMA = "user1 long, movie_id long, n_twins long, score double"


def find_nearest_users(
    histories: UserHistories,
    threshold: float = 0.5,
    k: int = NUM_NEIGHBORS,
    bands: int = NEIGHBOR_NUM_BANDS,
    band_width: int = NEIGHBOR_ROWS_PER_BAND,
    seed: int = SIMILARITY_SEED,
) -> DataFrame:
    """Return up to k nearest neighbors per user, as ``user_id, neighbor_id, pos, similarity``.

    Similarities are exact. A pair with similarity s is found with probability ``1 - (1 - s^band_width)^bands``,
    independent of the other users. Each additional hash per band reduces collisions between unrelated users about
    eightfold, so large datasets do better with 55 bands of 4 or 111 bands of 5, which have the same recall at 0.5.
    """
    family = HashFamily.seeded(seed, bands, band_width)
    minhashes = compute_band_minhashes(histories.distinct.drop("n_copies"), family)
    entries = minhashes.select(
        "user_id", "n_movies", F.xxhash64("band", "minima").alias("bucket")
    )
    similar_pairs = Buckets.of(
        add_parity_bitmaps(entries, histories.distinct), ["bucket"]
    ).compare(histories, threshold, k + 1)
    edges = symmetrize_pairs(
        similar_pairs.unionByName(histories.identical_pairs()).select(
            *PAIR_KEYS, "similarity"
        )
    )

    # Users with identical histories share one neighbor list. Keep k + 1 entries to allow for removing self-matches.
    nearest_first = [-F.col("similarity"), "neighbor_id"]
    lowest_id_members = select_top_k_per_group(
        histories.members, ["leader"], ["user_id"], k + 1
    ).select("leader", "user_id")
    candidates = edges.join(lowest_id_members.toDF("user2", "neighbor_id"), "user2")
    shared_neighbors = select_top_k_per_group(
        candidates, ["user1"], nearest_first, k + 1
    )
    neighbors = _expand_lists_to_members(
        histories, shared_neighbors, "neighbor_id", "similarity"
    ).filter("user_id != neighbor_id")
    return select_top_k_per_group(neighbors, ["user_id"], nearest_first, k).select(
        "user_id", "neighbor_id", "pos", "similarity"
    )


def twin_recommendations(
    index: BandIndex, ratings: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top k unrated movies, scored by the summed similarity of the LSH candidates who liked them.

    Users with identical histories have the same candidates and unrated movies, so each list is computed once
    per representative.
    """
    scores = (
        compute_twin_support(index, ratings, k)
        .groupBy("user1", "movie_id")
        .agg(
            F.sum("n_twins").alias("n_twins"),
            F.round(F.sum("score"), _SCORE_DECIMALS).alias("score"),
        )
    )
    top_movies = select_top_k_per_group(
        scores, ["user1"], [-F.col("score"), "movie_id"], k
    )
    return _expand_lists_to_members(
        index.histories, top_movies, "pos", "movie_id", "n_twins", "score"
    )


def compute_twin_support(
    index: BandIndex, ratings: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return partial sums of ``n_twins`` and ``score`` covering at least the top k movies per representative ``user1``.

    For small buckets, only the few movies in the set difference of a candidate pair are looked up. Oversized
    buckets are pre-aggregated per tile.
    """
    histories = index.histories
    buckets = index.buckets
    edges = materialize(
        symmetrize_pairs(
            buckets.compare_small(histories).select(*SIZED_PAIR_COLUMNS, "similarity")
        )
    )
    representatives = (
        edges.select(F.col("user2").alias("leader"))
        .union(buckets.in_crowded.select("user_id"))
        .distinct()
    )
    candidate_users = materialize_with_stats(
        histories.members.join(representatives, "leader")
    )
    relevant_ratings = clean_ratings(
        lookup_join(ratings, candidate_users, ["user_id"], "semi")
    ).filter(is_relevant())
    grouped = lookup_join(relevant_ratings, candidate_users, ["user_id"]).groupBy(
        F.col("leader").alias("user2"), "n_movies", "movie_id"
    )
    support_counts = materialize_with_stats(
        grouped.agg(F.count("*").alias("n_backers"))
    )

    candidate_movies = materialize(
        histories.align(edges)
        .withColumn("movie_id", F.explode(F.array_except("movies2", "movies1")))
        .filter(hash_bucket(F.col("n_parts"), "movie_id") == F.col("part"))
        .select(*PAIR_KEYS, "similarity", "movie_id")
    )
    partial_sums = lookup_join(
        candidate_movies, support_counts, ["user2", "movie_id"]
    ).selectExpr(
        "user1", "movie_id", "n_backers AS n_twins", "n_backers * similarity AS score"
    )
    if buckets.crowded.n_rows:
        aggregate_tile = partial(user_tiles.backing, k=k, decimals=_SCORE_DECIMALS)
        partial_sums = partial_sums.union(
            buckets.reduce_tiles(
                _attach_support_counts(histories, support_counts.rows),
                0,
                aggregate_tile,
                _TWIN_SUPPORT_SCHEMA,
            )
        )
    return partial_sums


def _attach_support_counts(
    histories: UserHistories, support_counts: DataFrame
) -> DataFrame:
    """Add the ``liked`` movies and their support counts to each representative's history chunks.

    ``n_backers`` counts likes within the representative's group, and ``n_backers_in_all`` across all groups.
    """
    totals = support_counts.groupBy("movie_id").agg(
        F.sum("n_backers").alias("n_backers_in_all")
    )
    chunk_keys = F.col("user2").alias("user_id"), movie_chunk_id(
        support_counts.sparkSession
    ).alias("piece")
    entry = F.struct(F.col("movie_id").alias("liked"), "n_backers", "n_backers_in_all")
    chunk_support = (
        lookup_join(support_counts, totals, ["movie_id"])
        .groupBy(*chunk_keys)
        .agg(F.collect_list(entry).alias("entries"))
    )
    field_names = ("liked", "n_backers", "n_backers_in_all")
    entries = F.coalesce("entries", F.array())
    history_chunks = histories.distinct.join(
        chunk_support, ["user_id", "piece"], "left"
    )
    return history_chunks.withColumns(
        {name: entries[name] for name in field_names}
    ).drop("entries")


def _expand_lists_to_members(
    histories: UserHistories, top_lists: DataFrame, *columns: str
) -> DataFrame:
    """Fan out the top-k list of each representative (``user1``) to every user in its group."""
    collected_lists = top_lists.groupBy(F.col("user1").alias("leader")).agg(
        F.collect_list(F.struct(*columns)).alias("entries")
    )
    return lookup_join(histories.members, collected_lists, ["leader"]).select(
        "user_id", F.inline("entries")
    )

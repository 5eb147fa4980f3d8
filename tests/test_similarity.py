"""Test similarity search on large groups of duplicates and near-duplicates against an all-pairs Python reference."""

from __future__ import annotations

import random
from dataclasses import replace
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.defaults import HASH_PRIME
from reelkin.operators import similar_movies
from reelkin.operators.histories import UserHistories
from reelkin.operators.listed_pairs import PairOverlap
from reelkin.operators.lsh import BandIndex
from reelkin.operators.minhash import HashFunction, HashFamily, compute_signatures
from reelkin.operators.neighbors import find_nearest_users, compute_twin_support
from reelkin.operators.search_reports import count_pairs_by_banding
from reelkin.operators.segments import build_twin_edges
from reelkin.operators.set_join import find_similar_pairs, find_pairs_above_floor
from reelkin.operators.skew import spread_join
from reelkin.operators.top_pairs import count_candidates, find_most_similar_pairs
from reelkin.queries import similarity as similarity_queries
from reelkin.queries import similarity_sql
from reelkin.queries.inputs import band_index, hash_family
from reelkin.sources.readers import read_table
from tests import world
from tests.support import (
    assert_same_rows,
    run_sql,
    create_session_with_conf,
    collect_sorted_tuples,
)

BOT_BASE_MOVIES = frozenset(range(50))


def create_ratings_df(spark, histories: dict[int, set[int]]):
    rows = [
        (user, movie, 4.0, None)
        for user, movies in histories.items()
        for movie in movies
    ]
    return spark.createDataFrame(world.table("ratings", rows))


def compute_pairwise_jaccard(
    histories: dict[int, set[int]],
) -> list[tuple[int, int, Fraction]]:
    pairs = combinations(sorted(histories.items()), 2)
    return [
        (user1, user2, Fraction(len(a & b), len(a | b)))
        for (user1, a), (user2, b) in pairs
    ]


def minima(movies: set[int], hash_functions: list[HashFunction]) -> tuple[int, ...]:
    return tuple(
        min((h.coef_a * movie + h.coef_b) % HASH_PRIME for movie in movies)
        for h in hash_functions
    )


def generate_bot_histories(kind: str) -> dict[int, set[int]]:
    rng = random.Random(kind)
    users = rng.sample(range(1_000), 60)
    mutations = {
        "one-private-extra": lambda user: {1_000 + user},
        "shared-extras": lambda user: set(rng.sample(range(100, 160), 2)),
        "drops-and-extras": lambda user: set(
            rng.sample(range(90), rng.randrange(2, 6))
        ),
        "many-copies": lambda user: {100 + user % 4},
    }
    return {user: BOT_BASE_MOVIES ^ mutations[kind](user) for user in users}


def test_seeded_hash_family_matches_coefficients_table(spark, small_dir):
    assert HashFamily.seeded() == hash_family(spark, small_dir)


def test_signatures_are_exact_for_extreme_ids_and_uneven_bands(spark):
    family = HashFamily(
        (
            HashFunction(-4, 9, 2**62, -(2**62)),
            HashFunction(0, 2, 3, 1),
            HashFunction(5, 9, -7, HASH_PRIME),
        )
    )
    movies = {world.LOWEST_ID, world.HIGHEST_ID, -1, 2**40}
    actual_df = compute_signatures(
        UserHistories.of(create_ratings_df(spark, {1: movies}), min_movies=1).distinct,
        family,
    )
    assert collect_sorted_tuples(actual_df, "hash_id", "min_hash") == list(
        zip((-4, 0, 5), minima(movies, family.hashes))
    )


@pytest.mark.parametrize(
    "kind", ["one-private-extra", "shared-extras", "drops-and-extras", "many-copies"]
)
def test_top_pairs_and_counts_are_exact_in_oversized_buckets(tight, kind):
    histories = generate_bot_histories(kind)
    family = HashFamily.seeded()
    k = 7
    bands = family.bands.items()
    keys = {
        user: {(band, minima(movies, hashes)) for band, hashes in bands}
        for user, movies in histories.items()
    }
    candidates = [
        (-similarity, a, b)
        for a, b, similarity in compute_pairwise_jaccard(histories)
        if keys[a] & keys[b]
    ]
    index = BandIndex.of(create_ratings_df(tight, histories), family)
    assert index.buckets.crowded.n_rows or kind == "many-copies"
    expected = [
        (pos, a, b, float(-neg_sim))
        for pos, (neg_sim, a, b) in enumerate(sorted(candidates)[:k], 1)
    ]
    assert (
        collect_sorted_tuples(
            find_most_similar_pairs(index, k), "pos", "user1", "user2", "similarity"
        )
        == expected
    )
    n_collisions = sum(len(keys[a] & keys[b]) for _, a, b in candidates)
    assert collect_sorted_tuples(count_candidates(index)) == [
        (60, len(candidates), n_collisions)
    ]


def test_pairs_tied_at_similarity_floor_are_pruned_beyond_last_user(spark):
    histories = UserHistories.of(
        create_ratings_df(
            spark, {user: BOT_BASE_MOVIES | {1_000 + user} for user in range(400)}
        )
    )
    pairs_df = find_pairs_above_floor(histories, Fraction(50, 52), last_user=0)
    assert collect_sorted_tuples(pairs_df, "user1", "user2") == [
        (0, user) for user in range(1, 400)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_exact_similarity_join_finds_all_pairs_across_set_sizes(either, threshold):
    rng = random.Random(threshold)
    sizes = [
        *range(1, 9),
        12,
        15,
        16,
        20,
        25,
        31,
        32,
        40,
        50,
        52,
        63,
        64,
        65,
        80,
        100,
        125,
        128,
        160,
    ]
    movie_sets = {
        user: set(range(size)) for user, size in enumerate(sizes + sizes[::7])
    }
    movie_sets |= {
        user: set(rng.sample(range(n + n // 8 + 1), n))
        for user, n in enumerate(sizes * 2, 100)
    }
    histories = UserHistories.of(create_ratings_df(either, movie_sets), min_movies=1)
    expected = [
        (a, b, float(s))
        for a, b, s in compute_pairwise_jaccard(movie_sets)
        if s >= Fraction(str(threshold))
    ]
    assert (
        collect_sorted_tuples(
            histories.expand(find_similar_pairs(histories, threshold)),
            "user1",
            "user2",
            "similarity",
        )
        == expected
    )


def test_neighbors_depend_on_band_settings_not_user_count(spark):
    histories = UserHistories.of(
        create_ratings_df(
            spark, {user: set(range(4 * user, 4 * user + 50)) for user in range(60)}
        )
    )
    neighbors = collect_sorted_tuples(find_nearest_users(histories))
    assert (
        collect_sorted_tuples(find_nearest_users(replace(histories, n_users=10**9)))
        == neighbors
    )
    assert (
        find_nearest_users(histories, bands=1, band_width=8).count()
        < len(neighbors) / 2
    )


def test_overlap_and_correlation_match_hand_computed_values(spark):
    user_ratings = {
        1: {10: 5, 20: 4, 30: 3, 40: 2, 50: 1},
        2: {10: 4.5, 20: 4, 30: 3.5, 40: 3, 50: 2.5},
        3: {10: 1, 20: 2, 30: 3, 40: 4},
        4: {10: 3, 20: 3, 30: 3},
        5: {50: 4, 60: 5},
    }
    rows = [
        (user, movie, float(rating), None)
        for user, ratings in user_ratings.items()
        for movie, rating in ratings.items()
    ]
    pairs_df = spark.createDataFrame(
        [(user, 1) for user in (1, 2, 3, 4, 5, 6, None)], "user1 long, user2 long"
    )
    summary_df = PairOverlap.of(
        pairs_df, spark.createDataFrame(world.table("ratings", rows))
    ).summary()
    assert collect_sorted_tuples(summary_df, "user2", "similarity", "correlation") == [
        (2, 1.0, 1.0),
        (3, 0.8, -1.0),
        (4, 0.6, None),
        (5, 1 / 6, None),
        (6, 0.0, None),
    ]


LARGE_GROUP_SIZE = 700


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a large group of near-duplicate users, each with one unique movie, and a long chain of similar users."""
    # Consecutive IDs would let some of the linear hash functions split the group into small buckets.
    movies = random.Random(1).sample(range(10**4, 10**9), LARGE_GROUP_SIZE + 50)
    histories = {
        user: {movies[user], *movies[LARGE_GROUP_SIZE:]}
        for user in range(LARGE_GROUP_SIZE)
    }
    histories |= {
        2_000 + 37 * step % 60: set(range(5_000 + 2 * step, 5_200 + 2 * step))
        for step in range(60)
    }
    rows = [
        (user, movie, 4.0, None)
        for user, history in histories.items()
        for movie in history
    ]
    return world.write_data_folder(tmp_path_factory.mktemp("crowd"), ratings=rows)


@pytest.mark.parametrize(
    "name",
    ["twin_segments", "twin_recommendations", "lsh_banding_sweep", "lsh_recall_report"],
)
def test_large_group_and_chain_match_sql_at_default_limits(spark, crowd_dir, name):
    expected = run_sql(crowd_dir, getattr(similarity_sql, name.upper()))
    assert_same_rows(getattr(similarity_queries, name)(spark, crowd_dir), expected)


def test_tiling_reduces_pair_count_for_large_group(spark, crowd_dir):
    index = band_index(spark, crowd_dir)
    assert (
        index.buckets.crowded.n_rows
        and index.scored_candidates().count() > 300 * LARGE_GROUP_SIZE
    )
    assert build_twin_edges(index).count() < 10 * LARGE_GROUP_SIZE
    assert (
        count_pairs_by_banding(
            index, index.buckets, Fraction(0), [Fraction(4, 5)], [1, 2]
        ).count()
        < 3 * LARGE_GROUP_SIZE
    )
    support_df = compute_twin_support(
        index, read_table(spark, crowd_dir, "ratings"), k=3
    )
    assert (
        support_df.filter(F.col("user1") < LARGE_GROUP_SIZE).count()
        < 24 * LARGE_GROUP_SIZE
    )


def test_sharded_movie_tiles_emit_only_top_k_cells(spark):
    rng = random.Random(1)
    histories = {user: set(rng.sample(range(90), 30)) for user in range(600)}

    def get_neighbors_and_cell_count(session) -> tuple[list[tuple], int]:
        with mock.patch.object(
            similar_movies, "_rank_neighbors", wraps=similar_movies._rank_neighbors
        ) as rank_spy:
            neighbors = collect_sorted_tuples(
                similar_movies.find_similar_movies(
                    create_ratings_df(session, histories), k=2
                )
            )
        return (
            neighbors,
            next(
                call.args[0] for call in rank_spy.call_args_list if call.args[2] == 2
            ).count(),
        )

    neighbors, n_cells = get_neighbors_and_cell_count(spark)
    assert (
        get_neighbors_and_cell_count(
            create_session_with_conf(spark, {limits.MAX_TASK_VALUES.key: 900})
        )
        == (neighbors, n_cells)
        and n_cells <= 90 * 3 * 2
    )


def test_expanding_one_user_in_duplicate_group_emits_one_row_per_match(spark):
    histories = UserHistories.of(
        create_ratings_df(spark, dict.fromkeys(range(1_000), BOT_BASE_MOVIES))
    )
    members_df = histories.members.select(
        "user_id", "leader", (F.col("user_id") == 500).alias("is_chosen")
    )
    join_row_counts = []

    def spy_join(left, right, keys):
        df = spread_join(left, right, keys)
        join_row_counts.extend(
            [df.count()]
            if "is_chosen1" in df.columns and df.sparkSession is spark
            else []
        )
        return df

    with mock.patch("reelkin.operators.histories.spread_join", spy_join):
        pairs_df = histories.expand_around(histories.identical_pairs(), members_df)
    assert collect_sorted_tuples(pairs_df) == [
        (min(user, 500), max(user, 500), 1.0) for user in range(1_000) if user != 500
    ]
    assert join_row_counts == [1, 1_000]

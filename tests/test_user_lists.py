"""Tests that recommendation lists are built from one row per user and match results computed in plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from reelkin.operators import evaluation
from reelkin.operators.profiling import select_distinct_users
from reelkin.operators.similar_movies import recommend_by_neighbors
from reelkin.session import build_shuffle_cleanup_session
from reelkin.sources.split_store import write_splits
from tests.support import TIGHT_LIMITS, get_physical_plan, collect_sorted_tuples

IDS = st.integers(-8, 8)
ID_LISTS = pa.list_(pa.int64())
NEIGHBORS = st.dictionaries(
    IDS, st.dictionaries(IDS, st.sampled_from([0.1, 0.2, 0.3, 1.0]), min_size=1)
)


def test_neighbor_candidates_are_not_exploded_into_rows(either):
    rating_rows = [
        (1, 10, 4.0),
        (1, 11, 3.0),
        (1, 12, 1.0),
        (2, 10, None),
        (None, 11, 5.0),
        (3, None, 5.0),
    ]
    train_df = either.createDataFrame(
        rating_rows, "user_id long, movie_id long, rating double"
    )
    neighbor_rows = [
        (10, 12, 0.5),
        (10, 13, 0.25),
        (11, 13, 0.25),
        (11, 14, 0.5),
        (11, 15, 0.125),
    ]
    neighbors_df = either.createDataFrame(
        neighbor_rows, "movie_id long, neighbor_id long, similarity double"
    )
    recommendations_df = recommend_by_neighbors(train_df, neighbors_df, k=2)
    assert "Generate" not in get_physical_plan(
        recommendations_df
    ) and "Window" not in get_physical_plan(recommendations_df)
    assert collect_sorted_tuples(recommendations_df) == [
        (None, 1, 14, 1, 0.5),
        (None, 2, 13, 1, 0.25),
        (1, 1, 13, 2, 0.5),
        (1, 2, 14, 1, 0.5),
    ]


def test_ranked_lists_are_ordered_by_position_across_partitions(spark):
    entries_df = spark.range(60).selectExpr(
        "id DIV 20 AS user_id", "20 - id % 20 AS pos", "id AS movie_id"
    )
    lists_df = evaluation.collect_ranked_lists(
        entries_df.repartition(3, "movie_id"), spark.range(1, 4).toDF("user_id")
    )
    assert collect_sorted_tuples(lists_df) == [
        *((user, [*range(20 * user + 19, 20 * user - 1, -1)]) for user in range(3)),
        (3, []),
    ]


def test_shuffle_cleanup_session_preserves_caller_config(tight):
    original_conf = tight.conf.getAll
    session = build_shuffle_cleanup_session(tight)
    assert all(
        session.conf.get(key) == str(value) for key, value in TIGHT_LIMITS.items()
    )
    assert tight.conf.getAll == original_conf

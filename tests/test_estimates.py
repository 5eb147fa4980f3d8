"""Test that approximate queries stay within their documented error bounds of the brute-force result."""

from __future__ import annotations

import numpy as np
import pytest

from reelkin.queries import (
    baseline,
    baseline_sql,
    pairs,
    pairs_sql,
    ratings,
    ratings_sql,
    similarity,
    similarity_sql,
)
from tests.support import assert_same_rows, run_sql


@pytest.fixture(
    params=[("spark", "medium_dir"), ("tight", "odd_dir")],
    ids=["generated", "odd-as-if-huge"],
)
def data(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_approx_movie_audience_is_within_tolerance(data):
    exact = run_sql(
        data[1],
        f"""
        SELECT movie_id, rated_year, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
        FROM (SELECT *, unnest(['all', coalesce(year(rated_at)::VARCHAR, 'unknown')]) AS rated_year FROM ratings)
        WHERE {ratings_sql.HAS_BOTH_IDS} GROUP BY ALL
        """,
    )
    estimated = ratings.approx_movie_audience(*data).toArrow()
    assert_same_rows(
        estimated.drop_columns("approx_users"), exact.drop_columns("n_users")
    )
    joined = estimated.to_pandas().merge(exact.to_pandas())
    error = (joined.approx_users - joined.n_users).abs()
    assert (error <= np.maximum(0.05 * joined.n_users, 2)).all()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(data):
    interactions = run_sql(data[1], ratings_sql.INTERACTIONS).to_pandas()
    quantiles = ratings.approx_activity_quantiles(*data).collect()
    assert len(quantiles) == 14
    for side, pct, n, size in quantiles:
        sizes = interactions[f"{side}_id"].value_counts().to_numpy()
        assert n == len(sizes) and size in sizes
        assert (sizes < size).sum() <= n * (pct + 0.1) / 100 + 1
        assert (sizes <= size).sum() >= n * (pct - 0.1) / 100 - 1


def test_approx_jaccard_is_within_tolerance_and_exact_for_short_or_identical_histories(
    data,
):
    exact = (
        run_sql(data[1], pairs_sql.PAIR_JACCARD)
        .to_pandas()
        .query("n_movies1 > 0 and n_movies2 > 0")
    )
    joined = (
        pairs.approx_pair_jaccard(*data)
        .toPandas()
        .merge(exact, how="outer", validate="1:1")
    )
    error = (joined.estimate - joined.similarity).abs()
    assert error.notna().all() and error.max() <= 0.15 and error.mean() <= 0.01
    assert (
        error[
            (joined.n_movies1 < 128) & (joined.n_movies2 < 128)
            | (joined.similarity == 1)
        ]
        == 0
    ).all()


def test_approx_neighbors_have_exact_similarities_and_high_recall(data):
    exact = run_sql(
        data[1],
        f"""
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id) AS true_pos FROM (
            SELECT unnest([user1, user2]) AS user_id, unnest([user2, user1]) AS neighbor_id, similarity
            FROM ({similarity_sql.OVERLAPPING_ACTIVE_PAIRS}) WHERE 2 * n_shared >= n_union
        )
        """,
    ).to_pandas()
    actual = similarity.approx_user_neighbors(*data).toPandas()
    matched = actual.merge(exact, validate="1:1")
    assert len(matched) == len(actual) and actual.pos.max() <= 10
    assert (matched.true_pos <= 10).sum() >= 0.97 * (exact.true_pos <= 10).sum() > 0
    ordered = actual.sort_values(
        ["user_id", "similarity", "neighbor_id"], ascending=[True, False, True]
    )
    assert (ordered.groupby("user_id").cumcount() + 1 == ordered.pos).all()


def test_bootstrap_interval_is_close_to_normal_approximation(data):
    scores = (
        run_sql(data[1], baseline_sql.JOIN_PREDICTIONS_LABELS)
        .to_pandas()
        .groupby("split")
        .ap
    )
    intervals = baseline.map_confidence_interval(*data).collect()
    assert sorted(row.split for row in intervals) == ["test", "val"]
    for split, n_users, mean_ap, low, high in intervals:
        ap = scores.get_group(split)
        assert (n_users, mean_ap) == (len(ap), pytest.approx(ap.mean()))
        assert low == pytest.approx(mean_ap - 1.96 * ap.sem(), abs=0.5 * ap.sem())
        assert high == pytest.approx(mean_ap + 1.96 * ap.sem(), abs=0.5 * ap.sem())


def test_taste_segments_cover_all_active_users(data):
    segments = similarity.taste_segments(*data).toArrow()
    assert_same_rows(
        segments.select(["user_id", "n_movies"]),
        run_sql(data[1], ratings_sql.FILTER_ACTIVE_USERS),
    )
    groups = segments.to_pandas().groupby("segment_id")
    assert 5 <= len(groups) <= 10
    for segment_id, members in groups:
        assert segment_id == members.user_id.min()
        assert (members.segment_size == len(members)).all() and len(members) <= len(
            segments
        ) / 2
    inter_segment_similarity, intra_segment_similarity = run_sql(
        data[1],
        f"""
        SELECT avg(coalesce(similarity, 0)) FROM segments a JOIN segments b ON a.user_id < b.user_id
        LEFT JOIN ({similarity_sql.OVERLAPPING_ACTIVE_PAIRS}) ON user1 = a.user_id AND user2 = b.user_id
        GROUP BY a.segment_id = b.segment_id ORDER BY a.segment_id = b.segment_id
        """,
        segments=segments,
    )[0].to_pylist()
    assert intra_segment_similarity >= 1.3 * inter_segment_similarity


@pytest.mark.parametrize(
    "query",
    [
        ratings.approx_movie_audience,
        ratings.approx_activity_quantiles,
        pairs.approx_pair_jaccard,
        similarity.approx_user_neighbors,
        similarity.taste_segments,
        baseline.map_confidence_interval,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

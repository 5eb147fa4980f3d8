"""Tests for dataset splits, damped scores and ranking metrics on small, hand-checkable inputs."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F

from reelkin.operators import evaluation, popularity, splits
from reelkin.operators.cleaning import clean_ratings
from reelkin.sources.readers import read_table
from tests import world
from tests.support import get_physical_plan, collect_sorted_tuples


def test_split_boundaries_round_down(spark):
    rows = [(n, movie, 4.0, None) for n in (1, 2, 3, 4, 5, 10) for movie in range(n)]
    split_df = splits.split_ratings(spark.createDataFrame(world.table("ratings", rows)))
    sizes_df = (
        split_df.groupBy("user_id")
        .pivot("split", ["train", "val", "test"])
        .count()
        .fillna(0)
    )
    assert collect_sorted_tuples(sizes_df) == [
        (1, 0, 0, 1),
        (2, 1, 0, 1),
        (3, 1, 1, 1),
        (4, 2, 1, 1),
        (5, 3, 1, 1),
        (10, 6, 2, 2),
    ]


def test_split_is_independent_of_row_order_duplicates_and_other_users(spark, odd_dir):
    ratings_df = read_table(spark, odd_dir, "ratings")
    perturbed_df = (
        ratings_df.union(clean_ratings(ratings_df))
        .filter("user_id > 200")
        .repartition(5)
    )
    assert collect_sorted_tuples(
        splits.split_ratings(perturbed_df)
    ) == collect_sorted_tuples(splits.split_ratings(ratings_df).filter("user_id > 200"))


def test_cleaning_and_splitting_share_one_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        splits.split_ratings(read_table(spark, odd_dir, "ratings"))
    )
    assert plan.count("Exchange") == 1 and "PushedFilters: [IsNotNull(" in plan


@pytest.mark.parametrize("weights", [(1, 1), (0, 0, 0), (3, -1, 1)])
def test_rejects_invalid_split_weights(spark, weights):
    with pytest.raises(ValueError, match="three weights"):
        splits.label_splits(spark.range(0), weights)


def test_damping_shifts_ranking_from_mean_rating_to_rating_sum(spark):
    rows = [(1, 5.0, 1), (2, 16.0, 4), (3, 20.0, 10)]
    stats_df = spark.createDataFrame(rows, ["movie_id", "rating_sum", "rating_count"])
    for beta, expected_order in ((0, [1, 2, 3]), (1, [2, 1, 3]), (90_000, [3, 2, 1])):
        ranking_df = popularity.top_movies(popularity.add_damped_scores(stats_df, beta))
        assert collect_sorted_tuples(ranking_df, "pos", "movie_id") == list(
            enumerate(expected_order, 1)
        )
    with pytest.raises(ValueError, match="below zero"):
        popularity.add_damped_scores(stats_df, -1)


def test_metrics_match_spark_ranking_evaluator(spark):
    rng = random.Random(3)
    user_rows = [
        (
            user,
            *(rng.sample(range(40), rng.randint(1, max_size)) for max_size in (10, 24)),
        )
        for user in range(30)
    ]
    users_df = spark.createDataFrame(
        user_rows, "user_id long, matches array<long>, liked array<long>"
    )
    liked_df = users_df.selectExpr(
        "user_id", "explode(liked) AS movie_id", "3D AS rating", "'val' AS split"
    )
    entries_df = users_df.selectExpr(
        "user_id", "posexplode(matches) AS (pos, movie_id)"
    ).withColumn("pos", F.col("pos") + 1)
    outcomes_df = evaluation.compute_personalized_outcomes(
        evaluation.collect_ranked_lists(entries_df, users_df), liked_df
    )
    evaluator_input_df = users_df.select(
        *(F.col(name).cast("array<double>") for name in ("matches", "liked"))
    )
    expected = [
        RankingEvaluator(
            predictionCol="matches", labelCol="liked", metricName=name, k=10
        ).evaluate(evaluator_input_df)
        for name in (
            "meanAveragePrecision",
            "meanAveragePrecisionAtK",
            "precisionAtK",
            "recallAtK",
            "ndcgAtK",
        )
    ]
    assert list(outcomes_df.agg(*evaluation.mean_metrics(10)).first()) == pytest.approx(
        expected
    )


def test_deduplication_handles_extreme_timestamps(spark):
    timestamps = [
        None,
        -(2**63),
        -(2**59) - 1,
        -(2**59),
        -(2**59) + 1,
        0,
        2**59 - 1,
        2**59,
        17 * 10**17,
        2**63 - 1,
    ]
    timestamp_pairs = list(combinations_with_replacement(timestamps, 2))
    rows = [
        (movie, *row)
        for movie, (older, newer) in enumerate(timestamp_pairs)
        for row in ((4.5, older), (1.5, newer))
    ]
    ratings_df = spark.createDataFrame(
        rows, "movie_id long, rating double, micros long"
    )
    cleaned_df = clean_ratings(
        ratings_df.withColumns(
            {"user_id": F.lit(1), "rated_at": F.timestamp_micros("micros")}
        )
    )
    expected = [
        (movie, 4.5 if older == newer else 1.5, newer)
        for movie, (older, newer) in enumerate(timestamp_pairs)
    ]
    assert (
        collect_sorted_tuples(
            cleaned_df.select("movie_id", "rating", F.unix_micros("rated_at"))
        )
        == expected
    )
    assert "SortAggregate" not in get_physical_plan(cleaned_df)


def test_tune_beta_breaks_ties_by_smallest_value_unless_first_wins_is_set(spark):
    split_df = spark.createDataFrame(
        [(1, 1, 4.0, "train"), (2, 1, 4.0, "val")],
        ["user_id", "movie_id", "rating", "split"],
    )
    assert collect_sorted_tuples(
        popularity.tune_beta(split_df, [100, 0, 10]).filter("best"), "beta"
    ) == [(0,)]
    assert collect_sorted_tuples(
        popularity.tune_beta(split_df, [100, 0, 10], first_wins=True).filter("best"),
        "beta",
    ) == [(100,)]

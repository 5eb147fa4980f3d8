"""Per-user train, validation and test splits of the cleaned ratings.

Splitting starts from the raw ratings so that cleaning and ranking share one shuffle by user. A user too large
for one task is sorted across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.defaults import SPLIT_SEED, SPLIT_WEIGHTS, SPLITS
from reelkin.functions.hashing import shuffle_key
from reelkin.functions.ratings import is_relevant
from reelkin.functions.sets import div
from reelkin.operators.cleaning import clean_ratings
from reelkin.operators.ranking import SkewAwareGroups
from reelkin.operators.reports import explode_values, group_by_grid, total
from reelkin.operators.skew import lookup_join

_RATING_COLUMNS = ["user_id", "movie_id", "rating"]


def _group_clean_ratings_by_user(
    ratings: DataFrame, replication_factor: int = 1
) -> SkewAwareGroups:
    return SkewAwareGroups.of(ratings, ["user_id"], replication_factor).transform(
        clean_ratings
    )


def _rank_randomly_per_seed(ratings: DataFrame, seeds: Sequence[int]) -> DataFrame:
    def add_random_sort_key(cleaned_ratings: DataFrame) -> DataFrame:
        seeded = cleaned_ratings.select(
            *_RATING_COLUMNS, explode_values(seeds).alias("seed")
        )
        return seeded.withColumn(
            "draw", shuffle_key(F.col("seed"), "user_id", "movie_id")
        )

    ranked = (
        _group_clean_ratings_by_user(ratings, len(seeds))
        .transform(add_random_sort_key)
        .numbered(["user_id", "seed"], ["draw", "movie_id"])
    )
    return ranked.select(
        "seed", *_RATING_COLUMNS, "row_num", F.col("group_size").alias("user_count")
    )


def rank_randomly(ratings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Rank each user's cleaned ratings in seeded random order, adding ``row_num`` and the total ``user_count``."""
    return _rank_randomly_per_seed(ratings, [seed]).drop("seed")


def rank_by_time(ratings: DataFrame) -> DataFrame:
    """Like ``rank_randomly``, but oldest first. Null timestamps sort first, and ties go to the lower movie ID."""
    ranked = _group_clean_ratings_by_user(ratings).numbered(
        ["user_id"], ["rated_at", "movie_id"]
    )
    return ranked.select(
        *_RATING_COLUMNS, "row_num", F.col("group_size").alias("user_count")
    )


def attach_user_counts(ratings: DataFrame) -> DataFrame:
    """Return the cleaned ratings with each user's rating count as ``user_count``.

    Hot users are counted separately, so their rows stay distributed across partitions.
    """
    user_groups = _group_clean_ratings_by_user(ratings)
    with_counts = user_groups.ordinary.withColumn(
        "user_count", F.count("*").over(Window.partitionBy("user_id"))
    )
    if user_groups.hot is not None:
        hot_user_counts = user_groups.hot.groupBy("user_id").agg(
            F.count("*").alias("user_count")
        )
        with_counts = with_counts.unionByName(
            lookup_join(user_groups.hot, hot_user_counts, ["user_id"])
        )
    return with_counts.select(*_RATING_COLUMNS, "user_count")


def label_splits(
    ranked: DataFrame, weights: Sequence[int] = SPLIT_WEIGHTS
) -> DataFrame:
    """Add ``split`` using integer weights. Both boundaries round down, so a user's only rating goes to test."""
    if len(weights) != len(SPLITS) or min(weights) < 0 or not sum(weights):
        raise ValueError("Give three weights that are not negative and not all zero.")
    row_num = F.col("row_num")
    user_count = F.col("user_count")
    label = (
        F.when(row_num <= div(user_count * weights[0], sum(weights)), "train")
        .when(
            row_num <= div(user_count * (weights[0] + weights[1]), sum(weights)), "val"
        )
        .otherwise("test")
    )
    return ranked.withColumn("split", label)


def split_ratings(
    ratings: DataFrame, weights: Sequence[int] = SPLIT_WEIGHTS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split ratings randomly with exact per-user proportions, independent of row order and partitioning."""
    return label_splits(rank_randomly(ratings, seed), weights)


def split_by_seeds(
    ratings: DataFrame, seeds: Sequence[int], weights: Sequence[int] = SPLIT_WEIGHTS
) -> DataFrame:
    """Compute ``split_ratings`` for each ``seed``, replicating the ratings only after the shuffle."""
    return label_splits(_rank_randomly_per_seed(ratings, seeds), weights)


def split_by_time(
    ratings: DataFrame, weights: Sequence[int] = SPLIT_WEIGHTS
) -> DataFrame:
    """Split ratings chronologically, so a user's later ratings are never used to predict their earlier ones."""
    return label_splits(rank_by_time(ratings), weights)


def select_split(splits: DataFrame, split_name: str) -> DataFrame:
    """Return the named split as ``user_id, movie_id, rating``."""
    return splits.filter(F.col("split") == split_name).select(*_RATING_COLUMNS)


def split_counts(splits: DataFrame) -> DataFrame:
    """Count ratings, users and movies per split, along with the cold-start users and movies absent from train."""
    stacked_ids = F.stack(
        F.lit(2), F.lit("users"), "user_id", F.lit("movies"), "movie_id"
    ).alias("side", "id")

    def count_for_split(split_name: str):
        in_split = F.col("split") == split_name
        return F.struct(
            F.lit(split_name).alias("split"),
            F.count_if(in_split).alias("n"),
            F.count_if(in_split & is_relevant()).alias("relevant"),
        )

    entities = (
        splits.select(stacked_ids, "split", "rating")
        .groupBy("side", "id")
        .agg(
            F.array(*map(count_for_split, SPLITS)).alias("tallies"),
            F.bool_and(F.col("split") != "train").alias("is_cold"),
        )
    )
    nonzero_counts = entities.select("side", "is_cold", F.inline("tallies")).filter(
        F.col("n") > 0
    )
    is_user = F.col("side") == "users"
    is_movie = F.col("side") == "movies"
    return group_by_grid(nonzero_counts, split=SPLITS).agg(
        total(F.when(is_user, F.col("n"))).alias("n_ratings"),
        total(F.when(is_user, F.col("relevant"))).alias("n_relevant"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(is_movie).alias("n_movies"),
        F.count_if(is_user & F.col("is_cold")).alias("n_cold_users"),
        F.count_if(is_movie & F.col("is_cold")).alias("n_cold_movies"),
    )

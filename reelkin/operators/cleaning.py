"""Validation and deduplication of the raw ratings log into one rating per user and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.ratings import has_ids, has_valid_rating, latest_rating


def interactions(ratings: DataFrame) -> DataFrame:
    """Return the non-null ``user_id, movie_id`` pairs, regardless of rating. Duplicates are kept."""
    return ratings.filter(has_ids()).select("user_id", "movie_id")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with both ids and a valid half-star rating. Duplicates are kept."""
    return ratings.filter(has_ids() & has_valid_rating())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the invalid rows, each with the first rejection ``reason`` that applies."""
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("movie_id").isNull(), "null_movie")
        .when(F.col("rating").isNull(), "null_rating")
        .otherwise("invalid_rating")
    )
    return ratings.filter(~(has_ids() & has_valid_rating())).withColumn(
        "reason", reason
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid row per user and movie. Null timestamps count as oldest; ties go to the higher rating."""
    latest = (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(latest_rating().alias("latest"))
    )
    return latest.select("user_id", "movie_id", "latest.*")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row per user and movie, with its row count ``n_rows`` and its latest valid ``rating``, if any."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n_rows"), latest_rating()["rating"].alias("rating")
    )

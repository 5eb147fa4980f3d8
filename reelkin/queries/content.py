"""Queries for movie tag features and content-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import content
from reelkin.sources.readers import read_table


def movie_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build TF-IDF movie features from users' free-text tags."""
    return content.tag_features(read_table(spark, data_dir, "movie_tags"))


def cold_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the ten cold-start (unrated) movies most similar in content to those they liked."""
    ratings_df = read_table(spark, data_dir, "ratings")
    return content.recommend_cold_movies(
        ratings_df, read_table(spark, data_dir, "movie_genome")
    )

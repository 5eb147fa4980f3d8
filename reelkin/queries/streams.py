"""Streaming queries that process all available input and return the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.readers import get_table_path
from reelkin.sources.scratch import new_scratch_path
from reelkin.streaming import hits, ingest, ratings, twins


def stream_ingest_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed CSV lines as typed ratings with exactly-once semantics."""
    source_path = get_table_path(data_dir, "rating_lines")
    return ingest.ingest_lines(
        spark, source_path, new_scratch_path(spark, "store"), line_table=True
    )


def stream_merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per user and movie."""
    return ratings.merge_ratings(
        spark,
        get_table_path(data_dir, "rating_changes"),
        new_scratch_path(spark, "store"),
    )


def stream_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by popularity after applying all rating inserts, updates and deletes."""
    input_paths = get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "rating_changes"
    )
    return ratings.top_movies(spark, *input_paths, new_scratch_path(spark, "store"))


def stream_daily_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating activity per movie and day, dropping changes that arrived more than a week late."""
    return ratings.daily_movie_stats(
        spark,
        get_table_path(data_dir, "rating_changes"),
        new_scratch_path(spark, "store"),
    )


def stream_user_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's current bucket in each LSH band."""
    source_path = get_table_path(data_dir, "ratings")
    coefficients_path = get_table_path(data_dir, "hash_coefficients")
    return twins.user_bands(
        spark,
        source_path,
        new_scratch_path(spark, "store"),
        coefficients=coefficients_path,
    )


def stream_twin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs whose current Jaccard similarity is at least 0.9."""
    source_path = get_table_path(data_dir, "ratings")
    coefficients_path = get_table_path(data_dir, "hash_coefficients")
    return twins.twin_pairs(
        spark,
        source_path,
        new_scratch_path(spark, "store"),
        coefficients=coefficients_path,
    )


def stream_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations that the user rated three stars or more within a week of being served."""
    input_paths = get_table_path(data_dir, "ranked_lists"), get_table_path(
        data_dir, "rating_changes"
    )
    return hits.list_hits(spark, *input_paths, new_scratch_path(spark, "store"))

"""Queries that ingest, clean, profile and update the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import cleaning, csv_lines, evaluation, profiling
from reelkin.plans import ingest, refresh
from reelkin.sources import readers
from reelkin.sources.readers import read_table, get_table_path
from reelkin.sources.scratch import new_scratch_path


def ingest_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed CSV lines into a typed ratings table and read it back."""
    return ingest.ingest_csv(
        spark,
        get_table_path(data_dir, "rating_lines"),
        new_scratch_path(spark, "ingest"),
    )


def ratings_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's accepted lines and its rejected lines by reason."""
    return csv_lines.audit_files(read_table(spark, data_dir, "rating_lines"))


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user, movie and rating columns from the raw ratings."""
    return readers.project_ratings(read_table(spark, data_dir, "ratings"))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid rating per user and movie to the cleaned table and read it back."""
    return ingest.clean(
        spark, get_table_path(data_dir, "ratings"), new_scratch_path(spark, "clean")
    )


def filter_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ratings of three stars or more."""
    return evaluation.filter_relevant(
        cleaning.clean_ratings(read_table(spark, data_dir, "ratings"))
    )


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the raw ratings: nulls, invalid values, unknown movies and duplicates."""
    return profiling.build_quality_report(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in the raw ratings."""
    return profiling.select_distinct_users(read_table(spark, data_dir, "ratings"))


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned ratings per user."""
    return profiling.count_ratings_per_user(
        cleaning.clean_ratings(read_table(spark, data_dir, "ratings"))
    )


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated enough distinct movies for the similarity search."""
    return profiling.select_active_users(read_table(spark, data_dir, "ratings"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user counts and rating statistics, for choosing thresholds and detecting constant raters."""
    return profiling.summarize_user_activity(read_table(spark, data_dir, "ratings"))


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's number of distinct raters, per year and overall."""
    return profiling.estimate_audience_by_year(read_table(spark, data_dir, "ratings"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of movies per user and raters per movie."""
    return profiling.estimate_size_quantiles(read_table(spark, data_dir, "ratings"))


def merge_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored ratings and return the result."""
    input_paths = get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "rating_changes"
    )
    return refresh.merge_changes(spark, *input_paths, new_scratch_path(spark, "store"))


def refresh_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's stored statistics before and after applying the change feed."""
    input_paths = get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "rating_changes"
    )
    return refresh.refresh_movie_stats(
        spark, *input_paths, new_scratch_path(spark, "store")
    )

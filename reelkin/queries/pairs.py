"""Queries for Jaccard similarity and rating correlation between user pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import listed_pairs, validation
from reelkin.operators import top_pairs as top
from reelkin.operators.pairs import PAIR_KEYS, SIZED_PAIR_COLUMNS
from reelkin.plans import studies, twins
from reelkin.queries.inputs import band_index
from reelkin.sources import writers
from reelkin.sources.readers import read_scored_pairs, read_table, get_table_path
from reelkin.sources.scratch import new_scratch_path


def _load_pair_overlap(spark: SparkSession, data_dir: str) -> listed_pairs.PairOverlap:
    pairs = read_table(spark, data_dir, "user_pairs")
    return listed_pairs.PairOverlap.of(pairs, read_table(spark, data_dir, "ratings"))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the input pairs, dropping self-pairs and putting the lower user ID first."""
    return listed_pairs.deduplicate_pairs(read_table(spark, data_dir, "user_pairs"))


def pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each input pair's rated movies."""
    return (
        _load_pair_overlap(spark, data_dir)
        .summary()
        .select(*SIZED_PAIR_COLUMNS, "n_shared", "similarity")
    )


def approx_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input pair's Jaccard similarity from a sketch of at most 128 values per user."""
    pairs = read_table(spark, data_dir, "user_pairs")
    return listed_pairs.estimate_jaccard(pairs, read_table(spark, data_dir, "ratings"))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 input pairs by Jaccard similarity."""
    return top.select_top_pairs(
        pair_jaccard(spark, data_dir).select(*PAIR_KEYS, "similarity")
    )


def write_pairs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``top_pairs`` to a single CSV file with a header and read it back."""
    path = new_scratch_path(spark, "pairs")
    writers.write_pairs_csv(top_pairs(spark, data_dir), path)
    return read_scored_pairs(spark, path)


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both users' cleaned ratings for every co-rated movie of each input pair."""
    return _load_pair_overlap(spark, data_dir).co_ratings()


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input pair's Pearson correlation over co-rated movies, dropping pairs where it is undefined."""
    return validation.select_defined_correlations(
        _load_pair_overlap(spark, data_dir).summary()
    )


def mean_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean correlation across all input pairs."""
    return validation.compute_mean_correlation(
        _load_pair_overlap(spark, data_dir).summary()
    )


def cohort_mean_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean correlation of the input pairs per cohort."""
    return twins.cohort_correlation(
        spark,
        get_table_path(data_dir, "ratings"),
        get_table_path(data_dir, "user_pairs"),
    )


def correlation_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating correlation of the input pairs per Jaccard similarity bin."""
    return validation.compute_correlation_by_similarity(
        _load_pair_overlap(spark, data_dir).summary()
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 users, drawn from all users."""
    return validation.sample_users(read_table(spark, data_dir, "ratings"))


def random_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic control group of 100 random pairs in which no user appears twice."""
    return validation.sample_random_pairs(read_table(spark, data_dir, "ratings"))


def validate_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean correlation of the most similar pairs, read back from CSV, with that of random pairs."""
    ratings_path = get_table_path(data_dir, "ratings")
    output_path = new_scratch_path(spark, "pairs")
    twins.similar_users(
        spark,
        ratings_path,
        output_path,
        coefficients=get_table_path(data_dir, "hash_coefficients"),
        skip_counts=True,
    )
    return twins.validate_similarity(
        spark, ratings_path, twins.get_pairs_folder(output_path)
    )


def twin_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the correlations of the most similar pairs versus all active users paired at random."""
    index = band_index(spark, data_dir)
    similar_pairs = top.find_most_similar_pairs(index)
    control_pairs = validation.pair_all_users(index.histories.members)
    return validation.run_welch_test(
        similar_pairs, control_pairs, read_table(spark, data_dir, "ratings")
    )


def twin_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top pairs with random pairs, using the widest LSH bands with 95% recall of high-similarity pairs."""
    ratings_path = get_table_path(data_dir, "ratings")
    coefficients_path = get_table_path(data_dir, "hash_coefficients")
    return studies.twin_study(
        spark,
        ratings_path,
        new_scratch_path(spark, "study"),
        coefficients=coefficients_path,
    )

"""Queries for user and movie similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import HIGH_SIMILARITY
from reelkin.functions.sets import union_size
from reelkin.operators import (
    histories,
    lsh,
    minhash,
    neighbors,
    search_reports,
    segments,
    set_join,
)
from reelkin.operators import similar_movies as audiences
from reelkin.operators.histories import UserHistories
from reelkin.operators.pairs import PAIR_KEYS
from reelkin.operators.top_pairs import count_candidates
from reelkin.plans import recommenders, refresh, twins
from reelkin.queries.inputs import band_index, hash_family, saved_splits
from reelkin.sources.readers import read_table, get_table_path
from reelkin.sources.scratch import new_scratch_path


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 LSH candidate pairs by Jaccard similarity and write them to CSV."""
    ratings_path = get_table_path(data_dir, "ratings")
    coefficients_path = get_table_path(data_dir, "hash_coefficients")
    pairs = twins.similar_users(
        spark,
        ratings_path,
        new_scratch_path(spark, "pairs"),
        coefficients=coefficients_path,
    )
    return pairs.select("pos", *PAIR_KEYS, "similarity")


def similar_users_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``similar_users`` at minimums of 40 and 100 movies per user, reusing one LSH index."""
    ratings_path = get_table_path(data_dir, "ratings")
    coefficients_path = get_table_path(data_dir, "hash_coefficients")
    return twins.similar_users_by_threshold(
        spark,
        ratings_path,
        new_scratch_path(spark, "pairs"),
        coefficients=coefficients_path,
    )


def refresh_twin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and label each candidate pair as added, removed, changed or the same."""
    input_paths = get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "rating_changes"
    )
    coefficients_path = get_table_path(data_dir, "hash_coefficients")
    return refresh.refresh_twin_pairs(
        spark,
        *input_paths,
        new_scratch_path(spark, "store"),
        coefficients=coefficients_path,
    )


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's set of rated movies, with no activity threshold."""
    return histories.collect_movie_sets(
        read_table(spark, data_dir, "ratings"), min_movies=1
    )


def user_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each active user's set of rated movies."""
    return histories.collect_movie_sets(read_table(spark, data_dir, "ratings"))


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active user's MinHash value for each hash function."""
    history_chunks = histories.build_history_chunks(
        read_table(spark, data_dir, "ratings")
    )
    return minhash.compute_signatures(history_chunks, hash_family(spark, data_dir))


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's bucket in each LSH band."""
    buckets = lsh.user_buckets(
        read_table(spark, data_dir, "ratings"), hash_family(spark, data_dir)
    )
    return buckets.select("user_id", *lsh.BUCKET_KEYS, "n_movies")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each LSH bucket, for diagnosing skew."""
    return lsh.compute_bucket_sizes(lsh_bands(spark, data_dir))


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs that share an LSH bucket, with their exact Jaccard similarity."""
    return (
        band_index(spark, data_dir)
        .candidate_pairs()
        .select(*PAIR_KEYS, "n_bands", "n_shared", "similarity")
    )


def lsh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active users, candidate pairs and bucket collisions across all bands."""
    return count_candidates(band_index(spark, data_dir))


def lsh_banding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate and high-similarity pairs for bands of 8, 16 and 32 hashes."""
    return search_reports.sweep_band_widths(
        read_table(spark, data_dir, "ratings"), hash_family(spark, data_dir)
    )


def lsh_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LSH recall against the exact similar pairs, per similarity bin."""
    return search_reports.build_recall_report(band_index(spark, data_dir))


def similar_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of active users with a Jaccard similarity of at least 0.8, including those LSH misses."""
    active_histories = UserHistories.of(read_table(spark, data_dir, "ratings"))
    pairs = active_histories.expand(
        set_join.find_similar_pairs(active_histories, HIGH_SIMILARITY)
    )
    return pairs.select(
        *PAIR_KEYS, "n_shared", union_size().alias("n_union"), "similarity"
    )


def approx_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active user's ten nearest neighbors with a similarity of at least 0.5; a few may be missed."""
    return neighbors.find_nearest_users(
        UserHistories.of(read_table(spark, data_dir, "ratings"))
    )


def identical_history_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users who rated exactly the same movies, which indicates duplicate or bot accounts."""
    return histories.find_identical_history_groups(
        read_table(spark, data_dir, "ratings")
    )


def twin_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies that a user has not rated and that their LSH candidates liked."""
    return neighbors.twin_recommendations(
        band_index(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def twin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by near-duplicate histories."""
    return segments.twin_segments(band_index(spark, data_dir))


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all active users into at most ten segments with similar preferences."""
    return segments.cluster_users_by_taste(read_table(spark, data_dir, "ratings"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each frequently rated movie's ten nearest neighbors by Jaccard similarity of their raters."""
    return audiences.find_similar_movies(read_table(spark, data_dir, "ratings"))


def merge_twin_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each connected component of near-duplicate accounts into one user and return the cleaned ratings."""
    ratings_path = get_table_path(data_dir, "ratings")
    coefficients_path = get_table_path(data_dir, "hash_coefficients")
    return twins.merge_twin_accounts(
        spark,
        ratings_path,
        new_scratch_path(spark, "merged"),
        coefficients=coefficients_path,
    )


def movie_neighbor_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 100 unseen movies per user with item-based collaborative filtering on the train split."""
    return recommenders.movie_neighbor_recommender(
        spark, saved_splits(spark, data_dir), new_scratch_path(spark, "lists")
    )

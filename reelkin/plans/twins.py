"""Jobs that find the most similar users, validate their rating correlation, and merge near-duplicate accounts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import (
    ACTIVITY_THRESHOLDS,
    ROWS_PER_BAND,
    NUM_BANDS,
    MIN_MOVIES,
    SIMILARITY_SEED,
    NUM_TOP_PAIRS,
    NEAR_DUPLICATE_SIMILARITY,
)
from reelkin.operators import segments, validation
from reelkin.operators.cleaning import clean_ratings
from reelkin.operators.lsh import BandIndex
from reelkin.operators.minhash import HashFamily
from reelkin.operators.reports import total
from reelkin.operators.top_pairs import count_candidates, find_most_similar_pairs
from reelkin.plans.reporting import report
from reelkin.sources import files, readers, schemas
from reelkin.sources.scratch import materialize
from reelkin.sources.writers import write_pairs_csv, write_table

log = logging.getLogger(__name__)


def load_hash_family(
    spark: SparkSession,
    coefficients: str | None,
    bands: int = NUM_BANDS,
    band_width: int = ROWS_PER_BAND,
    seed: int = SIMILARITY_SEED,
) -> HashFamily:
    """Load the hash family from a coefficients table, or generate it from the seed if no table is given."""
    if coefficients is None:
        return HashFamily.seeded(seed, bands, band_width)
    if (bands, band_width, seed) != (NUM_BANDS, ROWS_PER_BAND, SIMILARITY_SEED):
        raise ValueError(
            "Give either a table of coefficients, or bands, their width and a seed."
        )
    return HashFamily.from_table(
        readers.read_parquet(spark, coefficients, schemas.HASH_COEFFICIENTS)
    )


def similar_users(
    spark: SparkSession,
    ratings: str,
    output: str,
    min_movies: int = MIN_MOVIES,
    n_pairs: int = NUM_TOP_PAIRS,
    bands: int = NUM_BANDS,
    band_width: int = ROWS_PER_BAND,
    seed: int = SIMILARITY_SEED,
    coefficients: str | None = None,
    skip_counts: bool = False,
) -> DataFrame:
    """Find and save the pairs of active users with the most similar movie sets.

    The pairs are written to a single CSV file with a header row in ``<output>/similar_users``.
    """
    hash_family = load_hash_family(spark, coefficients, bands, band_width, seed)
    index = BandIndex.of(readers.read_ratings(spark, ratings), hash_family, min_movies)
    if not skip_counts:
        log.info(
            "%d active users, %d candidate pairs, %d band collisions",
            *count_candidates(index).first(),
        )
    return _write_top_pairs(
        find_most_similar_pairs(index, n_pairs), get_pairs_folder(output)
    )


def get_pairs_folder(output: str) -> str:
    """Return the directory where ``similar_users`` writes its CSV file."""
    return files.join(output, "similar_users")


def similar_users_by_threshold(
    spark: SparkSession,
    ratings: str,
    output: str,
    thresholds: Sequence[int] = ACTIVITY_THRESHOLDS,
    n_pairs: int = NUM_TOP_PAIRS,
    bands: int = NUM_BANDS,
    band_width: int = ROWS_PER_BAND,
    seed: int = SIMILARITY_SEED,
    coefficients: str | None = None,
) -> DataFrame:
    """Write the top user pairs for each activity threshold to ``<output>/min_movies_<n>``, hashing only once."""
    min_threshold = min(thresholds)
    hash_family = load_hash_family(spark, coefficients, bands, band_width, seed)
    index = BandIndex.of(
        readers.read_ratings(spark, ratings), hash_family, min_threshold
    )

    def write_for_threshold(min_movies: int) -> DataFrame:
        top_pairs_df = find_most_similar_pairs(
            index if min_movies == min_threshold else index.at_least(min_movies),
            n_pairs,
        )
        pairs_df = _write_top_pairs(
            top_pairs_df, files.join(output, f"min_movies_{min_movies}")
        )
        return pairs_df.select(F.lit(min_movies).cast("long").alias("min_movies"), "*")

    return reduce(
        DataFrame.unionByName, map(write_for_threshold, sorted(set(thresholds)))
    )


def _write_top_pairs(top_pairs_df: DataFrame, path: str) -> DataFrame:
    pairs_df = materialize(top_pairs_df)
    write_pairs_csv(pairs_df, path)
    return pairs_df


def validate_similarity(
    spark: SparkSession,
    ratings: str,
    pairs: str,
    seed: int = SIMILARITY_SEED,
    n_random: int = NUM_TOP_PAIRS,
) -> DataFrame:
    """Compare the mean rating correlation of saved similar pairs with that of random pairs."""
    similar_pairs_df = readers.read_scored_pairs(spark, pairs)
    cohorts_df = validation.compare_with_random(
        similar_pairs_df, readers.read_ratings(spark, ratings), n_random, seed
    )
    return report(log, "Rating correlation", cohorts_df)


def cohort_correlation(spark: SparkSession, ratings: str, pairs: str) -> DataFrame:
    """Compute the mean rating correlation per cohort from a CSV file or table of ``user1, user2, cohort``."""
    pairs_df = readers.read_user_pairs(spark, pairs)
    ratings_df = readers.read_ratings(spark, ratings)
    return validation.compute_mean_correlation(
        validation.compute_cohort_correlations(pairs_df, ratings_df), "cohort"
    )


def merge_twin_accounts(
    spark: SparkSession,
    ratings: str,
    output: str,
    min_similarity: float = NEAR_DUPLICATE_SIMILARITY,
    min_movies: int = MIN_MOVIES,
    coefficients: str | None = None,
) -> DataFrame:
    """Deduplicate accounts by merging each connected component of near-duplicates into its lowest user ID.

    Writes the cleaned, merged ratings to ``<output>/merged_ratings`` and the account-to-owner mapping to ``<output>/owners``.
    """
    ratings_df = readers.read_ratings(spark, ratings)
    segments_df = segments.twin_segments(
        BandIndex.of(ratings_df, load_hash_family(spark, coefficients), min_movies),
        min_similarity,
    )
    owners_df = write_table(
        segments_df.select("user_id", F.col("segment_id").alias("owner_id")),
        files.join(output, "owners"),
    )
    merged_df = write_table(
        segments.merge_accounts(clean_ratings(ratings_df), owners_df),
        files.join(output, "merged_ratings"),
    )
    n_duplicate_ratings = merged_df.agg(total(F.col("n_accounts") - 1)).first()[0]
    log.info(
        "Merged away %d accounts and %d ratings",
        owners_df.filter("user_id != owner_id").count(),
        n_duplicate_ratings,
    )
    return merged_df

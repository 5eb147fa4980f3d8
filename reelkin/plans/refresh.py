"""Jobs that incrementally apply a batch of rating changes to a store.

The first run initializes the store from ``ratings``; later runs ignore that argument. Applying a batch is
idempotent, and an interrupted run leaves each table at either its previous or its new version.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import BETA, MIN_MOVIES
from reelkin.operators.cleaning import clean_ratings
from reelkin.operators.pairs import PAIR_KEYS
from reelkin.operators.popularity import add_damped_scores
from reelkin.plans.stores import RatingStore, TwinStore
from reelkin.plans.twins import load_hash_family
from reelkin.sources import readers, schemas


def open_store(spark: SparkSession, store: str, ratings: str) -> RatingStore:
    """Open the rating store at the given path, initializing it from the cleaned ratings if it is new."""
    rating_store = RatingStore(spark, store)
    if rating_store.ratings.version < 0:
        rating_store.start_from(clean_ratings(readers.read_ratings(spark, ratings)))
    return rating_store


def _apply_changes(spark: SparkSession, rating_store: RatingStore, changes: str) -> int:
    """Apply the changes at the given path and return the previous version number."""
    previous_version = rating_store.ratings.version
    rating_store.apply(
        previous_version + 1,
        readers.read_parquet(spark, changes, schemas.RATING_CHANGES),
    )
    return previous_version


def merge_changes(
    spark: SparkSession, ratings: str, changes: str, store: str
) -> DataFrame:
    """Merge inserts, updates and deletes into the ratings table and return the current ratings."""
    rating_store = open_store(spark, store, ratings)
    _apply_changes(spark, rating_store, changes)
    return rating_store.current()


def refresh_movie_stats(
    spark: SparkSession, ratings: str, changes: str, store: str, beta: int = BETA
) -> DataFrame:
    """Update the stored popularity statistics and return each movie's values before and after the batch."""
    rating_store = open_store(spark, store, ratings)
    rating_store.refresh_stats()
    previous_version = _apply_changes(spark, rating_store, changes)
    rating_store.refresh_stats()
    old_stats_df = rating_store.stats.read(previous_version).toDF(
        "movie_id", "old_sum", "old_count"
    )
    joined_df = (
        rating_store.stats.read()
        .join(old_stats_df, "movie_id", "left")
        .fillna(0)
        .filter("old_count > 0 OR rating_count > 0")
    )
    return add_damped_scores(
        joined_df.select(
            "movie_id", "old_count", "old_sum", "rating_count", "rating_sum"
        ),
        beta,
    )


def refresh_twin_pairs(
    spark: SparkSession,
    ratings: str,
    changes: str,
    store: str,
    min_movies: int = MIN_MOVIES,
    coefficients: str | None = None,
) -> DataFrame:
    """Update the stored LSH band index and candidate pairs, and return each pair with its change status."""
    rating_store = open_store(spark, store, ratings)
    twin_store = TwinStore(
        spark, store, load_hash_family(spark, coefficients), min_movies
    )
    _sync_twin_store(twin_store, rating_store)
    previous_version = _apply_changes(spark, rating_store, changes)
    _sync_twin_store(twin_store, rating_store)
    old_sim = F.col("old_similarity")
    new_sim = F.col("new_similarity")
    status = (
        F.when(old_sim.isNull(), "added")
        .when(new_sim.isNull(), "removed")
        .when(old_sim == new_sim, "same")
        .otherwise("changed")
    )
    old_pairs_df = twin_store.pairs.read(previous_version).toDF(
        *PAIR_KEYS, "old_similarity"
    )
    return old_pairs_df.join(
        twin_store.pairs.read().toDF(*PAIR_KEYS, "new_similarity"), PAIR_KEYS, "full"
    ).withColumn("status", status)


def _sync_twin_store(twin_store: TwinStore, rating_store: RatingStore) -> None:
    latest_version = rating_store.ratings.version
    if twin_store.pairs.version < 0:
        twin_store.build(latest_version, rating_store.current(latest_version))
    for version in range(twin_store.pairs.version + 1, latest_version + 1):
        # Updating a rating's value does not change the user's movie set, so only inserts and deletes matter.
        is_insert_or_delete = (
            F.col("rating").isNull() != F.col("previous_rating").isNull()
        )
        load_ratings = partial(rating_store.current, version)
        affected = twin_store.load_touched(
            version,
            rating_store.ratings.written_in(version).filter(is_insert_or_delete),
            load_ratings,
        )
        twin_store.update_buckets(version, affected)
        twin_store.update_pairs(version, affected, load_ratings)

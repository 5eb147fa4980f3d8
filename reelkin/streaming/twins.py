"""Streaming jobs that incrementally update the similarity index as ratings arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import MIN_MOVIES, NEAR_DUPLICATE_SIMILARITY
from reelkin.operators.cleaning import interactions
from reelkin.plans.stores import TwinStore, append_new_rows, make_table_opener
from reelkin.plans.twins import load_hash_family
from reelkin.sources.schemas import LONG, RATINGS, build_schema
from reelkin.sources.versioned import VersionedTable
from reelkin.streaming.runner import TriggerConfig, read_parquet_stream, run_batches


def _open_history_table(spark: SparkSession, store: str) -> VersionedTable:
    """Open the table of distinct (user, movie) pairs seen so far.

    Storing one row per pair avoids collecting a user's entire history into a single value.
    """
    return make_table_opener(spark, store)(
        "interactions",
        build_schema(user_id=LONG, movie_id=LONG),
        sharded_by=["user_id"],
    )


def user_bands(
    spark: SparkSession,
    ratings: str,
    store: str,
    min_movies: int = MIN_MOVIES,
    coefficients: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain LSH band buckets for active users. Each micro-batch rehashes only users with new movies."""
    history_table = _open_history_table(spark, store)
    twin_store = TwinStore(
        spark, store, load_hash_family(spark, coefficients), min_movies
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = append_new_rows(history_table, batch_id, interactions(batch_df))
        twin_store.update_buckets(
            batch_id,
            twin_store.load_touched(
                batch_id, new_df, partial(history_table.read, batch_id)
            ),
        )

    run_batches(
        read_parquet_stream(spark, ratings, RATINGS, pace), process_batch, store, pace
    )
    return twin_store.buckets.read()


def twin_pairs(
    spark: SparkSession,
    ratings: str,
    store: str,
    min_similarity: float = NEAR_DUPLICATE_SIMILARITY,
    min_movies: int = MIN_MOVIES,
    coefficients: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain pairs of near-duplicate accounts, removing those that fall below ``min_similarity``."""
    history_table = _open_history_table(spark, store)
    twin_store = TwinStore(
        spark, store, load_hash_family(spark, coefficients), min_movies, min_similarity
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = append_new_rows(history_table, batch_id, interactions(batch_df))
        if batch_id == 0:
            twin_store.build(batch_id, new_df)
            return
        affected_users = twin_store.load_touched(
            batch_id, new_df, partial(history_table.read, batch_id)
        )
        twin_store.update_buckets(batch_id, affected_users)
        twin_store.update_pairs(
            batch_id, affected_users, partial(history_table.read, batch_id)
        )

    run_batches(
        read_parquet_stream(spark, ratings, RATINGS, pace), process_batch, store, pace
    )
    return twin_store.pairs.read()

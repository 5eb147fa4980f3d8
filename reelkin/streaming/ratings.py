"""Streaming jobs that consume the ratings change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from reelkin.defaults import BETA, NUM_RECOMMENDATIONS, HOURS_PER_WEEK
from reelkin.operators import changes as feed
from reelkin.operators import popularity
from reelkin.plans.refresh import open_store
from reelkin.plans.stores import (
    RatingStore,
    increment_totals,
    append_new_rows,
    pin_parameters,
    make_table_opener,
)
from reelkin.sources.schemas import DOUBLE, LONG, RATING_CHANGES, build_schema
from reelkin.sources.scratch import materialize
from reelkin.streaming.runner import TriggerConfig, read_parquet_stream, run_batches

TOP_MOVIES_SCHEMA = build_schema(
    pos=LONG, movie_id=LONG, rating_count=LONG, score=DOUBLE
)
DAILY_TOTALS_SCHEMA = build_schema(
    change_day=DateType(),
    movie_id=LONG,
    n_upserts=LONG,
    n_deletes=LONG,
    rating_sum=DOUBLE,
)


def merge_ratings(
    spark: SparkSession, changes: str, store: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert the latest change per user and movie into the rating store, keeping deletes as tombstones."""
    rating_store = RatingStore(spark, store)
    stream_df = read_parquet_stream(spark, changes, RATING_CHANGES, pace)
    run_batches(
        stream_df,
        lambda batch_df, batch_id: rating_store.apply(batch_id, batch_df),
        store,
        pace,
    )
    return rating_store.ratings.read().selectExpr(
        *feed.RATING_KEY,
        "rating",
        "rating IS NULL AS deleted",
        "rated_at AS changed_at",
        "change_id",
    )


def top_movies(
    spark: SparkSession,
    ratings: str,
    changes: str,
    store: str,
    beta: int = BETA,
    k: int = NUM_RECOMMENDATIONS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Bootstrap from the cleaned ratings, then publish the top ``k`` movies by popularity after each micro-batch."""
    rating_store = open_store(spark, store, ratings)
    top_movies_table = make_table_opener(spark, store)("top_movies", TOP_MOVIES_SCHEMA)

    def publish(version: int) -> None:
        rating_store.refresh_stats()
        stats_df = rating_store.stats.read(version).filter(F.col("rating_count") > 0)
        top_movies_table.replace(
            version,
            popularity.top_movies(popularity.add_damped_scores(stats_df, beta), k),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rating_store.apply(batch_id + 1, batch_df)
        publish(batch_id + 1)

    if top_movies_table.version < 0:
        publish(0)
    run_batches(
        read_parquet_stream(spark, changes, RATING_CHANGES, pace),
        process_batch,
        store,
        pace,
    )
    return top_movies_table.read()


def daily_movie_stats(
    spark: SparkSession,
    changes: str,
    store: str,
    max_delay_hours: int = HOURS_PER_WEEK,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate deduplicated changes by UTC day and movie, routing late ones to ``<store>/too_late``.

    Lateness is derived from each change's own timestamps, so the result does not depend on processing time.
    """
    open_table = make_table_opener(spark, store)
    group_keys = ["change_day", "movie_id"]
    seen_ids_table = open_table(
        "counted_changes", build_schema(change_id=LONG), sharded_by=["change_id"]
    )
    late_table = open_table("too_late", RATING_CHANGES)
    daily_table = open_table(
        "daily", DAILY_TOTALS_SCHEMA, group_keys, sharded_by=group_keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = materialize(feed.filter_valid_changes(batch_df).distinct())
        new_df = valid_df.join(
            append_new_rows(seen_ids_table, batch_id, valid_df), "change_id", "semi"
        )
        late_table.upsert(batch_id, new_df.filter(~feed.is_on_time(max_delay_hours)))
        increment_totals(
            daily_table,
            batch_id,
            feed.compute_daily_totals(new_df.filter(feed.is_on_time(max_delay_hours))),
        )

    pin_parameters(spark, store, max_delay_hours=max_delay_hours)
    run_batches(
        read_parquet_stream(spark, changes, RATING_CHANGES, pace),
        process_batch,
        store,
        pace,
    )
    return (
        daily_table.read()
        .withColumn("mean_rating", F.try_divide("rating_sum", "n_upserts"))
        .drop("rating_sum")
    )

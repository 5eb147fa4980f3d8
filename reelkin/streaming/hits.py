"""Online evaluation: attribute likes to previously served recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import HOURS_PER_WEEK
from reelkin.operators import changes as feed
from reelkin.operators.served_lists import attribute_first_likes, explode_list_entries
from reelkin.plans.stores import make_key_filter, pin_parameters, make_table_opener
from reelkin.sources.schemas import (
    LONG,
    RANKED_LISTS,
    RATING_CHANGES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from reelkin.sources.scratch import materialize
from reelkin.streaming.runner import TriggerConfig, read_parquet_stream, run_batches

LIKES_SCHEMA = build_schema(user_id=LONG, movie_id=LONG, liked_at=TIMESTAMP)
HITS_SCHEMA = build_schema(
    list_id=LONG,
    pos=LONG,
    user_id=LONG,
    ranker=STRING,
    movie_id=LONG,
    liked_at=TIMESTAMP,
)


def list_hits(
    spark: SparkSession,
    lists: str,
    changes: str,
    store: str,
    wait_hours: int = HOURS_PER_WEEK,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Record a hit when a user likes a movie from a served list within ``wait_hours``, regardless of arrival order.

    Both streams are persisted. Each micro-batch recomputes attribution only for users with new lists or likes,
    and upserts hits that are new or were corrected by a late-arriving like with an earlier event time.
    """
    open_table = make_table_opener(spark, store)
    lists_table = open_table("lists", RANKED_LISTS, sharded_by=["user_id"])
    likes_table = open_table("likes", LIKES_SCHEMA, sharded_by=["user_id"])
    hits_table = open_table(
        "hits", HITS_SCHEMA, ["list_id", "pos"], sharded_by=["user_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lists_table.upsert(
            batch_id, batch_df.dropna(subset=["list_id", "user_id", "served_at"])
        )
        likes_table.upsert(
            batch_id, feed.likes(batch_df.filter(F.col("list_id").isNull()))
        )
        affected_users_df = (
            lists_table.written_in(batch_id)
            .select("user_id")
            .union(likes_table.written_in(batch_id).select("user_id"))
        )
        user_filter = make_key_filter(affected_users_df.distinct())
        likes_df = materialize(likes_table.read(batch_id, user_filter))
        liked_filter = make_key_filter(likes_df.select(*feed.RATING_KEY).distinct())
        entries_df = materialize(
            liked_filter.picks(
                explode_list_entries(lists_table.read(batch_id, user_filter)).drop(
                    "score"
                )
            )
        )
        hits_df = attribute_first_likes(entries_df, likes_df, wait_hours)
        hits_table.upsert(
            batch_id,
            hits_df.join(
                hits_table.read(batch_id - 1, user_filter),
                ["list_id", "pos", "liked_at"],
                "anti",
            ),
        )

    pin_parameters(spark, store, wait_hours=wait_hours)
    stream_df = read_parquet_stream(spark, lists, RANKED_LISTS, pace).unionByName(
        read_parquet_stream(spark, changes, RATING_CHANGES, pace),
        allowMissingColumns=True,
    )
    run_batches(stream_df, process_batch, store, pace)
    return hits_table.read()

"""Processing of the change feed of inserted, updated and deleted ratings.

Delivery is at-least-once and unordered, so the latest change wins. A deleted rating is kept as a
tombstone with a null rating, so that it supersedes any older upsert that arrives late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import HOURS_PER_WEEK
from reelkin.functions.ratings import has_ids, has_valid_rating, is_relevant
from reelkin.functions.times import is_within_hours, utc_date
from reelkin.operators.profiling import select_distinct_users
from reelkin.operators.reports import total
from reelkin.operators.skew import lookup_join

RATING_KEY = ["user_id", "movie_id"]


def _is_change_type(change_type: str) -> Column:
    return F.col("change_type").eqNullSafe(change_type)


def _is_valid_change() -> Column:
    is_valid_operation = _is_change_type("delete") | (
        _is_change_type("upsert") & has_valid_rating()
    )
    return has_ids() & F.col("changed_at").isNotNull() & is_valid_operation


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes. In the result, a null rating marks a delete."""
    return changes.filter(_is_valid_change()).withColumn(
        "rating", F.when(_is_change_type("upsert"), F.col("rating"))
    )


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, each with the first rejection ``reason`` that applies."""
    reason = (
        F.when(~has_ids(), "null_id")
        .when(F.col("changed_at").isNull(), "null_time")
        .when(~_is_change_type("upsert"), "unknown_type")
        .otherwise("invalid_rating")
    )
    return changes.filter(~_is_valid_change()).distinct().withColumn("reason", reason)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per user and movie, breaking ties by the highest ``change_id``."""
    change = F.struct(F.col("changed_at").alias("rated_at"), "change_id", "rating")
    latest = (
        filter_valid_changes(changes)
        .groupBy(*RATING_KEY)
        .agg(F.max(change).alias("change"))
    )
    return latest.select(*RATING_KEY, "change.*")


def get_effective_changes(
    latest_changes: DataFrame, stored_ratings: DataFrame
) -> DataFrame:
    """Return the latest changes that supersede the stored row, each with the ``previous_rating`` it replaces.

    Nulls sort first, so a change supersedes a rating with no timestamp and an original rating with the
    same timestamp. A change does not supersede itself, so replaying a batch is idempotent.
    """
    version = F.struct("rated_at", "change_id")
    previous = stored_ratings.select(
        *RATING_KEY,
        F.col("rating").alias("previous_rating"),
        version.alias("previous_rank"),
    )
    joined = latest_changes.join(previous, RATING_KEY, "left")
    return joined.filter(
        F.col("previous_rank").isNull() | (version > F.col("previous_rank"))
    ).drop("previous_rank")


def get_new_user_ratings(changes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the current ratings of users who appear in the change feed but not in the ratings log."""
    new_user_changes = lookup_join(
        changes, select_distinct_users(ratings), ["user_id"], "anti"
    )
    return (
        get_latest_changes(new_user_changes)
        .filter(F.col("rating").isNotNull())
        .select(*RATING_KEY, "rating")
    )


def compute_movie_stat_deltas(effective_changes: DataFrame) -> DataFrame:
    """Compute the deltas that effective changes apply to each movie's ``rating_sum`` and ``rating_count``."""
    return effective_changes.groupBy("movie_id").agg(
        (total("rating") - total("previous_rating")).alias("rating_sum"),
        (F.count("rating") - F.count("previous_rating")).alias("rating_count"),
    )


def is_on_time(hours: int = HOURS_PER_WEEK) -> Column:
    """Check whether a change was received within ``hours`` of its event time."""
    return is_within_hours("changed_at", "received_at", hours)


def compute_daily_totals(valid_changes: DataFrame) -> DataFrame:
    """Count upserts and deletes and sum ratings per UTC day and movie. The totals are additive across batches."""
    return valid_changes.groupBy(
        utc_date("changed_at").alias("change_day"), "movie_id"
    ).agg(
        F.count("rating").alias("n_upserts"),
        F.count_if(F.col("rating").isNull()).alias("n_deletes"),
        total("rating").alias("rating_sum"),
    )


def likes(changes: DataFrame) -> DataFrame:
    """Return the distinct events in which a user gave a movie a relevant rating, timestamped as ``liked_at``."""
    liked = filter_valid_changes(changes).filter(is_relevant())
    return liked.select(*RATING_KEY, F.col("changed_at").alias("liked_at")).distinct()

"""Evaluation of recommendation lists served by external rankers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.defaults import NUM_RECOMMENDATIONS, HOURS_PER_WEEK
from reelkin.functions import metrics
from reelkin.functions.times import is_within_hours, time_bucket
from reelkin.operators import evaluation
from reelkin.operators.cleaning import clean_ratings
from reelkin.operators.profiling import count_users_per_movie
from reelkin.operators.reports import explode_values, total
from reelkin.operators.skew import lookup_join, spread_join
from reelkin.sources.scratch import materialize, materialize_with_stats

CUTOFFS = (10, 100)


def explode_list_entries(lists: DataFrame, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Explode each list to one row per ``pos`` in array order, keeping its first k distinct non-null movies."""
    with_arrays = lists.selectExpr(
        "*", "recommendations.movie_id AS _movies", "recommendations.score AS _scores"
    )
    top_movies = F.slice(
        F.array_except("_movies", F.array(F.lit(None).cast("long"))), 1, k
    )
    return with_arrays.select(
        "*", F.posexplode(top_movies).alias("_index", "movie_id")
    ).select(
        *(name for name in lists.columns if name != "recommendations"),
        (F.col("_index") + 1).cast("long").alias("pos"),
        "movie_id",
        F.get(
            "_scores", (F.array_position("_movies", F.col("movie_id")) - 1).cast("int")
        ).alias("score"),
    )


def compute_list_outcomes(
    lists: DataFrame, ratings: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return hit positions and ``n_relevant`` per list, including empty ones, for users with a relevant cleaned rating.

    Entries are joined to ratings on both user and movie, so the cost for an account with many lists and many
    ratings is additive rather than multiplicative.
    """
    served_user_ratings = lookup_join(
        ratings, lists.select("user_id").distinct(), ["user_id"], "semi"
    )
    relevant = materialize_with_stats(
        evaluation.filter_relevant(clean_ratings(served_user_ratings)).select(
            "user_id", "movie_id"
        )
    )
    entries = explode_list_entries(lists, k).select(
        "list_id", "user_id", "movie_id", "pos"
    )
    matched = lookup_join(entries, relevant, ["user_id", "movie_id"])
    hits = matched.groupBy("list_id").agg(
        F.sort_array(F.collect_list("pos")).alias("hits")
    )
    relevant_counts = relevant.rows.groupBy("user_id").agg(
        F.count("*").alias("n_relevant")
    )
    outcomes = lookup_join(
        lists.select("list_id", "user_id", "ranker"), relevant_counts, ["user_id"]
    ).join(hits, "list_id", "left")
    return outcomes.withColumn(
        "hits", F.coalesce("hits", F.array().cast("array<long>"))
    )


def compute_average_precisions(outcomes: DataFrame) -> DataFrame:
    """Return the hit count and average precision of each evaluated list."""
    n_hits = F.size("hits").cast("long")
    ap = metrics.average_precision()
    return outcomes.select(
        "list_id",
        "user_id",
        "ranker",
        "n_relevant",
        n_hits.alias("n_hits"),
        ap.alias("ap"),
    )


def compute_ranking_metrics(
    outcomes: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute mean ranking metrics per ranker and cutoff ``k``."""
    grouped = outcomes.withColumn("k", explode_values(cutoffs)).groupBy("ranker", "k")
    return grouped.agg(
        F.count("*").alias("n_lists"), *evaluation.mean_metrics(F.col("k"), suffix="k")
    )


def compare_rankers(outcomes: DataFrame) -> DataFrame:
    """Run a paired comparison of mean average precision for each pair of rankers, over the users both served."""
    scores = materialize(
        outcomes.groupBy("user_id", "ranker").agg(
            F.avg(metrics.average_precision()).alias("score")
        )
    )
    left, right = (
        scores.toDF("user_id", f"ranker{suffix}", f"score{suffix}") for suffix in (1, 2)
    )
    difference = F.round(F.col("score1") - F.col("score2"), 12)
    return (
        spread_join(left, right, ["user_id"])
        .filter("ranker1 < ranker2")
        .groupBy("ranker1", "ranker2")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(difference > 0).alias("n_wins"),
            F.count_if(difference < 0).alias("n_losses"),
            F.count_if(difference == 0).alias("n_ties"),
            F.avg(difference).alias("mean_diff"),
            (F.stddev_samp(difference) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def compute_catalog_coverage(
    lists: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each ranker's catalog coverage and the mean audience size of its recommendations."""
    catalog = movies.select("movie_id", F.lit(True).alias("in_catalog"))
    movie_stats = (
        explode_list_entries(lists)
        .groupBy("ranker", "movie_id")
        .agg(F.count("*").alias("n"))
        .join(catalog, "movie_id", "left")
        .join(count_users_per_movie(ratings), "movie_id", "left")
    )
    ranker_stats = movie_stats.groupBy("ranker").agg(
        F.sum("n").alias("n_entries"),
        total(F.when(F.col("in_catalog").isNull(), F.col("n"))).alias("n_unknown"),
        F.count("in_catalog").alias("n_covered"),
        (total(F.col("n").cast("double") * F.col("audience")) / F.sum("n")).alias(
            "mean_audience"
        ),
    )
    coverage = F.try_divide("n_covered", movies.agg(F.count("*")).scalar()).alias(
        "coverage"
    )
    return ranker_stats.select(
        "ranker", "n_entries", "n_unknown", "n_covered", coverage, "mean_audience"
    )


def attribute_first_likes(
    entries: DataFrame, likes: DataFrame, hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return entries whose user liked the movie within ``hours`` of ``served_at``, with the first ``liked_at``.

    An as-of join avoids a many-to-many join between the entries and likes of a movie. Each window partition covers
    only one hour: it contains that hour's entries and likes, plus the first like after the hour, which is
    precomputed from hourly aggregates.
    """
    partition_keys = ["user_id", "movie_id", "_hour"]
    bucketed_entries = entries.withColumn("_hour", time_bucket("served_at", 1))
    bucketed_likes = likes.withColumn("_hour", time_bucket("liked_at", 1))

    # Group hours into spans as long as the attribution window. Each hour's first like is also replicated to the
    # previous span, so matches across a span boundary are found.
    span = F.floor(F.col("_hour") / hours)
    hour_ends = (
        bucketed_entries.select(*partition_keys)
        .distinct()
        .withColumns({"_span": span, "_time": F.col("_hour") + 1})
    )
    hourly_first_likes = (
        bucketed_likes.groupBy(*partition_keys)
        .agg(F.min("liked_at").alias("liked_at"))
        .withColumn("_time", F.col("_hour"))
    )
    hourly_first_likes = hourly_first_likes.withColumn(
        "_span", F.explode(F.array(span, span - 1))
    )
    next_likes = _asof_join_next_like(
        hour_ends, hourly_first_likes, ["user_id", "movie_id", "_span"]
    ).dropna(subset="liked_at")

    candidate_likes = bucketed_likes.unionByName(
        next_likes.select(*bucketed_likes.columns)
    ).withColumn("_time", F.col("liked_at"))
    matched = _asof_join_next_like(
        bucketed_entries.withColumn("_time", F.col("served_at")),
        candidate_likes,
        partition_keys,
    )
    return matched.filter(is_within_hours("served_at", "liked_at", hours)).select(
        *entries.columns, "liked_at"
    )


def _asof_join_next_like(
    df: DataFrame, likes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the earliest ``liked_at`` among likes with the same keys and a ``_time`` at or after the row's."""
    timeline = df.withColumn("_is_asked", F.lit(True)).unionByName(
        likes, allowMissingColumns=True
    )
    latest_first_window = Window.partitionBy(*keys).orderBy(
        F.desc("_time"), F.asc_nulls_first("_is_asked")
    )
    next_liked_at = F.min("liked_at").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("liked_at", next_liked_at)
        .filter("_is_asked")
        .select(*df.columns, "liked_at")
    )

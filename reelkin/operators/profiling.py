"""Data profiling of the raw ratings log, for choosing thresholds and detecting data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import MIN_MOVIES
from reelkin.functions.ratings import has_ids, has_valid_rating
from reelkin.functions.times import utc_date
from reelkin.operators.cleaning import interactions, deduplicate_ratings
from reelkin.operators.reports import total
from reelkin.operators.skew import lookup_join

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

# 2**13 registers give a standard error near 1%; small cardinalities are counted almost exactly.
_SKETCH_BITS = 13
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def select_distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids, whether or not their ratings are valid."""
    return ratings.select("user_id").dropna().distinct()


def count_ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Count the rows per user, as ``user_count``."""
    return ratings.groupBy("user_id").agg(F.count("*").alias("user_count"))


def count_movies_per_user(ratings: DataFrame) -> DataFrame:
    """Count the distinct movies per user, as ``n_movies``."""
    return (
        interactions(ratings)
        .distinct()
        .groupBy("user_id")
        .agg(F.count("*").alias("n_movies"))
    )


def select_active_users(ratings: DataFrame, min_movies: int = MIN_MOVIES) -> DataFrame:
    """Return the users with at least ``min_movies`` distinct movies, along with their movie count."""
    return count_movies_per_user(ratings).filter(F.col("n_movies") >= min_movies)


def count_users_per_movie(ratings: DataFrame) -> DataFrame:
    """Count the distinct users per movie, as ``audience``."""
    return (
        interactions(ratings)
        .distinct()
        .groupBy("movie_id")
        .agg(F.count("*").alias("audience"))
    )


def summarize_user_activity(
    ratings: DataFrame, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Return each user's row, movie and valid rating counts, mean rating, and active and constant-rater flags."""
    n_movies = F.count("movie_id")
    n_ratings = F.count("rating")
    deduplicated = deduplicate_ratings(ratings.dropna(subset="user_id"))
    return (
        deduplicated.withColumn("rating", F.when(has_ids(), F.col("rating")))
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            n_movies.alias("n_movies"),
            (n_movies >= min_movies).alias("active"),
            n_ratings.alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            ((n_ratings >= 2) & (F.min("rating") == F.max("rating"))).alias(
                "constant_rater"
            ),
        )
    )


def build_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the row count and the null, range and key violation counts in a single scan of the ratings."""

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("n_rows")))

    rating = F.col("rating")
    valid_rating = F.when(has_valid_rating(), F.col("rating"))
    distinct_rows = ratings.groupBy(*ratings.columns).agg(F.count("*").alias("n_rows"))
    key_stats = distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        count_rows_where(rating.isNull()).alias("null_rating"),
        count_rows_where(F.col("rated_at").isNull()).alias("null_time"),
        count_rows_where(rating.isNotNull() & ~has_valid_rating()).alias(
            "invalid_rating"
        ),
        (F.min(valid_rating) < F.max(valid_rating)).alias("conflicting"),
    )
    key_stats = lookup_join(
        key_stats,
        movies.select("movie_id", F.lit(True).alias("listed")),
        ["movie_id"],
        "left",
    )
    checks = {
        "rows": total("n_rows"),
        "null_user": count_rows_where(F.col("user_id").isNull()),
        "null_movie": count_rows_where(F.col("movie_id").isNull()),
        "null_rating": total("null_rating"),
        "null_time": total("null_time"),
        "invalid_rating": total("invalid_rating"),
        "unknown_movie": count_rows_where(
            F.col("movie_id").isNotNull() & F.col("listed").isNull()
        ),
        "repeated_rows": total(F.col("n_rows") - F.col("n_distinct")),
        "repeated_keys": F.count_if(has_ids() & (F.col("n_rows") > 1)),
        "conflicting_keys": F.count_if(has_ids() & F.col("conflicting")),
    }
    counts = key_stats.agg(*(count.alias(name) for name, count in checks.items()))
    return counts.unpivot([], list(checks), "check_name", "n")


def estimate_audience_by_year(ratings: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct users per movie and UTC year, plus an ``all`` rollup per movie.

    Only fixed-size HyperLogLog sketches are shuffled, and the rollup is the union of the yearly sketches.
    """
    yearly_stats = (
        ratings.filter(has_ids())
        .groupBy("movie_id", F.year(utc_date("rated_at")).alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )

    def build_entry(label: Column, n_rows: Column, sketch: Column) -> Column:
        estimate = F.greatest(F.least(F.hll_sketch_estimate(sketch), n_rows), F.lit(1))
        return F.struct(
            label.alias("rated_year"),
            n_rows.alias("n_rows"),
            estimate.alias("approx_users"),
        )

    year_label = F.coalesce(F.col("year").cast("string"), F.lit("unknown"))
    per_movie = yearly_stats.groupBy("movie_id").agg(
        F.collect_list(build_entry(year_label, F.col("n_rows"), F.col("sketch"))).alias(
            "years"
        ),
        build_entry(F.lit("all"), F.sum("n_rows"), F.hll_union_agg("sketch")).alias(
            "overall"
        ),
    )
    return per_movie.select(
        "movie_id", F.inline(F.array_append("years", F.col("overall")))
    )


def estimate_size_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of movies per user and users per movie with a mergeable sketch."""
    stacked_ids = F.stack(
        F.lit(2), F.lit("user"), F.col("user_id"), F.lit("movie"), F.col("movie_id")
    )
    entity_ids = (
        interactions(ratings).distinct().select(stacked_ids.alias("side", "id"))
    )
    quantiles = F.percentile_approx(
        "count", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    summary = (
        entity_ids.groupBy("side", "id")
        .count()
        .groupBy("side")
        .agg(F.count("*").alias("n"), quantiles.alias("sizes"))
    )
    size_by_pct = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<long>"), "sizes"
    )
    exploded = summary.select(
        "side", "n", F.explode(size_by_pct).alias("pct", "approx_size")
    )
    return exploded.select("side", "pct", "n", "approx_size")

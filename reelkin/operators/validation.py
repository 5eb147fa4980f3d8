"""Do users with similar histories also rate alike? Control groups and cohort statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.defaults import SIMILARITY_SEED, TOP_PAIRS
from reelkin.functions.hashing import shuffle_key
from reelkin.functions.sets import div, similarity_level
from reelkin.operators.listed_pairs import PairOverlap, distinct_pairs
from reelkin.operators.pairs import PAIR
from reelkin.operators.profiling import distinct_users
from reelkin.operators.ranking import number_in_ranges, top_rows
from reelkin.operators.reports import group_over
from reelkin.sources.scratch import materialize

DECIMALS = 9
_MIN_STANDARD_ERROR = 1e-9


def sample_users(
    ratings: DataFrame, n: int = 2 * TOP_PAIRS, seed: int = SIMILARITY_SEED
) -> DataFrame:
    """Draw n users without replacement, as ``pos, user_id``. Every user has the same chance."""
    return top_rows(
        distinct_users(ratings), [shuffle_key(seed, "user_id"), "user_id"], n
    )


def random_pairs(
    ratings: DataFrame, n_pairs: int = TOP_PAIRS, seed: int = SIMILARITY_SEED
) -> DataFrame:
    """Draw pairs in which no user appears twice, as ``pair_no, user1, user2``."""
    return _pair_off(sample_users(ratings, 2 * n_pairs, seed), "pos")


def pair_everyone(users: DataFrame, seed: int = SIMILARITY_SEED) -> DataFrame:
    """Shuffle distinct users and pair them all off, but for an odd last one."""
    shuffled = users.select("user_id", shuffle_key(seed, "user_id").alias("draw"))
    return _pair_off(number_in_ranges(shuffled, [], ["draw", "user_id"]), "row_num")


def _pair_off(users: DataFrame, place: str) -> DataFrame:
    couples = users.groupBy(div(F.col(place) + 1, 2).alias("pair_no"))
    return couples.agg(
        F.min("user_id").alias("user1"), F.max("user_id").alias("user2")
    ).filter("user1 < user2")


def defined_correlations(summary: DataFrame) -> DataFrame:
    """The pairs that have a correlation, as ``user1, user2, n_shared, correlation`` over clean ratings."""
    return summary.dropna(subset="correlation").select(
        *PAIR,
        F.col("n_co_rated").alias("n_shared"),
        F.round("correlation", DECIMALS).alias("correlation"),
    )


def _agreement() -> list[Column]:
    return [
        F.count("user1").alias("n_pairs"),
        F.count("correlation").alias("n_defined"),
        F.round(F.avg("correlation"), DECIMALS).alias("mean_corr"),
    ]


def mean_correlation(summary: DataFrame, *by: Column | str) -> DataFrame:
    """The number of pairs, of defined correlations, and their unweighted mean, overall or per group."""
    return summary.groupBy(*by).agg(*_agreement())


def correlation_by_similarity(summary: DataFrame, step_pct: int = 10) -> DataFrame:
    """``mean_correlation`` per level of overlap."""
    return mean_correlation(summary, similarity_level(step_pct).alias("level_pct"))


def cohort_correlations(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each cohort's distinct pairs with their correlation. A pair in several cohorts is compared once."""
    listed = materialize(distinct_pairs(pairs, ["cohort"]))
    return listed.join(
        PairOverlap.of(listed, ratings).summary().select(*PAIR, "correlation"), PAIR
    )


def _as_cohorts(**cohorts: DataFrame) -> DataFrame:
    first, second = (
        pairs.select(*PAIR, F.lit(name).alias("cohort"))
        for name, pairs in cohorts.items()
    )
    return first.union(second)


def compare_with_random(
    similar: DataFrame,
    ratings: DataFrame,
    n_random: int = TOP_PAIRS,
    seed: int = SIMILARITY_SEED,
) -> DataFrame:
    """``mean_correlation`` of the cohorts ``similar`` and ``random``; both rows are always there."""
    pairs = _as_cohorts(similar=similar, random=random_pairs(ratings, n_random, seed))
    return group_over(
        cohort_correlations(pairs, ratings), cohort=["similar", "random"]
    ).agg(*_agreement())


def describe_cohorts(
    similar: DataFrame,
    ratings: DataFrame,
    n_random: int = TOP_PAIRS,
    users: DataFrame | None = None,
) -> DataFrame:
    """A top list of pairs and as many random ones, each with its similarity, correlation and cohort's ``mean_corr``.

    A table of all ``users`` of the ratings spares the draw a pass over them.
    """
    drawn = random_pairs(ratings if users is None else users, n_random)
    cohorts = {"similar": similar, "random": drawn.withColumnRenamed("pair_no", "pos")}
    first, second = (
        pairs.select(F.lit(name).alias("cohort"), "pos", *PAIR)
        for name, pairs in cohorts.items()
    )
    listed = materialize(first.union(second))
    return listed.join(PairOverlap.of(listed, ratings).summary(), PAIR).select(
        *listed.columns,
        "similarity",
        F.round("correlation", DECIMALS).alias("correlation"),
        F.round(
            F.avg("correlation").over(Window.partitionBy("cohort")), DECIMALS
        ).alias("mean_corr"),
    )


def welch_test(similar: DataFrame, control: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row with both cohorts' mean correlation and Welch's t for their difference."""
    correlations = cohort_correlations(
        _as_cohorts(similar=similar, control=control), ratings
    )
    first, second = (
        F.when(F.col("cohort") == name, F.col("correlation"))
        for name in ("similar", "control")
    )
    error = F.sqrt(
        sum(
            F.try_divide(F.var_samp(values), F.count(values))
            for values in (first, second)
        )
    )
    t_stat = F.when(
        error >= _MIN_STANDARD_ERROR, (F.avg(first) - F.avg(second)) / error
    )
    return correlations.agg(
        F.count(first).alias("n_similar"),
        F.round(F.avg(first), DECIMALS).alias("mean_similar"),
        F.count(second).alias("n_control"),
        F.round(F.avg(second), DECIMALS).alias("mean_control"),
        F.round(t_stat, DECIMALS).alias("t_stat"),
    )

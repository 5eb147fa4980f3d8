"""Scoring ranked lists against the movies that users liked.

Matching a list yields an *outcome*, a row with ``n_relevant`` and ``hits``, on which all the metrics of
``functions.metrics`` work. A user without a relevant movie has no outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelkin.defaults import LIST_LENGTH, RELEVANT_RATING
from reelkin.functions import metrics
from reelkin.functions.ratings import is_relevant
from reelkin.functions.sets import id_list
from reelkin.kernels import user_lists
from reelkin.operators.ranking import top_rows
from reelkin.operators.reports import group_over
from reelkin.operators.skew import by_key, spread_join
from reelkin.sources.scratch import Measured

# A list in one array takes about the room of this many narrow rows.
LIST_WEIGHT = 10


def filter_relevant(
    ratings: DataFrame, threshold: float = RELEVANT_RATING
) -> DataFrame:
    """The ratings that say the user liked the movie."""
    return ratings.filter(is_relevant(threshold))


def relevant_movies(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each user's liked movies as one text, for export. Scoring never needs them in one row."""
    return (
        filter_relevant(ratings)
        .groupBy(*by, "user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            id_list(F.collect_list("movie_id")).alias("movie_ids"),
        )
    )


def gather_hits(placed: GroupedData) -> DataFrame:
    """Reduce groups of relevant ratings, each with its ``pos`` in the list or null, to outcomes."""
    return placed.agg(
        F.count("*").alias("n_relevant"),
        F.sort_array(F.collect_list("pos")).alias("hits"),
    )


def place_in_lists(ratings: DataFrame, lists: DataFrame) -> DataFrame:
    """Add each rating's ``pos``, or null, in its user's list of ``id, matches``; other users drop out.

    A list stays one array, so the work follows the number of ratings and not the length of the lists. The lists
    are read once and need not be stored. The ratings are read twice, so they should be.
    """
    by_user = lists.select(F.col("id").alias("user_id"), "matches").hint("merge")
    listed = spread_join(ratings, by_user, ["user_id"], n_partners=F.lit(1))
    return listed.withColumn(
        "pos", F.nullifzero(F.array_position("matches", F.col("movie_id")))
    ).drop("matches")


def personal_outcomes(
    lists: DataFrame, splits: DataFrame, min_rating: float = RELEVANT_RATING
) -> DataFrame:
    """The outcome in each set of every user who has a list of ``id, matches``."""
    return gather_hits(
        place_in_lists(filter_relevant(splits, min_rating), lists).groupBy(
            "split", "user_id"
        )
    )


def as_lists(entries: DataFrame, users: DataFrame | Measured) -> DataFrame:
    """Top lists of ``user_id, pos, movie_id`` as ``id, matches``, with an empty one for any other of the users.

    Entries may come in any order. Those of a user that lie together are shuffled and sorted as one row. The
    users are read twice unless they are measured, since their number sizes the shuffle.
    """
    users, n_users = (
        (users.rows, users.n_rows)
        if isinstance(users, Measured)
        else (users, users.count())
    )
    flat = entries.select("user_id", "pos", "movie_id")
    schema = "user_id {user_id}, run struct<pos: array<{pos}>, movie_id: array<{movie_id}>>".format(
        **dict(flat.dtypes)
    )
    runs = flat.mapInArrow(user_lists.packed_runs, schema)
    padded = runs.unionByName(users.select("user_id"), allowMissingColumns=True)
    gathered = (
        by_key(padded, ["user_id"], n_users * LIST_WEIGHT)
        .groupBy("user_id")
        .agg(F.collect_list("run"))
    )
    in_order = F.sort_array(
        F.arrays_zip(
            *(F.flatten(f"runs.{name}").alias(name) for name in ("pos", "movie_id"))
        )
    )
    return gathered.toDF("id", "runs").select(
        "id", in_order["movie_id"].alias("matches")
    )


def mean_average_precision(outcomes: DataFrame, **grid: Sequence) -> DataFrame:
    """``n_users`` and ``mean_ap`` for every combination of the given values; null without users."""
    scored = outcomes.select(*grid, metrics.average_precision().alias("ap"))
    return group_over(scored, **grid).agg(
        F.count("ap").alias("n_users"), F.avg("ap").alias("mean_ap")
    )


def mean_metrics(
    k: int | Column = LIST_LENGTH, suffix: str | None = None
) -> list[Column]:
    """Aggregates of outcomes: ``mean_ap``, then MAP, precision, recall and NDCG at k."""
    at = f"_at_{suffix or k}"
    return [
        F.avg(metrics.average_precision(k)).alias("mean_ap"),
        F.avg(metrics.average_precision_at(k)).alias("map" + at),
        F.avg(metrics.precision_at(k)).alias("precision" + at),
        F.avg(metrics.recall_at(k)).alias("recall" + at),
        F.avg(metrics.ndcg_at(k)).alias("ndcg" + at),
    ]


def mark_best(
    grid_scores: DataFrame, n_points: int, decimals: int | None = None
) -> DataFrame:
    """Add ``best`` to the rows of a tuning grid: the highest ``mean_ap``, the first ``grid_index`` on ties."""
    score = F.col("mean_ap") if decimals is None else F.round("mean_ap", decimals)
    ranked = top_rows(
        grid_scores, [-F.coalesce(score, F.lit(-1.0)), "grid_index"], n_points
    )
    return ranked.select(*grid_scores.columns, (F.col("pos") == 1).alias("best"))

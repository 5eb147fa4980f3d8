"""The damped popularity baseline: one ranking for everyone, by ``rating_sum / (rating_count + beta)``.

The damping shrinks a score towards zero, so a large beta ranks by total stars and beta 0 by mean stars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.defaults import (
    BETA,
    BETA_GRID,
    HELD_OUT,
    LIST_LENGTH,
    MIN_MOVIES,
    RELEVANT_RATING,
    SPLITS,
)
from reelkin.functions.ratings import is_relevant
from reelkin.operators import evaluation
from reelkin.operators.ranking import Groups, number_in_ranges, top_per_group, top_rows
from reelkin.operators.reports import each_of
from reelkin.operators.skew import lookup
from reelkin.sources.scratch import materialize, measure

_TIE_DECIMALS = 9


def _best_first() -> list[Column]:
    return [-F.col("score"), F.col("movie_id")]


def movie_stats(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each movie's ``rating_sum`` and ``rating_count``, low ratings included."""
    return ratings.groupBy(*by, "movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")
    )


def train_stats(splits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``movie_stats`` of the train set, from which the baseline is always built."""
    return movie_stats(splits.filter(F.col("split") == "train"), by)


def damped_scores(stats: DataFrame, beta: int | Column = BETA) -> DataFrame:
    """Add each movie's ``score``."""
    if not isinstance(beta, Column):
        _check_betas([beta])
    return stats.withColumn(
        "score", F.try_divide("rating_sum", F.col("rating_count") + beta)
    )


def _check_betas(betas: Sequence[int]) -> None:
    if not betas or min(betas) < 0:
        raise ValueError("Give at least one beta, and none below zero.")


def rank_movies(scores: DataFrame) -> DataFrame:
    """Number all movies from 1 as ``pos``, best first, with a sort across all tasks."""
    return number_in_ranges(scores, [], _best_first()).select(
        *scores.columns, F.col("row_num").alias("pos")
    )


def top_movies(scores: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """The k best movies with their ``pos``; ties go to the lower id."""
    return top_rows(scores, _best_first(), k)


def attach_ranking(users: DataFrame, top_list: DataFrame) -> DataFrame:
    """Give every row of ``users`` all entries of a ``top_movies`` list, which travels as a single value."""
    entries = top_list.agg(F.collect_list(F.struct(*top_list.columns))).scalar()
    return users.withColumn("entries", entries).select(
        *users.columns, F.inline("entries")
    )


def top_movies_by_genre(
    scores: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """The k best movies of each ``genre`` of the catalog, with titles."""
    names = F.transform(F.split("genres", r"\|"), lambda name: F.trim(name))
    listed = scores.join(movies, "movie_id").withColumn(
        "genre", F.explode(F.array_remove(F.array_distinct(names), ""))
    )
    return top_per_group(listed.drop("genres"), ["genre"], _best_first(), k)


def place_in_ranking(
    ratings: DataFrame,
    stats: DataFrame,
    betas: Sequence[int] = (BETA,),
    k: int = LIST_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Repeat ratings per ``beta`` and add their movie's ``pos`` in that beta's top k, or null.

    The rankings have k rows per beta and value of ``by``, whatever the data, so they are broadcast.
    """
    _check_betas(betas)
    scores = damped_scores(stats.withColumn("beta", each_of(betas)), F.col("beta"))
    keys = [*by, "beta"]
    rankings = top_per_group(scores, keys, _best_first(), k).select(
        *keys, "movie_id", "pos"
    )
    return ratings.withColumn("beta", each_of(betas)).join(
        F.broadcast(rankings), [*keys, "movie_id"], "left"
    )


def baseline_outcomes(
    splits: DataFrame,
    on: Sequence[str] = SPLITS,
    betas: Sequence[int] = (BETA,),
    k: int = LIST_LENGTH,
    by: Sequence[str] = (),
    min_rating: float = RELEVANT_RATING,
) -> DataFrame:
    """Outcomes per beta, set and user for the ranking learned on train. Seen movies stay in the list."""
    liked = evaluation.filter_relevant(splits, min_rating).filter(
        F.col("split").isin(*on)
    )
    placed = place_in_ranking(liked, train_stats(splits, by), betas, k, by)
    return evaluation.gather_hits(placed.groupBy("user_id", *by, "beta", "split"))


def evaluate(
    splits: DataFrame,
    beta: int = BETA,
    k: int = LIST_LENGTH,
    min_rating: float = RELEVANT_RATING,
) -> DataFrame:
    """Mean average precision on all three sets."""
    outcomes = baseline_outcomes(splits, SPLITS, [beta], k, min_rating=min_rating)
    return evaluation.mean_average_precision(outcomes, split=SPLITS, beta=[beta])


def tune(
    splits: DataFrame,
    betas: Sequence[int] = BETA_GRID,
    k: int = LIST_LENGTH,
    min_rating: float = RELEVANT_RATING,
    first_wins: bool = False,
) -> DataFrame:
    """Mean average precision on val for every beta, in one pass, with the ``best`` marked.

    A tie goes to the smallest beta, or with ``first_wins`` to the one listed first.
    """
    outcomes = baseline_outcomes(splits, ["val"], betas, k, min_rating=min_rating)
    place = F.array_position(
        F.lit(list(betas) if first_wins else sorted(betas)), F.col("beta")
    )
    indexed = evaluation.mean_average_precision(outcomes, beta=betas).withColumn(
        "grid_index", place
    )
    return evaluation.mark_best(indexed, len(betas), _TIE_DECIMALS).drop("grid_index")


def stability(
    seeded_splits: DataFrame, seeds: Sequence[int], beta: int = BETA
) -> DataFrame:
    """Held-out mean average precision per seed, with its standard deviation over the seeds as ``spread``."""
    stored = materialize(seeded_splits.drop("row_num", "user_count"))
    outcomes = baseline_outcomes(stored, HELD_OUT, [beta], by=["seed"])
    scores = evaluation.mean_average_precision(outcomes, seed=seeds, split=HELD_OUT)
    return scores.withColumn(
        "spread",
        F.round(F.stddev_samp("mean_ap").over(Window.partitionBy("split")), 12),
    )


def metrics_by_activity(
    splits: DataFrame,
    beta: int = BETA,
    k: int = LIST_LENGTH,
    heavy_from: int = MIN_MOVIES,
) -> DataFrame:
    """Held-out ranking metrics for ``cold``, ``light`` and ``heavy`` users by train size, and for ``all``."""

    def outcome_in(name: str) -> Column:
        counts = (F.col("split") == name) & is_relevant()
        hits = F.sort_array(F.collect_list(F.when(counts, F.col("pos"))))
        return F.struct(
            F.lit(name).alias("split"),
            F.count_if(counts).alias("n_relevant"),
            hits.alias("hits"),
        )

    n_train = F.count_if(F.col("split") == "train")
    users = (
        place_in_ranking(splits, train_stats(splits), [beta], k)
        .groupBy("user_id")
        .agg(
            F.when(n_train == 0, "cold")
            .when(n_train < heavy_from, "light")
            .otherwise("heavy")
            .alias("activity"),
            F.array(*map(outcome_in, HELD_OUT)).alias("outcomes"),
        )
    )
    outcomes = (
        users.select("activity", F.inline("outcomes"))
        .filter(F.col("n_relevant") > 0)
        .withColumn("activity", F.explode(F.array("activity", F.lit("all"))))
    )
    return outcomes.groupBy("split", "activity").agg(
        F.count("*").alias("n_users"), *evaluation.mean_metrics(k)
    )


def recommend_unseen(
    clean: DataFrame, beta: int = BETA, k: int = LIST_LENGTH
) -> DataFrame:
    """Per user, the k best movies that they have not rated, as ``user_id, pos, movie_id, score``.

    No user is matched against the catalog. Their own movies, in ranking order, leave gaps in the ranking,
    and the list is read off the first gaps; the work is the user's history plus k, however much they saw.
    """
    clean = materialize(clean.select("user_id", "movie_id", "rating"))
    ranked = rank_movies(damped_scores(movie_stats(clean), beta))
    ranking = measure(ranked.select("movie_id", "score", F.col("pos").alias("rank")))
    seen = Groups.of(
        lookup(clean, ranking, ["movie_id"]).select("user_id", "rank"), ["user_id"]
    )
    entries = _first_free_ranks(seen.numbered(["user_id"], ["rank"]), k)
    return lookup(entries, ranking, ["rank"]).select(
        "user_id", "pos", "movie_id", "score"
    )


def _first_free_ranks(taken: DataFrame, k: int) -> DataFrame:
    """From each user's taken ``rank`` values, numbered by ``row_num``, the k lowest others with their ``pos``."""
    # After its first `after` entries, a list has stepped over `skipped` ranks. At most k + 1 such steps differ.
    free_before = F.least(F.col("rank") - F.col("row_num"), F.lit(k))
    steps = taken.groupBy("user_id", free_before.alias("after")).agg(
        F.max("row_num").alias("skipped")
    )
    in_order = Window.partitionBy("user_id").orderBy("after")
    bounded = steps.withColumns(
        {
            "until": F.lead("after", default=k).over(in_order),
            "opening": F.when(F.row_number().over(in_order) == 1, F.col("after")),
        }
    )
    # A run of free ranks follows each step, and one more opens the list before the first step.
    runs = bounded.selectExpr(
        "user_id",
        "stack(2, after, until, skipped, 0L, opening, 0L) AS (after, until, skipped)",
    )
    entries = runs.filter("after < until").withColumn(
        "pos", F.explode(F.sequence(F.col("after") + 1, "until"))
    )
    return entries.select(
        "user_id", "pos", (F.col("pos") + F.col("skipped")).alias("rank")
    )

"""Rating prediction models: damped movie and user biases, plus latent factors fitted on the residuals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.functions.ratings import VALID_RATINGS
from reelkin.operators import als
from reelkin.operators.ranking import SkewAwareGroups
from reelkin.operators.skew import lookup_join
from reelkin.sources.scratch import MaterializedTable, materialize_with_stats

DAMPING = 10
NUM_ITERATIONS = 10
RESIDUAL_ALS_PARAMS = als.Params(
    rank=8, reg=0.2, iterations=6, implicit=False, nonnegative=False
)

_CACHED_ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Biases:
    """The mean training rating, and ``n_ratings, bias`` tables keyed by ``user_id`` and by ``movie_id``."""

    mean: float
    users: MaterializedTable
    movies: MaterializedTable

    def rows(self) -> DataFrame:
        """Return user and movie biases as ``side, entity_id, n_ratings, bias``, rounded to 12 decimals."""
        users, movies = (
            biases.rows.select(
                F.lit(side).alias("side"),
                F.col(f"{side}_id").alias("entity_id"),
                "n_ratings",
                "bias",
            )
            for side, biases in (("user", self.users), ("movie", self.movies))
        )
        return users.union(movies).withColumn("bias", F.round("bias", 12))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``baseline`` estimate, dropping pairs with an unknown user or movie."""
        df = pairs.withColumn("baseline", F.lit(self.mean))
        for key, biases in (("movie_id", self.movies), ("user_id", self.users)):
            df = lookup_join(df, biases, [key]).selectExpr(
                *pairs.columns, "baseline + bias AS baseline"
            )
        return df


def fit_biases(
    train: DataFrame, damping: float = DAMPING, sweeps: int = NUM_ITERATIONS
) -> Biases:
    """Fit biases by alternately updating all movie biases and all user biases, starting from zero (Koren 2010).

    The ratings are partitioned by user once. Each iteration computes the user biases within those partitions and
    shuffles only partial sums per movie.
    """
    ratings = materialize_with_stats(
        train.select("user_id", "movie_id", "rating"), mean=F.avg("rating")
    )
    mean = ratings.totals["mean"] or 0.0
    residual = F.col("rating") - mean - F.col("bias")
    groups = SkewAwareGroups.of(ratings.rows, ["user_id"])
    # Cached partitions are never coalesced at run time, so derive the partition count from the data size.
    n_partitions = max(
        limits.get_parallelism(train.sparkSession),
        ratings.n_rows // _CACHED_ROWS_PER_TASK,
    )
    by_user = (
        groups.ordinary.repartition(n_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )

    def compute_biases(key: str, df: DataFrame) -> MaterializedTable:
        bias = F.sum(residual) / (F.count("*") + damping)
        return materialize_with_stats(
            df.groupBy(key).agg(F.count("*").alias("n_ratings"), bias.alias("bias"))
        )

    def add_user_biases(movie_biases: MaterializedTable) -> DataFrame:
        user_window = Window.partitionBy("user_id")
        bias = F.sum(residual).over(user_window) / (
            F.count("*").over(user_window) + damping
        )
        df = lookup_join(by_user, movie_biases, ["movie_id"]).withColumn("bias", bias)
        if groups.hot is None:
            return df
        hot_user_biases = compute_biases(
            "user_id", lookup_join(groups.hot, movie_biases, ["movie_id"])
        )
        return df.unionByName(lookup_join(groups.hot, hot_user_biases, ["user_id"]))

    try:
        movie_biases = compute_biases(
            "movie_id", ratings.rows.withColumn("bias", F.lit(0.0))
        )
        for _ in range(sweeps - 1):
            movie_biases = compute_biases("movie_id", add_user_biases(movie_biases))
    finally:
        by_user.unpersist()
    return Biases(
        mean,
        compute_biases(
            "user_id", lookup_join(ratings.rows, movie_biases, ["movie_id"])
        ),
        movie_biases,
    )


def predict_ratings(
    train: DataFrame, pairs: DataFrame, params: als.Params = RESIDUAL_ALS_PARAMS
) -> DataFrame:
    """Add a ``predicted`` rating to each pair, dropping pairs whose user or movie is not in ``train``.

    The biases capture each user's and movie's overall rating level, and ALS factors fitted on the residuals capture
    individual preferences.
    """
    biases = fit_biases(train, damping=3, sweeps=2)
    residuals = biases.predict(train).withColumn(
        "rating", F.col("rating") - F.col("baseline")
    )
    scored = als.fit(residuals, params).score(biases.predict(pairs))
    clipped_rating = F.least(
        F.greatest(F.col("baseline") + F.col("score"), F.lit(min(VALID_RATINGS))),
        F.lit(max(VALID_RATINGS)),
    )
    return scored.select(*pairs.columns, clipped_rating.alias("predicted"))

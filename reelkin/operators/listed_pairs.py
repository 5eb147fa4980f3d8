"""History overlap and rating correlation for a given list of user pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.functions.ratings import has_ids
from reelkin.functions.sets import jaccard
from reelkin.operators.cleaning import interactions, deduplicate_ratings
from reelkin.operators.pairs import PAIR_KEYS, side
from reelkin.operators.ranking import select_top_k_per_group
from reelkin.operators.reports import total
from reelkin.operators.skew import find_hot_keys, lookup_join, spread_join
from reelkin.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

SKETCH_SIZE = 128


def deduplicate_pairs(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate unordered pairs within ``group_cols``, lower id first. Self-pairs and null ids are dropped."""
    valid_pairs = pairs.filter(F.col("user1") != F.col("user2"))
    return valid_pairs.select(
        *group_cols,
        F.least(*PAIR_KEYS).alias("user1"),
        F.greatest(*PAIR_KEYS).alias("user2"),
    ).distinct()


def _filter_to_paired_users(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep only the ratings of users in ``pairs``. For a short pair list, the filtering happens during the scan."""
    users = pairs.select(F.explode(F.array(*PAIR_KEYS)).alias("user_id")).distinct()
    return lookup_join(ratings.filter(has_ids()), users, ["user_id"], "semi")


def _join_user_columns(
    pairs: DataFrame, user_table: MaterializedTable, how: str
) -> DataFrame:
    for suffix in (1, 2):
        pairs = lookup_join(
            pairs,
            user_table.renamed(lambda df: side(df, suffix)),
            [f"user{suffix}"],
            how,
        )
    return pairs


def _join_probe_ratings(
    probes: DataFrame, ratings: MaterializedTable, probed_users: DataFrame
) -> DataFrame:
    """Join on user and movie, computing the probes only once. A key has at most as many probes as its user has pairs."""
    join_keys = ["user_id", "movie_id"]
    if (
        ratings.is_small
        or not find_hot_keys(
            probed_users, ["user_id"], limits.MAX_JOIN_ROWS.of(probes.sparkSession)
        ).n_rows
    ):
        return probes.join(ratings.for_join, join_keys)
    return lookup_join(materialize(probes), ratings, join_keys)


@dataclass(frozen=True)
class PairOverlap:
    """Distinct ``pairs`` with their history sizes, and one ``shared`` row per pair and movie that both users rated.

    ``rating1`` and ``rating2`` of a shared movie are the latest valid ratings, or null where a user has none.
    """

    pairs: DataFrame
    shared: DataFrame

    @classmethod
    def of(cls, pairs: DataFrame, ratings: DataFrame) -> PairOverlap:
        """Scan the shorter history of each pair and probe the longer one by user and movie.

        The cost of a pair is the length of its shorter history, so the history of a user who rated every
        movie and is paired with every user is never replicated per pair.
        """
        pairs = deduplicate_pairs(pairs)
        user_ratings = materialize_with_stats(
            deduplicate_ratings(_filter_to_paired_users(ratings, pairs)).drop("n_rows")
        )
        history_sizes = materialize_with_stats(
            user_ratings.rows.groupBy("user_id").agg(F.count("*").alias("n_movies"))
        )
        shorter_size = F.least("n_movies1", "n_movies2")
        sized_pairs = materialize_with_stats(
            _join_user_columns(pairs, history_sizes, "left").fillna(
                0, ["n_movies1", "n_movies2"]
            ),
            n_steps=total(shorter_size),
        )

        def if_first_shorter(then_col: str, else_col: str) -> Column:
            return F.when(F.col("first_is_shorter"), F.col(then_col)).otherwise(
                F.col(else_col)
            )

        scan_pairs = sized_pairs.rows.withColumn(
            "first_is_shorter", F.col("n_movies1") <= F.col("n_movies2")
        ).select(
            *PAIR_KEYS,
            "first_is_shorter",
            if_first_shorter("user1", "user2").alias("user_id"),
            shorter_size.alias("n_steps"),
        )
        scan_ratings = user_ratings.rows.withColumnRenamed("rating", "walked_rating")
        if sized_pairs.totals["n_steps"] <= limits.MAX_JOIN_ROWS.of(pairs.sparkSession):
            shorter_histories = scan_pairs.join(scan_ratings, "user_id")
        else:
            shorter_histories = spread_join(
                scan_pairs,
                scan_ratings,
                ["user_id"],
                n_partners=F.greatest("n_steps", F.lit(1)),
            )
        probes = shorter_histories.withColumn(
            "user_id", if_first_shorter("user2", "user1")
        )
        shared = _join_probe_ratings(
            probes,
            user_ratings,
            scan_pairs.select(if_first_shorter("user2", "user1").alias("user_id")),
        ).select(
            *PAIR_KEYS,
            "movie_id",
            if_first_shorter("walked_rating", "rating").alias("rating1"),
            if_first_shorter("rating", "walked_rating").alias("rating2"),
        )
        return cls(sized_pairs.rows, shared)

    def co_ratings(self) -> DataFrame:
        """Return the shared movies for which both users have a valid rating."""
        return self.shared.dropna(subset=["rating1", "rating2"])

    def summary(self) -> DataFrame:
        """Return every pair with ``n_shared``, ``similarity``, ``n_co_rated`` and ``correlation`` (null if undefined)."""
        is_co_rated = F.col("rating1").isNotNull() & F.col("rating2").isNotNull()
        overlap_stats = self.shared.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("n_shared"),
            F.count_if(is_co_rated).alias("n_co_rated"),
            _pearson_correlation(
                *(F.when(is_co_rated, F.col(name)) for name in ("rating1", "rating2"))
            ).alias("correlation"),
        )
        pair_stats = self.pairs.join(overlap_stats, PAIR_KEYS, "left").fillna(
            0, ["n_shared", "n_co_rated"]
        )
        return pair_stats.withColumn("similarity", jaccard())


def _pearson_correlation(rating1: Column, rating2: Column) -> Column:
    """Aggregate half-star ratings into a Pearson correlation; null if either side is constant or has too few values.

    Ratings are doubled so that the moments are integers. This makes the result independent of row order
    and detects zero variance exactly.
    """
    x = (rating1 * 2).cast("long")
    y = (rating2 * 2).cast("long")

    def co_moment(a: Column, b: Column) -> Column:
        decimal_type = "decimal(19, 0)"
        return (
            F.count(a).cast(decimal_type) * F.sum(a * b)
            - F.sum(a).cast(decimal_type) * F.sum(b)
        ).cast("double")

    return F.try_divide(co_moment(x, y), F.sqrt(co_moment(x, x) * co_moment(y, y)))


def estimate_jaccard(
    pairs: DataFrame, ratings: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Estimate each pair's Jaccard similarity from bottom-k sketches: each user's ``sketch_size`` lowest movie hashes.

    Both sketches are complete up to the lower of their maximum hashes, so that range is a uniform sample
    of the union (Dasgupta et al. 2016). The estimate is exact if both histories are shorter than
    ``sketch_size``. Pairs with an empty history are dropped.
    """
    pairs = deduplicate_pairs(pairs)
    hashed = _filter_to_paired_users(interactions(ratings), pairs).select(
        "user_id", F.xxhash64("movie_id").alias("hash")
    )
    bottom_k = select_top_k_per_group(
        hashed.distinct(), ["user_id"], ["hash"], sketch_size
    )
    sketches = materialize_with_stats(
        bottom_k.groupBy("user_id").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
    )
    max_hash = F.greatest(F.array_max("sketch1"), F.array_max("sketch2"))
    hash_cutoff = F.least(
        F.get("sketch1", sketch_size - 1), F.get("sketch2", sketch_size - 1), max_hash
    )
    n_sampled = F.array_position(
        F.sort_array(F.array_union("sketch1", "sketch2")), hash_cutoff
    )
    estimate = F.size(F.array_intersect("sketch1", "sketch2")) / n_sampled
    repartitioned = pairs.repartition(
        limits.get_shuffle_partitions(pairs.sparkSession), *PAIR_KEYS
    )
    return _join_user_columns(repartitioned, sketches, "inner").select(
        *PAIR_KEYS, estimate.alias("estimate")
    )

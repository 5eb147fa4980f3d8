"""User histories (the set of movies each user rated), prepared for similarity search.

Two techniques keep a search bounded on skewed data. Long histories are hash-partitioned by movie into
chunks of limited size, so no row or task holds an entire long history. Users with identical histories
are deduplicated to the lowest of their ids, the *leader*, so each duplicate group is compared once and
is only expanded back into users in the final output.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.defaults import MIN_MOVIES
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.sets import (
    bit_length,
    div,
    format_id_list,
    jaccard,
    pair_count,
    power_of_two,
)
from reelkin.operators.cleaning import interactions
from reelkin.operators.pairs import (
    PAIR_KEYS,
    symmetrize_pairs,
    normalize_pair_order,
    side,
)
from reelkin.operators.ranking import select_top_k_per_group
from reelkin.operators.reports import total
from reelkin.operators.skew import find_hot_keys, lookup_join, spread_join
from reelkin.sources.scratch import materialize, materialize_with_stats


def collect_movie_sets(ratings: DataFrame, min_movies: int = MIN_MOVIES) -> DataFrame:
    """Collect each active user's full history into one string for export. Searches use chunks instead."""
    movie_sets = (
        interactions(ratings)
        .groupBy("user_id")
        .agg(F.collect_set("movie_id").alias("movies"))
    )
    return movie_sets.filter(F.size("movies") >= min_movies).select(
        "user_id",
        F.size("movies").cast("long").alias("n_movies"),
        format_id_list("movies").alias("movie_ids"),
    )


@dataclass(frozen=True)
class PrecomputedChunks:
    """Output of ``build_history_chunks``. Pass it in place of the ratings to avoid rescanning and regrouping them."""

    pieces: DataFrame


def build_history_chunks(
    ratings: DataFrame | PrecomputedChunks,
    min_movies: int = MIN_MOVIES,
    user_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the active users' history chunks as ``user_id, n_movies, piece, movies, digest``.

    ``piece`` is the chunk id, while ``n_movies`` and the SHA-256 ``digest`` describe the full history.
    Every user has a chunk 0, and for nearly all users it is the only one.

    Finding the long histories takes an extra pass over the ratings, unless ``user_counts`` lists every
    user with a ``user_count`` that is an upper bound on their row count.
    """
    if isinstance(ratings, PrecomputedChunks):
        return ratings.pieces.filter(F.col("n_movies") >= min_movies)
    user_movies = interactions(ratings)
    max_rows = limits.MAX_GROUP_ROWS.of(ratings.sparkSession)
    if user_counts is None:
        hot_users = find_hot_keys(ratings, ["user_id"], max_rows)
    else:
        hot_users = materialize_with_stats(
            user_counts.filter(F.col("user_count") > max_rows)
            .select("user_id")
            .dropna()
        )
    if hot_users.n_rows:
        unchunked = _build_unchunked_histories(
            user_movies.join(hot_users.for_join, "user_id", "anti")
        )
        chunks = unchunked.unionByName(
            _build_chunked_histories(
                user_movies.join(hot_users.for_join, "user_id", "semi")
            )
        )
    else:
        chunks = _build_unchunked_histories(user_movies)
    return chunks.filter(F.col("n_movies") >= min_movies)


def _chunk_count(spark: SparkSession, size_col: str) -> Column:
    """Return the number of chunks: a power of two, so a longer history's chunks subdivide a shorter one's."""
    return power_of_two(
        bit_length(div(F.col(size_col) - 1, limits.MAX_GROUP_ROWS.of(spark)))
    )


def movie_chunk_id(spark: SparkSession) -> Column:
    """Return the id of the chunk that holds ``movie_id`` in a history of size ``n_movies``."""
    return hash_bucket(_chunk_count(spark, "n_movies"), "movie_id")


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def _build_unchunked_histories(user_movies: DataFrame) -> DataFrame:
    movie_sets = user_movies.groupBy("user_id").agg(
        F.sort_array(F.collect_set("movie_id")).alias("movies")
    )
    return movie_sets.select(
        "user_id",
        F.size("movies").cast("long").alias("n_movies"),
        F.lit(0).alias("piece"),
        "movies",
        _digest(F.col("movies")).alias("digest"),
    )


def _build_chunked_histories(user_movies: DataFrame) -> DataFrame:
    deduplicated = materialize(user_movies.distinct())
    history_sizes = materialize_with_stats(
        deduplicated.groupBy("user_id").agg(F.count("*").alias("n_movies"))
    )
    with_chunk_ids = lookup_join(deduplicated, history_sizes, ["user_id"]).withColumn(
        "piece", movie_chunk_id(user_movies.sparkSession)
    )
    chunks = materialize(
        with_chunk_ids.unionByName(
            history_sizes.rows.withColumn("piece", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("user_id", "n_movies", "piece")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("movies"))
    )
    chunk_digests = F.sort_array(F.collect_list(_digest(F.col("movies"))))
    digest = F.when(F.count("*") == 1, chunk_digests[0]).otherwise(
        _digest(chunk_digests)
    )
    return lookup_join(
        chunks, chunks.groupBy("user_id").agg(digest.alias("digest")), ["user_id"]
    )


def _find_duplicate_groups(chunks: DataFrame) -> DataFrame:
    groups = chunks.filter(F.col("piece") == 0).groupBy("digest", "n_movies")
    group_counts = groups.agg(
        F.min("user_id").alias("leader"), F.count("*").alias("n_copies")
    )
    return group_counts.filter(F.col("n_copies") > 1)


def find_identical_history_groups(ratings: DataFrame) -> DataFrame:
    """Return one row per group of users with identical histories. Pairs are counted without being enumerated."""
    return _find_duplicate_groups(build_history_chunks(ratings, min_movies=1)).select(
        F.col("leader").alias("first_user"),
        F.col("n_copies").alias("n_users"),
        "n_movies",
        pair_count(F.col("n_copies")).alias("n_pairs"),
    )


def user_pair_count() -> Column:
    """Return the number of user pairs that a scored pair of leaders represents."""
    within_group_pairs = pair_count(F.col("n_copies1"))
    return F.when(F.col("user1") == F.col("user2"), within_group_pairs).otherwise(
        F.col("n_copies1") * F.col("n_copies2")
    )


@dataclass(frozen=True)
class UserHistories:
    """Materialized histories of the active users, with duplicates mapped to their leaders.

    A *scored pair* has ``user1 <= user2``, both leaders, and ``n_movies1, n_movies2, n_copies1,
    n_copies2, n_shared, similarity``. A leader's self-pair represents all pairs within its duplicate group.
    """

    pieces: DataFrame
    n_users: int
    n_identical_pairs: int
    most_copies: int
    all_whole: bool

    @classmethod
    def of(
        cls,
        ratings: DataFrame | PrecomputedChunks,
        min_movies: int = MIN_MOVIES,
        user_counts: DataFrame | None = None,
    ) -> UserHistories:
        materialized = materialize_with_stats(
            build_history_chunks(ratings, min_movies, user_counts),
            n_users=F.count_if(F.col("piece") == 0),
        )
        duplicate_groups = materialize_with_stats(
            _find_duplicate_groups(materialized.rows),
            n_pairs=total(pair_count(F.col("n_copies"))),
            most=F.max("n_copies"),
        )
        history_key = ["digest", "n_movies"]
        if duplicate_groups.is_small:
            with_leaders = materialized.rows.join(
                duplicate_groups.for_join, history_key, "left"
            )
        else:
            # A large duplicate group is a hot key in this join, so look up the leaders once, without the movie arrays.
            users = materialized.rows.filter(F.col("piece") == 0).select(
                "user_id", *history_key
            )
            with_leaders = materialized.rows.join(
                materialize(
                    lookup_join(users, duplicate_groups, history_key).drop(*history_key)
                ),
                "user_id",
                "left",
            )
        chunks = with_leaders.select(
            "user_id",
            F.coalesce("leader", "user_id").alias("leader"),
            F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
            "n_movies",
            "piece",
            "movies",
        )
        return cls(
            chunks,
            n_users=materialized.totals["n_users"],
            n_identical_pairs=duplicate_groups.totals["n_pairs"],
            most_copies=duplicate_groups.totals["most"] or 1,
            all_whole=materialized.n_rows == materialized.totals["n_users"],
        )

    def at_least(self, min_movies: int) -> UserHistories:
        """Return the histories that meet a higher activity threshold."""
        filtered = replace(
            self, pieces=self.pieces.filter(F.col("n_movies") >= min_movies)
        )
        n_users, n_ordered_pairs = filtered.members.agg(
            F.count("*"), total(F.col("n_copies") - 1)
        ).first()
        return replace(
            filtered, n_users=n_users, n_identical_pairs=n_ordered_pairs // 2
        )

    @property
    def members(self) -> DataFrame:
        """One row per user: ``user_id, leader, n_copies, n_movies``."""
        return self.pieces.filter(F.col("piece") == 0).drop("piece", "movies")

    @property
    def distinct(self) -> DataFrame:
        """The leaders' history chunks: ``user_id, n_copies, n_movies, piece, movies``."""
        return self.pieces.filter(F.col("user_id") == F.col("leader")).drop("leader")

    def align(self, pairs: DataFrame) -> DataFrame:
        """Join ``movies1`` and ``movies2`` onto leader pairs with history sizes, producing one row per ``part``.

        Each movie hashes to one of ``n_parts`` parts. It appears in both arrays of that part's row if and
        only if both users rated it, and never in both arrays of any other row.
        """
        if self.all_whole:
            full_histories = self.distinct.drop("n_movies", "piece")
            aligned = pairs.join(side(full_histories, 1), "user1").join(
                side(full_histories, 2), "user2"
            )
            return aligned.withColumns({"n_parts": F.lit(1), "part": F.lit(0)})
        chunk_counts = {
            suffix: _chunk_count(pairs.sparkSession, f"n_movies{suffix}")
            for suffix in (1, 2)
        }
        aligned = pairs.withColumn("n_parts", F.greatest(*chunk_counts.values()))
        aligned = aligned.withColumn("part", explode_buckets(F.col("n_parts")))
        for suffix, n_chunks in chunk_counts.items():
            aligned = aligned.withColumn(
                f"piece{suffix}", (F.col("part") % n_chunks).cast("int")
            )
            aligned = aligned.join(
                side(self.distinct.drop("n_movies"), suffix),
                [f"user{suffix}", f"piece{suffix}"],
            )
        return aligned

    def score(self, pairs: DataFrame) -> DataFrame:
        """Score distinct leader pairs with history sizes by the exact Jaccard similarity of their full histories."""
        # Aggregating also stops Spark from inlining the intersection into a downstream filter on its size.
        n_shared = F.sum(F.size(F.array_intersect("movies1", "movies2"))).alias(
            "n_shared"
        )
        scored = (
            self.align(pairs)
            .groupBy(*pairs.columns, "n_copies1", "n_copies2")
            .agg(n_shared)
        )
        return scored.withColumn("similarity", jaccard())

    def identical_pairs(self) -> DataFrame:
        """Return a scored self-pair for each leader that has duplicates."""
        leaders = self.distinct.filter((F.col("piece") == 0) & (F.col("n_copies") > 1))
        return leaders.select(
            *(F.col("user_id").alias(name) for name in PAIR_KEYS),
            *(
                F.col("n_movies").alias(name)
                for name in ("n_movies1", "n_movies2", "n_shared")
            ),
            *(F.col("n_copies").alias(name) for name in ("n_copies1", "n_copies2")),
            F.lit(1.0).alias("similarity"),
        )

    def expand(self, scored_pairs: DataFrame, lowest: int | None = None) -> DataFrame:
        """Expand scored pairs of leaders into the user pairs they represent, with ``user1 < user2``.

        Top-k queries that break ties by lowest id can set ``lowest`` to expand only that many ids per duplicate group.
        """
        duplicates = self.members.filter(F.col("n_copies") > 1)
        max_group_size = self.most_copies
        if lowest is not None and lowest < max_group_size:
            duplicates = select_top_k_per_group(
                duplicates, ["leader"], ["user_id"], lowest
            )
            max_group_size = lowest
        pairs = scored_pairs.withColumnsRenamed(
            {"user1": "leader1", "user2": "leader2"}
        )
        for suffix in (1, 2):
            leader_col = f"leader{suffix}"
            user_col = f"user{suffix}"
            users = side(duplicates.select("user_id", "leader"), suffix)
            if max_group_size**2 <= limits.MAX_JOIN_ROWS.of(scored_pairs.sparkSession):
                pairs = pairs.join(users, leader_col, "left").withColumn(
                    user_col, F.coalesce(user_col, leader_col)
                )
            else:
                materialized = materialize(pairs)
                is_singleton = F.col(f"n_copies{suffix}") == 1
                expanded = spread_join(
                    materialized.filter(~is_singleton), users, [leader_col]
                )
                pairs = (
                    materialized.filter(is_singleton)
                    .withColumn(user_col, F.col(leader_col))
                    .unionByName(expanded)
                )
        dedup_condition = (F.col("leader1") != F.col("leader2")) | (
            F.col("user1") < F.col("user2")
        )
        return normalize_pair_order(
            pairs.filter(dedup_condition).drop(
                "leader1", "leader2", "n_copies1", "n_copies2"
            )
        )

    def expand_around(self, scored_pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Like ``expand``, but only for pairs with a selected user. ``members`` has ``user_id, leader, is_chosen``.

        One side is filtered first, so a selected user in a large duplicate group produces one row per match
        rather than one per pair in the group.
        """
        pairs = symmetrize_pairs(scored_pairs.select(*PAIR_KEYS, "similarity")).toDF(
            "leader1", "leader2", "similarity"
        )
        for suffix, users in ((1, members.filter("is_chosen")), (2, members)):
            if self.most_copies**2 <= limits.MAX_JOIN_ROWS.of(
                scored_pairs.sparkSession
            ):
                pairs = pairs.join(side(users, suffix), f"leader{suffix}")
            else:
                pairs = spread_join(
                    materialize(pairs), side(users, suffix), [f"leader{suffix}"]
                )
        return normalize_pair_order(
            pairs.filter("user1 < user2 OR NOT is_chosen2").select(
                *PAIR_KEYS, "similarity"
            )
        )

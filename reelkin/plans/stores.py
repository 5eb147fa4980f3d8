"""Versioned tables that are updated incrementally by both batch and streaming jobs.

Each update reads its tables as of the previous version and writes the next one. A retry after an
interruption therefore sees the same input and skips the tables that were already written. Tables that grow
are sharded by their lookup key, so an update reads only the shards affected by its batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.defaults import MIN_MOVIES
from reelkin.operators import changes as feed
from reelkin.operators.buckets import Buckets
from reelkin.operators.histories import (
    PrecomputedChunks,
    UserHistories,
    build_history_chunks,
)
from reelkin.operators.lsh import BUCKET_KEYS, BandIndex, user_buckets
from reelkin.operators.minhash import HashFamily
from reelkin.operators.pairs import PAIR_KEYS
from reelkin.operators.popularity import movie_stats
from reelkin.operators.profiling import count_ratings_per_user
from reelkin.operators.skew import lookup_join
from reelkin.sources import files
from reelkin.sources.schemas import (
    DOUBLE,
    LONG,
    RATING_CHANGES,
    SCORED_PAIRS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from reelkin.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from reelkin.sources.versioned import RowFilter, VersionedTable

STORED_RATINGS = build_schema(
    user_id=LONG,
    movie_id=LONG,
    rating=DOUBLE,
    rated_at=TIMESTAMP,
    change_id=LONG,
    previous_rating=DOUBLE,
)
QUARANTINED_CHANGES = StructType(list(RATING_CHANGES)).add("reason", STRING)
MOVIE_STATS = build_schema(movie_id=LONG, rating_sum=DOUBLE, rating_count=LONG)
USER_BUCKETS = build_schema(user_id=LONG, band=LONG, bucket=STRING, n_movies=LONG)

# Returns the current ratings of the users that match a filter.
RatingSource = Callable[[RowFilter], DataFrame]


def make_table_opener(
    spark: SparkSession, store_dir: str
) -> Callable[..., VersionedTable]:
    """Return a function that opens a store's tables by name."""
    return lambda name, *args, **kwargs: VersionedTable(
        spark, files.join(store_dir, name), *args, **kwargs
    )


def pin_parameters(spark: SparkSession, store_dir: str, **parameters) -> None:
    """Persist a store's build parameters on first use, and raise ``ValueError`` if they differ later."""
    path = files.join(store_dir, "_parameters.json")
    requested_json = json.dumps(parameters, sort_keys=True) + "\n"
    stored_json = files.read_text(spark, path) or ""
    if not stored_json.endswith("\n"):
        files.write_text(spark, path, requested_json)
    elif stored_json != requested_json:
        raise ValueError(
            f"The store {store_dir} was built with other parameters; see {path}."
        )


def make_key_filter(keys: DataFrame | MaterializedTable) -> RowFilter:
    """Build a semi-join filter on the given distinct keys, allowing for any number of rows per key."""
    key_table = (
        keys if isinstance(keys, MaterializedTable) else materialize_with_stats(keys)
    )
    return RowFilter(
        key_table.rows,
        lambda df: lookup_join(df, key_table, key_table.rows.columns, "semi"),
    )


def make_unique_key_filter(batch: MaterializedTable, keys: Sequence[str]) -> RowFilter:
    """Build a semi-join filter for stored rows whose unique key is in the batch. Unique keys cannot be skewed."""
    return RowFilter(batch.rows, lambda df: df.join(batch.for_join, list(keys), "semi"))


def increment_totals(
    table: VersionedTable, version: int, increments_df: DataFrame
) -> None:
    """Add the increments, one row per key, to a table of running totals."""
    if version > 0:
        batch = materialize_with_stats(increments_df)
        previous_df = table.read(version - 1, make_unique_key_filter(batch, table.keys))
        sum_exprs = (
            F.sum(name).alias(name)
            for name in table.schema.names
            if name not in table.keys
        )
        increments_df = (
            previous_df.unionByName(batch.rows).groupBy(*table.keys).agg(*sum_exprs)
        )
    table.upsert(version, increments_df)


def append_new_rows(table: VersionedTable, version: int, df: DataFrame) -> DataFrame:
    """Append the distinct rows that are not already in an append-only table, and return the appended rows."""
    df = df.select(*table.schema.names).distinct()
    if version > 0:
        batch = materialize_with_stats(df)
        existing_df = table.read(version - 1, make_unique_key_filter(batch, df.columns))
        df = batch.rows.join(existing_df, df.columns, "anti")
    table.upsert(version, df)
    return table.written_in(version)


class RatingStore:
    """Stores the latest rating per user and movie, quarantined invalid changes, and per-movie statistics."""

    def __init__(self, spark: SparkSession, store_dir: str):
        open_table = make_table_opener(spark, store_dir)
        self.ratings = open_table(
            "ratings", STORED_RATINGS, feed.RATING_KEY, sharded_by=["user_id"]
        )
        self.quarantine = open_table(
            "quarantine", QUARANTINED_CHANGES, ["change_id"], sharded_by=["change_id"]
        )
        self.stats = open_table("movie_stats", MOVIE_STATS, ["movie_id"])

    def start_from(self, clean_df: DataFrame) -> None:
        """Write the cleaned ratings as version 0."""
        self.ratings.replace(
            0,
            clean_df.withColumns(
                {"change_id": F.lit(None), "previous_rating": F.lit(None)}
            ),
        )

    def current(
        self, version: int | None = None, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return the non-deleted ratings, each with the ``change_id`` that set it, if any."""
        return (
            self.ratings.read(version, row_filter)
            .filter(F.col("rating").isNotNull())
            .drop("previous_rating")
        )

    def apply(self, version: int, changes_df: DataFrame) -> None:
        """Quarantine invalid changes and upsert the effective changes as the given version."""
        self.quarantine.upsert(version, feed.filter_invalid_changes(changes_df))
        latest_changes = materialize_with_stats(feed.get_latest_changes(changes_df))
        previous_df = self.ratings.read(
            version - 1, make_unique_key_filter(latest_changes, feed.RATING_KEY)
        )
        self.ratings.upsert(
            version, feed.get_effective_changes(latest_changes.rows, previous_df)
        )

    def refresh_stats(self) -> None:
        """Sync the statistics to the latest ratings version, updating only the movies that changed."""
        latest_version = self.ratings.version
        if self.stats.version < 0:
            self.stats.replace(
                latest_version, movie_stats(self.current(latest_version))
            )
        for version in range(self.stats.version + 1, latest_version + 1):
            increment_totals(
                self.stats,
                version,
                feed.compute_movie_stat_deltas(self.ratings.written_in(version)),
            )


@dataclass(frozen=True)
class AffectedUsers:
    """The ``users`` whose movie sets changed, with their old buckets (``before``) and new history chunks (``pieces``)."""

    users: MaterializedTable
    before: DataFrame
    pieces: DataFrame


class TwinStore:
    """Stores active users' LSH buckets, by user and by bucket, and candidate pairs that meet ``min_similarity``."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        hash_family: HashFamily,
        min_movies: int = MIN_MOVIES,
        min_similarity: float = 0.0,
    ):
        open_table = make_table_opener(spark, store_dir)
        self.buckets = open_table(
            "user_buckets", USER_BUCKETS, ["user_id", "band"], sharded_by=["user_id"]
        )
        self.members = open_table(
            "bucket_users",
            USER_BUCKETS,
            [*BUCKET_KEYS, "user_id"],
            sharded_by=BUCKET_KEYS,
        )
        self.pairs = open_table("pairs", SCORED_PAIRS, PAIR_KEYS, sharded_by=["user1"])
        self.family = hash_family
        self.min_movies = min_movies
        self.min_similarity = min_similarity
        pin_parameters(
            spark,
            store_dir,
            hashes=hash_family.hashes,
            min_movies=min_movies,
            min_similarity=min_similarity,
        )

    def build(self, version: int, ratings_df: DataFrame) -> None:
        """Build all tables from a full snapshot of the ratings."""
        index = BandIndex.of(ratings_df, self.family, self.min_movies)
        self.buckets.replace(version, index.member_buckets())
        self.members.replace(version, self.buckets.read(version))
        self.pairs.replace(
            version,
            index.histories.expand(index.scored_candidates(self.min_similarity)),
        )

    def load_touched(
        self, version: int, changes_df: DataFrame, load_ratings: RatingSource
    ) -> AffectedUsers:
        """Load the inputs shared by the bucket and pair updates. ``changes_df`` has a row per inserted or deleted rating."""
        change_counts_df = materialize(count_ratings_per_user(changes_df))
        users = materialize_with_stats(change_counts_df.select("user_id"))
        old_buckets_df = materialize(
            self.buckets.read(version - 1, make_key_filter(users))
        )
        # A history grows by at most its number of changes, and users missing from the index were below min_movies.
        size_upper_bound = F.coalesce(
            F.max("n_movies"), F.lit(self.min_movies)
        ) + F.max("user_count")
        combined_df = change_counts_df.unionByName(
            old_buckets_df.select("user_id", "n_movies"), allowMissingColumns=True
        )
        counts_df = combined_df.groupBy("user_id").agg(
            size_upper_bound.alias("user_count")
        )
        return AffectedUsers(
            users,
            old_buckets_df,
            materialize(
                build_history_chunks(
                    load_ratings(make_key_filter(users)), self.min_movies, counts_df
                )
            ),
        )

    def update_buckets(self, version: int, affected: AffectedUsers) -> None:
        """Rehash the affected users and remove those who are no longer active from the index."""
        new_buckets_df = materialize(
            user_buckets(
                PrecomputedChunks(affected.pieces), self.family, self.min_movies
            )
        )
        self.buckets.upsert(
            version,
            new_buckets_df,
            remove=affected.before.join(
                new_buckets_df, list(self.buckets.keys), "anti"
            ),
        )

    def update_pairs(
        self, version: int, affected: AffectedUsers, load_ratings: RatingSource
    ) -> None:
        """Recompute the affected users' pairs, loading histories only for users who share a bucket with them."""
        old_buckets_df = affected.before
        new_buckets_df = self.buckets.written_in(version)
        self.members.upsert(
            version,
            new_buckets_df,
            remove=old_buckets_df.join(new_buckets_df, list(self.members.keys), "anti"),
        )

        neighbors_df = materialize(
            self.members.read(
                version, make_key_filter(new_buckets_df.select(*BUCKET_KEYS).distinct())
            )
        )
        histories = self._histories_of(neighbors_df, affected, load_ratings)
        flagged_df = _flag_affected_users(histories.members, affected.users, "user_id")
        members_df = materialize(
            flagged_df.select(
                "user_id", "leader", F.col("user_id_touched").alias("is_chosen")
            )
        )
        leaders_df = members_df.groupBy(F.col("leader").alias("user_id")).agg(
            F.bool_or("is_chosen").alias("probe")
        )
        buckets = Buckets.of(neighbors_df.join(leaders_df, "user_id"), BUCKET_KEYS)
        scored_df = buckets.compare(histories, self.min_similarity).unionByName(
            histories.identical_pairs()
        )
        new_pairs_df = materialize(histories.expand_around(scored_df, members_df))

        # Any user paired with an affected user shared one of their old buckets, which identifies the shards to read.
        old_neighbors_df = self.members.read(
            version - 1, make_key_filter(old_buckets_df.select(*BUCKET_KEYS).distinct())
        )

        def filter_affected_pairs(pairs_df: DataFrame) -> DataFrame:
            flagged_pairs_df = _flag_affected_users(
                _flag_affected_users(pairs_df, affected.users, "user1"),
                affected.users,
                "user2",
            )
            return flagged_pairs_df.filter("user1_touched OR user2_touched").select(
                *pairs_df.columns
            )

        old_pairs_df = self.pairs.read(
            version - 1,
            RowFilter(
                old_neighbors_df.withColumnRenamed("user_id", "user1"),
                filter_affected_pairs,
            ),
        )
        self.pairs.upsert(
            version,
            new_pairs_df,
            remove=old_pairs_df.join(new_pairs_df, PAIR_KEYS, "anti"),
        )

    def _histories_of(
        self,
        neighbors_df: DataFrame,
        affected: AffectedUsers,
        load_ratings: RatingSource,
    ) -> UserHistories:
        """Return the histories of all users in the affected buckets, reading only those not already loaded."""
        unaffected_df = neighbors_df.join(affected.users.for_join, "user_id", "anti")
        counts_df = materialize(
            unaffected_df.select(
                "user_id", F.col("n_movies").alias("user_count")
            ).distinct()
        )
        chunks_df = build_history_chunks(
            load_ratings(make_key_filter(counts_df.select("user_id"))),
            self.min_movies,
            counts_df,
        )
        # With an empty hash family, the affected users do not belong to any bucket.
        if self.family.hashes:
            chunks_df = chunks_df.unionByName(affected.pieces)
        return UserHistories.of(PrecomputedChunks(chunks_df), self.min_movies)


def _flag_affected_users(
    df: DataFrame, users: MaterializedTable, column: str
) -> DataFrame:
    """Add a boolean ``<column>_touched`` column that is true where the ID in ``column`` is in ``users``."""
    flags = users.renamed(
        lambda ids_df: ids_df.selectExpr(
            f"user_id AS {column}", f"true AS {column}_touched"
        )
    )
    return lookup_join(df, flags, [column], "left").fillna(False, [f"{column}_touched"])

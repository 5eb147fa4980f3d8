"""Banded LSH search for similar users: users who share a bucket become candidates and are then compared exactly."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import MIN_MOVIES
from reelkin.functions.sets import pair_count
from reelkin.operators.buckets import Buckets
from reelkin.operators.histories import (
    PrecomputedChunks,
    UserHistories,
    build_history_chunks,
)
from reelkin.operators.minhash import HashFamily, compute_band_buckets
from reelkin.operators.pairs import side
from reelkin.operators.skew import lookup_join

BUCKET_KEYS = ["band", "bucket"]


def user_buckets(
    ratings: DataFrame | PrecomputedChunks,
    hash_family: HashFamily,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Return ``user_id, n_movies, band, bucket`` for every active user, including those with duplicate histories."""
    return compute_band_buckets(
        build_history_chunks(ratings, min_movies).drop("digest"), hash_family
    )


def compute_bucket_sizes(buckets: DataFrame) -> DataFrame:
    """Compute the user count, pair count and lowest user id of each bucket."""
    return buckets.groupBy(*BUCKET_KEYS).agg(
        F.count("*").alias("n_users"),
        pair_count(F.count("*")).alias("n_pairs"),
        F.min("user_id").alias("first_user"),
    )


@dataclass(frozen=True)
class BandIndex:
    """LSH index of user histories and their leaders' bucket entries (``user_id, n_copies, n_movies, band, bucket``)."""

    histories: UserHistories
    buckets: Buckets

    @classmethod
    def of(
        cls,
        ratings: DataFrame | UserHistories,
        hash_family: HashFamily,
        min_movies: int = MIN_MOVIES,
    ) -> BandIndex:
        """Build an index from ratings, or from ``UserHistories`` shared between indexes (ignoring ``min_movies``)."""
        histories = (
            ratings
            if isinstance(ratings, UserHistories)
            else UserHistories.of(ratings, min_movies)
        )
        return cls(
            histories,
            Buckets.of(
                compute_band_buckets(histories.distinct, hash_family), BUCKET_KEYS
            ),
        )

    def at_least(self, min_movies: int) -> BandIndex:
        """Filter the index to a higher activity threshold without rehashing."""
        entries = self.buckets.entries.filter(F.col("n_movies") >= min_movies)
        return BandIndex(
            self.histories.at_least(min_movies), replace(self.buckets, entries=entries)
        )

    def member_buckets(self) -> DataFrame:
        """Return ``user_id, n_movies, band, bucket`` for every user. Duplicates inherit their leader's buckets."""
        by_leader = self.buckets.entries.groupBy(F.col("user_id").alias("leader"))
        leader_buckets = by_leader.agg(
            F.collect_list(F.struct(*BUCKET_KEYS)).alias("keys")
        )
        return lookup_join(self.histories.members, leader_buckets, ["leader"]).select(
            "user_id", "n_movies", F.inline("keys")
        )

    def scored_candidates(self, min_similarity: float = 0) -> DataFrame:
        """Return the candidates that reach ``min_similarity``, as scored pairs of leaders."""
        return self.buckets.compare(self.histories, min_similarity).unionByName(
            self.histories.identical_pairs()
        )

    def candidate_pairs(self) -> DataFrame:
        """Return all candidates as user pairs, with their exact similarity and number of matching bands, ``n_bands``."""
        with_band_counts = self.with_shared_bands(self.scored_candidates()).withColumn(
            "n_bands", F.size("bands").cast("long")
        )
        return self.histories.expand(with_band_counts.drop("bands"))

    def with_shared_bands(self, pairs: DataFrame) -> DataFrame:
        """Add the matching ``bands`` to each pair of leaders. The array is empty for non-candidates."""
        map_entry = F.struct(F.xxhash64(*BUCKET_KEYS), "band")
        band_maps = self.buckets.entries.groupBy("user_id").agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("bands")
        )
        joined = pairs.join(side(band_maps, 1), "user1", "left").join(
            side(band_maps, 2), "user2", "left"
        )
        shared_keys = F.array_intersect(F.map_keys("bands1"), F.map_keys("bands2"))
        bands = F.sort_array(F.transform(shared_keys, lambda key: F.col("bands1")[key]))
        return joined.select(*pairs.columns, bands.alias("bands"))

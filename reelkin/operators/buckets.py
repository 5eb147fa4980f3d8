"""Pairwise comparison of users who share a bucket, robust to skewed bucket sizes.

Small buckets are self-joined on ids only, and each distinct pair is then joined to its two histories.
That shuffles one row per pair, so hot buckets are instead partitioned into tiles of bounded size, and
each task compares two blocks of histories with a single matrix multiplication. Callers that only need
aggregates or graph edges can reduce the pairs within each tile, so they are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.sets import (
    max_symmetric_difference,
    as_fraction,
    jaccard,
    meets_threshold,
)
from reelkin.kernels import user_tiles
from reelkin.operators.histories import UserHistories
from reelkin.operators.pairs import SIZED_PAIR_COLUMNS, normalize_pair_order, side
from reelkin.operators.skew import find_hot_keys
from reelkin.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

_BITMAP_COLUMNS = [f"bitmap_{suffix}" for suffix in "abcdefgh"]
_TILE_PAIRS_SCHEMA = ", ".join(
    f"{name} long"
    for name in [*SIZED_PAIR_COLUMNS, "n_copies1", "n_copies2", "n_shared"]
)


def add_parity_bitmaps(entries: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add a 512-bit parity bitmap of the user's history to each entry, to prune false-positive candidates.

    The Hamming distance of two bitmaps is at most the size of the histories' symmetric difference (Sandes et al. 2020),
    so a few bit counts in the join discard most pairs below a similarity threshold, with no false negatives.
    """
    movies = chunks.select("user_id", F.explode("movies").alias("movie_id"))
    bits = movies.select(
        "user_id",
        hash_bucket(64 * len(_BITMAP_COLUMNS), F.lit("bitmap"), "movie_id").alias(
            "bit"
        ),
    )
    bitmap_exprs = (
        f"bit_xor(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L)) AS {name}"
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    return entries.join(
        bits.groupBy("user_id").agg(*map(F.expr, bitmap_exprs)), "user_id"
    )


@dataclass(frozen=True)
class Buckets:
    """Materialized bucket entries of leaders (``user_id, n_movies`` and the bucket ``keys``), plus the hot keys.

    If the entries have a boolean ``probe`` column, two entries are paired only if at least one is a probe.
    """

    entries: DataFrame
    keys: list[str]
    crowded: MaterializedTable

    @classmethod
    def of(cls, entries: DataFrame, keys: Sequence[str]) -> Buckets:
        materialized = materialize(entries)
        return cls(
            materialized,
            list(keys),
            find_hot_keys(
                materialized, keys, limits.MAX_BUCKET_USERS.of(entries.sparkSession)
            ),
        )

    @property
    def in_small(self) -> DataFrame:
        """The entries outside the hot buckets."""
        return (
            self.entries.join(self.crowded.for_join, self.keys, "anti")
            if self.crowded.n_rows
            else self.entries
        )

    @property
    def in_crowded(self) -> DataFrame:
        return self.entries.join(self.crowded.for_join, self.keys, "semi")

    def meetings(self) -> DataFrame:
        """Self-join the small buckets into pairs of entries, with columns suffixed 1 and 2."""
        entries = probes = self.in_small
        dedup_condition = F.col("user1") < F.col("user2")
        if "probe" in entries.columns:
            dedup_condition = dedup_condition | ~F.col("probe2")
            probes = entries.filter("probe")
        return (
            side(probes, 1, *self.keys)
            .join(side(entries, 2, *self.keys), self.keys)
            .filter(dedup_condition)
        )

    def compare(
        self,
        histories: UserHistories,
        min_similarity: float | Fraction = 0,
        best: int | None = None,
    ) -> DataFrame:
        """Return the distinct scored pairs of different leaders that share a bucket and reach ``min_similarity``.

        Set ``best`` to k if only each user's top k matches are needed; tiles then prune pairs that
        cannot be in the top k.
        """
        scored = self.compare_small(histories, min_similarity)
        if self.crowded.n_rows:
            tile_pairs = self.reduce_tiles(
                histories.distinct,
                min_similarity,
                partial(user_tiles.pairs, k=best),
                _TILE_PAIRS_SCHEMA,
            )
            scored = scored.unionByName(tile_pairs.withColumn("similarity", jaccard()))
        return (
            normalize_pair_order(scored).distinct()
            if "probe" in self.entries.columns
            else scored
        )

    def compare_small(
        self, histories: UserHistories, min_similarity: float | Fraction = 0
    ) -> DataFrame:
        """Return the pairs from ``compare`` that share a small bucket."""
        threshold = as_fraction(min_similarity)
        min_difference = F.abs(F.col("n_movies1") - F.col("n_movies2"))
        if _BITMAP_COLUMNS[0] in self.entries.columns:
            min_difference = F.greatest(
                min_difference,
                F.expr(" + ".join(f"bit_count({c}1 ^ {c}2)" for c in _BITMAP_COLUMNS)),
            )
        candidates = self.meetings().filter(
            min_difference
            <= max_symmetric_difference(
                F.col("n_movies1") + F.col("n_movies2"), threshold
            )
        )
        return histories.score(
            candidates.select(*SIZED_PAIR_COLUMNS).distinct()
        ).filter(meets_threshold(threshold))

    def reduce_tiles(
        self,
        chunks: DataFrame,
        min_similarity: float | Fraction,
        kernel: Callable[[user_tiles.Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply a kernel to the hot buckets' tiles, which cover all pairs that share no small bucket.

        ``chunks`` holds the leaders' history chunks, with any other columns the kernel needs.
        """
        spark = self.entries.sparkSession
        threshold = as_fraction(min_similarity)
        is_probe = F.col("probe") if "probe" in self.entries.columns else F.lit(True)
        max_task_values = limits.MAX_TASK_VALUES.of(spark)

        def count_blocks(condition: Column) -> Column:
            blocks_by_users = F.count_if(condition) / (math.sqrt(max_task_values) / 2)
            return F.ceil(
                F.greatest(
                    blocks_by_users,
                    F.sum(F.when(condition, F.col("n_movies"))) / (max_task_values / 2),
                )
            )

        grid_shape = count_blocks(is_probe).alias("rows"), count_blocks(
            F.lit(True)
        ).alias("columns")
        grids = materialize_with_stats(
            self.in_crowded.groupBy(*self.keys)
            .agg(*grid_shape)
            .filter(F.col("rows") > 0)
        )
        hot_entries = self._seats(grids, is_probe).join(chunks.drop("piece"), "user_id")
        tile_keys = [*self.keys, "row", "column"]

        def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
            assigned = df.withColumn(
                hash_axis, hash_bucket(F.col(hash_axis + "s"), "user_id")
            )
            replicated = assigned.withColumn(
                replicate_axis, explode_buckets(F.col(replicate_axis + "s"))
            )
            return (
                replicated.toDF(*replicated.columns)
                .repartition(limits.get_shuffle_partitions(spark), *tile_keys)
                .groupBy(*tile_keys)
            )

        tiles = group_by_tile(hot_entries.filter("probe"), "row", "column").cogroup(
            group_by_tile(hot_entries, "column", "row")
        )
        return tiles.applyInArrow(
            lambda left, right: kernel(user_tiles.Tile.of(left, right, threshold)),
            schema,
        )

    def _seats(self, grids: MaterializedTable, is_probe: Column) -> DataFrame:
        """Return the hot buckets' entries with their grid shape and the ranks of the user's ``earlier`` buckets.

        Small buckets rank before all hot ones. Each pair is emitted only by its first bucket, which avoids duplicates.
        """
        key_hash = F.shiftrightunsigned(F.xxhash64(*self.keys), 1)
        ranked = self.entries.join(grids.for_join, self.keys, "left").withColumns(
            {
                "probe": is_probe,
                "rank": F.when(F.col("rows").isNull(), -1 - key_hash).otherwise(
                    key_hash
                ),
            }
        )
        hot_entry = F.when(
            F.col("rows").isNotNull(),
            F.struct(*self.keys, "rank", "probe", "rows", "columns"),
        )
        per_user = ranked.groupBy("user_id").agg(
            F.collect_list(hot_entry).alias("seats"),
            F.collect_list(F.when(F.col("probe"), F.col("rank"))).alias("ranks"),
        )
        hot_entries = per_user.select("user_id", "ranks", F.inline("seats"))
        return hot_entries.withColumn(
            "earlier", F.filter("ranks", lambda rank: rank < F.col("rank"))
        ).drop("rank", "ranks")

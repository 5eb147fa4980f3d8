"""Item-item similarity by audience overlap, and item-based recommendations.

Co-occurrence counts are the product of the user-movie matrix with its transpose. Exploding each user's movie
pairs would be quadratic in history length, so the product is computed in tiles instead: each task takes two
blocks of movies and one shard of users, and accumulates counts in memory. A tile's shards are then summed as
whole count blocks, and only each movie's top cells are emitted as rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.defaults import NUM_RECOMMENDATIONS, MIN_AUDIENCE_SIZE, NUM_NEIGHBORS
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.ratings import is_relevant
from reelkin.functions.sets import div, pair_count
from reelkin.kernels import overlaps, user_lists
from reelkin.operators.cleaning import interactions
from reelkin.operators.list_lookup import with_movies
from reelkin.operators.profiling import count_users_per_movie
from reelkin.operators.ranking import SkewAwareGroups, select_top_k_per_group
from reelkin.operators.reports import total
from reelkin.operators.skew import lookup_join, repartition_for_replication
from reelkin.sources.scratch import MaterializedTable, materialize_with_stats

_MIN_BLOCKS = 3
_SHARDS_PER_SUM = 8
_SCORE_DECIMALS = 9
_COUNTS = "task int, counts binary"
_ENTRIES = "user_id long, pos long, movie_id long, n_backers long, score double"


@dataclass(frozen=True)
class _TileLayout:
    """Partitioning scheme with one task per user shard and tile of the matrix's upper triangle."""

    n_blocks: int
    n_shards: int

    def task(self, block_col: str, other_block_col: str, shard: Column) -> Column:
        tile_id = pair_count(F.greatest(block_col, other_block_col) + 1) + F.least(
            block_col, other_block_col
        )
        return (tile_id * self.n_shards + shard).cast("int").alias("task")

    def merged(
        self, counts: DataFrame, n_shards: int
    ) -> tuple[_TileLayout, GroupedData]:
        """Return a layout reduced to ``n_shards`` shards, and ``counts`` regrouped by its task IDs."""
        merged_layout = replace(self, n_shards=n_shards)
        task_id = F.col("task")
        new_task_id = (
            div(task_id, self.n_shards) * n_shards + task_id % self.n_shards % n_shards
        )
        return merged_layout, merged_layout.grouped(
            counts.withColumn("task", new_task_id.cast("int"))
        )

    def grouped(self, rows: DataFrame) -> GroupedData:
        n_tasks = self.n_blocks * (self.n_blocks + 1) // 2 * self.n_shards
        return rows.repartitionById(n_tasks, "task").groupBy("task")


def find_similar_movies(
    ratings: DataFrame, k: int = NUM_NEIGHBORS, min_audience: int = MIN_AUDIENCE_SIZE
) -> DataFrame:
    """Find each movie's k nearest neighbors by exact Jaccard similarity, among movies that meet ``min_audience``."""
    eligible_movies = materialize_with_stats(
        count_users_per_movie(ratings).filter(F.col("audience") >= min_audience),
        n_ratings=total("audience"),
    )
    max_task_values = limits.MAX_TASK_VALUES.of(ratings.sparkSession)
    n_blocks = max(
        math.ceil(eligible_movies.n_rows / math.isqrt(max_task_values)), _MIN_BLOCKS
    )
    layout = _TileLayout(
        n_blocks,
        n_shards=max(
            math.ceil(
                2 * eligible_movies.totals["n_ratings"] / n_blocks / max_task_values
            ),
            1,
        ),
    )

    offset = F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    indexed_movies = eligible_movies.rows.withColumn(
        "block", hash_bucket(n_blocks, "movie_id")
    ).withColumn("offset", offset)
    movies = materialize_with_stats(indexed_movies, last=F.max("offset"))
    block_size = (movies.totals["last"] or 0) + 1
    users_by_task = _group_users_by_task(
        lookup_join(interactions(ratings), movies, ["movie_id"]), layout
    )
    counts = users_by_task.applyInArrow(
        lambda user_offsets: overlaps.count_cooccurrences(user_offsets, block_size),
        _COUNTS,
    )
    while layout.n_shards > _SHARDS_PER_SUM:
        layout, shards = layout.merged(
            counts, math.ceil(layout.n_shards / _SHARDS_PER_SUM)
        )
        counts = shards.applyInArrow(
            lambda blocks: overlaps.merge_blocks(blocks, block_size), _COUNTS
        )
    layout, shards = layout.merged(counts, 1)
    cells = shards.cogroup(_group_movies_by_task(movies, layout)).applyInArrow(
        lambda blocks, tile_movies: overlaps.top_k_movie_pairs(
            blocks, tile_movies, block_size, k
        ),
        "movie1 long, movie2 long, n_shared long",
    )
    return _rank_neighbors(cells, eligible_movies.for_join, k)


def _group_users_by_task(
    indexed_ratings: DataFrame, layout: _TileLayout
) -> GroupedData:
    """Group each user's row and column offsets per tile by task. The block size bounds the length of both arrays."""
    block_offsets = indexed_ratings.groupBy("user_id", "block").agg(
        F.collect_set("offset")
    )
    return layout.grouped(
        block_offsets.toDF("user_id", "row_block", "rows")
        .join(
            block_offsets.toDF("user_id", "column_block", "columns").hint("merge"),
            "user_id",
        )
        .filter(F.col("row_block") <= F.col("column_block"))
        .select(
            layout.task(
                "row_block", "column_block", hash_bucket(layout.n_shards, "user_id")
            ),
            "rows",
            "columns",
        )
    )


def _group_movies_by_task(
    movies: MaterializedTable, layout: _TileLayout
) -> GroupedData:
    """Replicate each movie to every tile that uses its block for rows or columns, and group by task."""
    repartitioned = repartition_for_replication(
        movies.rows, "movie_id", movies.n_rows * layout.n_blocks
    )
    replicated = repartitioned.withColumn("other", explode_buckets(layout.n_blocks))
    return layout.grouped(
        replicated.select(
            layout.task("block", "other", F.lit(0)),
            "movie_id",
            "audience",
            "offset",
            (F.col("block") <= F.col("other")).alias("is_row"),
            (F.col("block") >= F.col("other")).alias("is_column"),
        )
    )


def _rank_neighbors(cells: DataFrame, audiences: DataFrame, k: int) -> DataFrame:
    for suffix in (1, 2):
        cells = cells.join(
            audiences.toDF(f"movie{suffix}", f"audience{suffix}"), f"movie{suffix}"
        )
    directed_pairs = cells.selectExpr(
        "stack(2, movie1, movie2, movie2, movie1) AS (movie_id, neighbor_id)",
        "n_shared",
        "n_shared / (audience1 + audience2 - n_shared) AS similarity",
    )
    top_neighbors = select_top_k_per_group(
        directed_pairs, ["movie_id"], [-F.col("similarity"), "neighbor_id"], k
    )
    return top_neighbors.select(
        "movie_id", "pos", "neighbor_id", "n_shared", "similarity"
    )


def recommend_by_neighbors(
    train: DataFrame, neighbors: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend each user's top k unrated movies, scored by summed similarity to the liked movies they are neighbors of.

    Each movie's neighbors are collected into one short list, and scores are summed where the user's ratings are
    already colocated. Only the top scores are emitted as rows, unless the history is too large for one task.
    """
    entries = F.collect_list(F.struct("neighbor_id", "similarity")).alias("entries")
    neighbors_by_movie = (
        neighbors.withColumn("neighbor_id", F.col("neighbor_id").cast("long"))
        .groupBy("movie_id")
        .agg(entries)
    )
    neighbor_lists = materialize_with_stats(
        neighbors_by_movie.select(
            "movie_id", "entries.neighbor_id", "entries.similarity"
        )
    )

    def score_candidates(ratings: DataFrame) -> DataFrame:
        # Add each rated movie as a candidate with null similarity, which marks it as seen.
        seen_marker = F.array(
            F.struct(
                F.col("movie_id").alias("neighbor_id"),
                F.lit(None).cast("double").alias("similarity"),
            )
        )
        candidate_array = F.coalesce(
            F.when(
                is_relevant(),
                F.concat(seen_marker, F.arrays_zip("neighbor_id", "similarity")),
            ),
            seen_marker,
        )
        candidates = lookup_join(ratings, neighbor_lists, ["movie_id"], "left").select(
            "user_id", F.inline(candidate_array)
        )
        scores = candidates.groupBy(
            "user_id", F.col("neighbor_id").alias("movie_id")
        ).agg(
            F.count("similarity").alias("n_backers"),
            F.sum("similarity").alias("score"),
            F.count("*").alias("n_offers"),
        )
        return scores.filter("n_backers = n_offers")

    user_groups = SkewAwareGroups.of(train, ["user_id"])
    movie_id = F.col("movie_id").cast("long")
    histories = user_groups.ordinary.groupBy("user_id").agg(
        F.collect_list(movie_id).alias("seen"),
        F.collect_list(F.when(is_relevant(), movie_id)).alias("liked"),
    )
    kernel = partial(user_lists.best_backed, k=k, decimals=_SCORE_DECIMALS)
    histories = histories.withColumn("user_id", F.col("user_id").cast("long"))
    recommendations = with_movies(histories, "liked", neighbor_lists)(kernel, _ENTRIES)
    if user_groups.hot is None:
        return recommendations
    sort_order = [-F.round("score", _SCORE_DECIMALS), "movie_id"]
    return recommendations.union(
        select_top_k_per_group(
            score_candidates(user_groups.hot), ["user_id"], sort_order, k
        ).select(*recommendations.columns)
    )

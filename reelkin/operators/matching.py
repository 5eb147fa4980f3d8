"""Exact top-k by dot product between two tables of vectors of any size.

The score matrix is partitioned into bounded-size tiles, one per task. Each task keeps only the top k items
per query, so the full matrix is never materialized as rows, and nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.vectors import unit_vector
from reelkin.kernels import top_scores
from reelkin.operators.skew import repartition_for_replication
from reelkin.sources.scratch import materialize_with_stats

MATCHES_SCHEMA = "id long, matches array<long>, scores array<double>"

_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class VectorTable:
    """A materialized ``id, vector`` DataFrame and its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, materialized_df: DataFrame, id_column: str, vector_column: str
    ) -> VectorTable:
        return cls(
            materialized_df.select(id_column, vector_column).toDF("id", "vector"),
            materialized_df.count(),
        )

    @classmethod
    def stored(cls, vectors_df: DataFrame) -> VectorTable:
        """Materialize a two-column (id, vector) DataFrame and count its rows in the same pass."""
        materialized = materialize_with_stats(vectors_df.toDF("id", "vector"))
        return cls(materialized.rows, materialized.n_rows)

    def directions(self) -> VectorTable:
        """Normalize the vectors to unit length, so that dot products equal cosine similarities."""
        return VectorTable(
            self.rows.withColumn("vector", unit_vector("vector")), self.count
        )

    def copied(self, replica_column: str, n_replicas: int) -> DataFrame:
        """Replicate each row ``n_replicas`` times, with the replica index in ``replica_column``.

        With multiple replicas, repartition first to limit each task to ``MAX_TILE_VECTORS`` input rows.
        """
        df = self.rows
        if n_replicas > 1:
            min_partitions = math.ceil(
                self.count / limits.MAX_TILE_VECTORS.of(df.sparkSession)
            )
            df = repartition_for_replication(
                df, "id", self.count * n_replicas, min_tasks=min_partitions
            )
        return df.withColumn(replica_column, explode_buckets(n_replicas))


def find_top_matches(
    queries: VectorTable,
    items: VectorTable,
    k: int,
    excluded_pairs: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top k ``matches`` and ``scores`` for each query ``id``, breaking ties by lowest item id.

    ``excluded_pairs`` holds the (query id, item id) pairs to leave out. Scores are single precision unless
    ``decimals`` is set, in which case they are rounded to that many places and must lie in [-1, 1].
    """
    grid_rows, grid_cols = _choose_grid_shape(queries, items)
    query_df = queries.copied("column", grid_cols)
    if excluded_pairs is None:
        query_df = query_df.withColumn("banned", F.lit(None).cast("array<long>"))
    else:
        # Grouping by grid column as well limits each query's exclusion array to the items of one tile.
        exclusions = excluded_pairs.toDF("id", "item").groupBy(
            "id", hash_bucket(grid_cols, "item").alias("column")
        )
        query_df = query_df.join(
            exclusions.agg(F.collect_set("item").alias("banned")),
            ["id", "column"],
            "left",
        )
    query_df = query_df.withColumn("row", hash_bucket(grid_rows, "id"))
    item_df = items.copied("row", grid_rows).withColumn(
        "column", hash_bucket(grid_cols, "id")
    )

    def partition_by_tile(vectors: DataFrame) -> DataFrame:
        with_tile_id = vectors.withColumn(
            "tile", F.col("row") * grid_cols + F.col("column")
        ).drop("row", "column")
        return with_tile_id.repartitionById(grid_rows * grid_cols, "tile")

    tile_matches = match_within_tiles(
        partition_by_tile(query_df), partition_by_tile(item_df), "tile", k, decimals
    )
    return (
        tile_matches
        if grid_cols == 1
        else _tree_merge_matches(tile_matches, grid_cols, k)
    )


def match_within_tiles(
    queries: DataFrame,
    items: DataFrame,
    tile_column: str,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Match ``id, vector, banned`` queries against the ``id, vector`` items in the same bounded-size tile."""
    # Re-alias the columns to avoid ambiguous references when a table is cogrouped with itself.
    tiles = (
        queries.toDF(*queries.columns)
        .groupBy(tile_column)
        .cogroup(items.toDF(*items.columns).groupBy(tile_column))
    )
    return tiles.applyInArrow(
        lambda left, right: top_scores.best_matches(left, right, k, decimals),
        MATCHES_SCHEMA,
    )


def _choose_grid_shape(queries: VectorTable, items: VectorTable) -> tuple[int, int]:
    """Return the tile grid's shape as (rows, columns).

    Use as few columns as possible, since results must be merged across them, and enough rows to use all cores.
    """
    spark = queries.rows.sparkSession
    tile_size = limits.MAX_TILE_VECTORS.of(spark)
    grid_cols = max(1, math.ceil(items.count / tile_size))
    return (
        max(
            math.ceil(queries.count / tile_size),
            math.ceil(limits.get_parallelism(spark) / grid_cols),
        ),
        grid_cols,
    )


def _tree_merge_matches(match_lists: DataFrame, n_lists: int, k: int) -> DataFrame:
    """Merge each query's partial top-k lists by tree aggregation, which limits the lists collected per row."""
    entries = F.arrays_zip(
        F.transform("scores", lambda score: -score).alias("cost"),
        F.col("matches").alias("item"),
    )
    merged = match_lists.select("id", entries.alias("entries"))
    while n_lists > 1:
        n_lists = math.ceil(n_lists / _MERGE_FAN_IN)
        top_entries = F.slice(F.sort_array(F.flatten(F.collect_list("entries"))), 1, k)
        merged = merged.groupBy("id", hash_bucket(n_lists, "entries.item")).agg(
            top_entries.alias("entries")
        )
    scores = F.transform("entries.cost", lambda cost: -cost)
    return merged.select(
        "id", F.col("entries.item").alias("matches"), scores.alias("scores")
    )


def explode_matches(
    match_lists: DataFrame,
    query_column: str,
    match_column: str,
    score_column: str = "score",
) -> DataFrame:
    """Explode match lists into one row per match with a 1-based ``pos``, preserving any other columns."""
    other_columns = [
        name for name in match_lists.columns if name not in ("id", "matches", "scores")
    ]
    return match_lists.select(
        "*", F.posexplode("matches").alias("index", "match")
    ).select(
        F.col("id").alias(query_column),
        (F.col("index") + 1).cast("long").alias("pos"),
        *other_columns,
        F.col("match").alias(match_column),
        F.get("scores", F.col("index")).alias(score_column),
    )

"""Skew-aware joins that keep partitions balanced when a single key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelkin import limits
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.sources.scratch import MaterializedTable, materialize_with_stats

_TILES_PER_TASK = 8
_REPLICATED_ROWS_PER_TASK = 1_000_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> MaterializedTable:
    """Return the non-null keys with more than ``max_rows`` rows.

    Only the key columns are read, and counts are combined map-side. The ``n_keyed_rows`` total counts the rows of
    all non-null keys, hot or not.
    """
    observation = Observation()
    counts = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .observe(observation, F.sum("count").alias("n"))
    )
    hot_keys = materialize_with_stats(
        counts.filter(F.col("count") > max_rows).select(*keys)
    )
    return replace(hot_keys, totals={"n_keyed_rows": observation.get.get("n") or 0})


def repartition_by_key(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by key into enough partitions for ``n_rows`` narrow rows.

    Adaptive query execution (AQE) sizes partitions by compressed bytes and never adds any, so it cannot bound
    a task's memory.
    """
    spark = df.sparkSession
    n_tasks = n_rows / limits.MAX_TASK_ROWS.of(spark)
    n_cores = limits.get_parallelism(spark)
    return (
        df.repartition(*keys)
        if n_tasks <= 1
        else df.repartition(math.ceil(n_tasks / n_cores) * n_cores, *keys)
    )


def repartition_for_replication(
    df: DataFrame, key: str, n_replicated_rows: int, min_tasks: int = 1
) -> DataFrame:
    """Repartition a small table across enough tasks before it is exploded to ``n_replicated_rows`` rows."""
    n_tasks = max(
        min(
            n_replicated_rows // _REPLICATED_ROWS_PER_TASK,
            limits.get_shuffle_partitions(df.sparkSession),
        ),
        min_tasks,
    )
    return df.repartition(n_tasks, key) if n_tasks > 1 else df


def lookup_join(
    df: DataFrame,
    lookup_table: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key; ``how`` is inner, left, semi or anti.

    The lookup table is materialized first to measure its size. A small table is broadcast to avoid shuffling
    ``df``; a large one uses a shuffle join, with the hot keys of ``df`` salted.
    """
    materialized = (
        lookup_table
        if isinstance(lookup_table, MaterializedTable)
        else materialize_with_stats(lookup_table)
    )
    if materialized.is_small:
        return df.join(F.broadcast(materialized.rows), list(keys), how)
    return spread_join(df, materialized.rows, keys, how, n_partners=F.lit(1))


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_partners: Column | None = None,
) -> DataFrame:
    """Run a salted equi-join that splits each key with too many output rows into a grid of tiles.

    Each left row is hashed to one row of its key's grid and replicated across it, and each right row likewise to
    one column, so every matching pair is still produced exactly once. Rows per key are first counted on both
    sides, or only on the left if ``n_partners`` gives the number of right rows matching each left row. Non-inner
    joins require unique keys on the right.
    """
    keys = list(keys)
    grids = materialize_with_stats(
        _plan_tile_grids(_count_rows_per_key(left, right, keys, n_partners), keys)
    )
    if not grids.n_rows:
        return left.join(right, keys, how)
    salted_keys = [*keys, "_left_tile", "_right_tile"]
    n_partitions = limits.get_shuffle_partitions(left.sparkSession)
    # Null keys never match, but an outer join keeps their rows, so they must be salted too.
    grid_lookup = grids.for_join.withColumnsRenamed(
        {key: f"_grid_{key}" for key in keys}
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_grid_{key}")) for key in keys]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Salt on the keys and integral columns only: a recomputed float sum could differ and change the row's tile.
        integral_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return (
            df.join(grid_lookup, join_condition, "left")
            .fillna(1, ["_left_tiles", "_right_tiles"])
            .withColumn(
                f"_{side}_tile",
                hash_bucket(F.col(f"_{side}_tiles"), *keys, *integral_cols),
            )
            .withColumn(
                f"_{other_side}_tile", explode_buckets(F.col(f"_{other_side}_tiles"))
            )
            .drop(*grid_lookup.columns)
            # Use a fixed partition count, because AQE would coalesce tiles based on their small input size.
            .repartition(n_partitions, *salted_keys)
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), salted_keys, how
    )
    return joined.drop("_left_tile", "_right_tile")


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: list[str], n_partners: Column | None
) -> DataFrame:
    if n_partners is None:
        tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
            right.select(*keys, F.lit(False))
        )
        counts = tagged_keys.groupBy(*keys).agg(
            F.count_if("_is_left"), F.count_if(~F.col("_is_left"))
        )
    else:
        counts = left.groupBy(*keys).agg(F.count("*"), F.max(n_partners))
    return counts.toDF(*keys, "_n_left", "_n_right")


def _plan_tile_grids(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Choose grid dimensions for each hot key, using roughly square tiles to minimize row replication."""
    spark = key_counts.sparkSession
    max_rows = limits.MAX_JOIN_ROWS.of(spark)
    n_left = F.col("_n_left").cast("double")
    n_right = F.col("_n_right")
    n_tiles = F.least(
        F.ceil(n_left * n_right / max_rows),
        F.lit(_TILES_PER_TASK * limits.get_shuffle_partitions(spark)),
    )
    n_left_tiles = F.least(F.ceil(F.sqrt(n_tiles * n_left / n_right)), n_tiles)
    return key_counts.filter(n_left * n_right > max_rows).select(
        *keys,
        n_left_tiles.alias("_left_tiles"),
        F.ceil(n_tiles / n_left_tiles).alias("_right_tiles"),
    )

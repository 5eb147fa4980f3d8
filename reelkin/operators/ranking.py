"""Skew-safe row numbering and top-k selection that never process an unbounded group in a single task.

An ``order`` is a list of ascending sort keys that ends in an id, so there are no ties. Negate a score to
sort it in descending order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.functions.hashing import hash_bucket
from reelkin.operators.skew import repartition_by_key, find_hot_keys, lookup_join
from reelkin.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def select_top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top k rows with a 1-based ``pos``. Each task emits only its local top k."""
    sort_keys = [
        (F.col(key) if isinstance(key, str) else key).alias(f"key{i}")
        for i, key in enumerate(order)
    ]
    entry = F.struct(*sort_keys, F.struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    exploded = top_entries.select(F.posexplode("entries"))
    return exploded.select((F.col("pos") + 1).cast("long").alias("pos"), "col.row.*")


def select_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top k rows of each group with a 1-based ``pos``.

    Spark's window group limit truncates each group to k rows before the shuffle, so hot keys add no cost.
    It only applies up to a configured k; above that, groups are salted and limited in two stages.
    """
    spark = df.sparkSession

    def limit_per_group(candidates: DataFrame, *group_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order)
        )
        return candidates.withColumn("pos", row_number).filter(F.col("pos") <= k)

    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, *keys, hash_bucket(limits.get_shuffle_partitions(spark), order[-1])
        ).drop("pos")
    return limit_per_group(df, *keys).withColumn("pos", F.col("pos").cast("long"))


def add_distributed_row_numbers(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``row_num`` and ``group_size`` to groups of any size; empty ``keys`` means one global group.

    The rows are globally sorted and materialized with their position within each range partition. Row counts
    of the preceding partitions (at most one per partition and group) then give the offset within the group.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("size"), F.min("_place").alias("start")
    )
    group_window = Window.partitionBy(*keys)
    n_preceding_rows = F.sum("size").over(group_window.orderBy("_range")) - F.col(
        "size"
    )
    offsets = partition_stats.select(
        *keys,
        "_range",
        (n_preceding_rows + 1 - F.col("start")).alias("_shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return lookup_join(sorted_df, offsets, [*keys, "_range"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("row_num"), "group_size"
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """A DataFrame split by group size to isolate hot keys.

    ``ordinary`` holds the groups that fit in one task, partitioned by key so that all per-group transformations
    share one shuffle. ``hot`` holds the oversized groups, if any, and is not repartitioned by key.
    """

    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], fan_out: int = 1
    ) -> SkewAwareGroups:
        """Split ``df`` by group size, sizing partitions for ``fan_out`` downstream rows per input row."""
        keys = list(keys)
        hot_keys = find_hot_keys(df, keys, limits.MAX_GROUP_ROWS.of(df.sparkSession))
        n_rows = hot_keys.totals["n_keyed_rows"] * fan_out
        if not hot_keys.n_rows:
            return cls(repartition_by_key(df, keys, n_rows), None)
        ordinary = repartition_by_key(
            df.join(hot_keys.for_join, keys, "anti"), keys, n_rows
        )
        return cls(ordinary, df.join(hot_keys.for_join, keys, "semi"))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewAwareGroups:
        """Apply a transformation that processes each group independently."""
        return SkewAwareGroups(
            func(self.ordinary), None if self.hot is None else func(self.hot)
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot groups."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def numbered(self, keys: Sequence[str], order: SortOrder) -> DataFrame:
        """Return all rows with ``row_num`` and ``group_size``; ``keys`` may subdivide the original groups."""
        ordered_window = Window.partitionBy(*keys).orderBy(*order)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered_df = self.ordinary.withColumns(
            {
                "row_num": F.row_number().over(ordered_window).cast("long"),
                "group_size": F.count("*").over(unbounded_window),
            }
        )
        return (
            numbered_df
            if self.hot is None
            else numbered_df.unionByName(
                add_distributed_row_numbers(self.hot, keys, order)
            )
        )

"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Paths of any length converge in a logarithmic number of iterations. Edges are stored with ``high > low``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.operators.skew import lookup_join
from reelkin.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)


def lowest_connected(links: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each non-root ``node`` to its ``root``, the lowest id in its component."""
    spark = links.sparkSession
    endpoint_cols = links.columns
    initial_edges = materialize_with_stats(
        links.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        ).filter("high > low")
    )
    # No step adds edges, so the initial edge count is enough to size every shuffle.
    n_partitions = max(
        limits.get_parallelism(spark),
        initial_edges.n_rows // limits.MAX_JOIN_ROWS.of(spark),
    )
    edges = initial_edges.rows
    while True:
        parents = materialize_with_stats(
            _find_min_neighbours(edges).coalesce(n_partitions),
            n_unsettled=F.count_if("is_unsettled"),
        )
        if not parents.totals["n_unsettled"]:
            return parents.rows.select("node", F.col("lowest").alias("root"))
        large_star_edges = _large_star(edges, parents)
        large_star_edges = (
            large_star_edges if parents.is_small else materialize(large_star_edges)
        )
        edges = materialize(
            _small_star(large_star_edges, n_partitions)
            .distinct()
            .coalesce(n_partitions)
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's ``lowest`` neighbour with a smaller id. A node has converged if that is its only neighbour."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return nodes.filter("lowest < node").select(
        "node", "lowest", F.expr("highest > lowest").alias("is_unsettled")
    )


def _large_star(edges: DataFrame, parents: MaterializedTable) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's parent (its lowest neighbour), if it has one."""
    joined = lookup_join(
        edges,
        parents.renamed(lambda df: df.withColumnRenamed("node", "low")),
        ["low"],
        "left",
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).coalesce(n_partitions)
    )
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, min_neighbours, ["high"]).select(
        node.alias("high"), F.col("lowest").alias("low")
    )

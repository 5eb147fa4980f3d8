"""Tests that the amount of data per task stays bounded as the input grows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.operators import evaluation, splits
from reelkin.operators.matching import VectorTable, find_top_matches
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_session_with_conf,
    collect_sorted_tuples,
)

TASK_ROWS = 500


@pytest.fixture(scope="module")
def narrow(spark):
    return create_session_with_conf(
        spark, {limits.MAX_TASK_ROWS.key: TASK_ROWS, limits.MAX_GROUP_ROWS.key: 50}
    )


def ratings(spark, n: int, n_hot: int = 0):
    """Generate ``n`` ratings, five per user, except that the first ``n_hot`` share one user to simulate a hot key."""
    user_id = F.when(F.col("id") < n_hot, -1).otherwise(F.expr("id DIV 5"))
    return spark.range(n).select(
        user_id.alias("user_id"),
        F.col("id").alias("movie_id"),
        F.lit(4.0).alias("rating"),
        F.timestamp_seconds("id").alias("rated_at"),
    )


def get_max_task_rows(df) -> int:
    return max(
        n
        for _, n in df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("row_num") > 0))
        .collect()
    )


@pytest.mark.parametrize(("n", "n_hot"), [(4_000, 0), (16_000, 100)])
def test_split_partition_count_scales_with_input_size(spark, narrow, n, n_hot):
    split_df = splits.split_ratings(ratings(narrow, n, n_hot))
    assert get_max_task_rows(split_df) < 1.5 * TASK_ROWS
    assert_same_rows(split_df, splits.split_ratings(ratings(spark, n, n_hot)))


@pytest.mark.parametrize(("n_items", "n_shuffles"), [(100, 0), (200_000, 1)])
def test_query_vectors_per_task_do_not_exceed_tile_size(spark, n_items, n_shuffles):
    def make_vector_table(n: int, id_type: str) -> VectorTable:
        return VectorTable(
            spark.range(n).select(
                F.col("id").cast(id_type), F.array(F.col("id") / n).alias("vector")
            ),
            n,
        )

    # Use different ID types so the query and item sides can be distinguished in the physical plan.
    plan = get_physical_plan(
        find_top_matches(
            make_vector_table(3_000_000, "long"), make_vector_table(n_items, "int"), 10
        )
    )
    partition_counts = [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(id#\d+L, (\d+)\), REPARTITION", plan
        )
    ]
    assert (
        partition_counts
        == [3_000_000 // limits.MAX_TILE_VECTORS.of(spark)] * n_shuffles
    )


@pytest.mark.parametrize("n_hot", [0, 20])
def test_lists_are_joined_to_ratings_without_materialization_or_recomputation(
    either, n_hot
):
    lists_df = either.range(-1, 6).withColumn(
        "matches", F.sequence(F.lit(30).cast("long"), F.col("id"))
    )
    ratings_df = ratings(either, 40, n_hot)
    positions_df = evaluation.add_list_positions(ratings_df, lists_df)
    assert get_physical_plan(positions_df).count("Range (-1, 6") == 1
    expected = [
        (user, movie, 31 - movie)
        for user, movie in collect_sorted_tuples(ratings_df, "user_id", "movie_id")
        if user < 6
    ]
    assert sorted(
        collect_sorted_tuples(positions_df, "user_id", "movie_id", "pos")
    ) == sorted(expected)


def test_partition_size_accounts_for_row_replication_per_seed(spark, narrow):
    split_df = splits.split_by_seeds(ratings(narrow, 4_000), range(5))
    assert get_max_task_rows(split_df) < 2 * TASK_ROWS
    assert_same_rows(split_df, splits.split_by_seeds(ratings(spark, 4_000), range(5)))

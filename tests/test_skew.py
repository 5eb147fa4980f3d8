"""Test that skew-handling operators match their plain Spark equivalents and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.operators.components import lowest_connected
from reelkin.operators.histories import build_history_chunks
from reelkin.operators.ranking import (
    SkewAwareGroups,
    add_distributed_row_numbers,
    select_top_k_per_group,
)
from reelkin.operators.skew import lookup_join, spread_join
from reelkin.sources.scratch import materialize_with_stats
from tests.support import (
    get_physical_plan,
    create_session_with_conf,
    collect_sorted_tuples,
)


def create_skewed_df(spark, n_rows: int = 900):
    """Create a DataFrame in which key 0 holds about a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    return spark.range(n_rows).select(
        key.alias("key"), "id", F.xxhash64("id").alias("draw")
    )


def get_max_partition_fraction(df) -> float:
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_spread_join_distributes_hot_key_across_partitions(spark):
    df = create_skewed_df(
        create_session_with_conf(spark, {limits.MAX_JOIN_ROWS.key: 1_000})
    )
    left_df = df.select("key", "id")
    right_df = df.select("key", "draw")
    joined_df = spread_join(left_df, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(either, how):
    df = create_skewed_df(either).withColumn("key", F.nullif("key", F.lit(1)))
    lookup_df = either.range(0, 50, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_null_key_across_partitions(spark):
    session = create_session_with_conf(
        spark, {limits.MAX_JOIN_ROWS.key: 20, limits.MAX_BROADCAST_BYTES.key: -1}
    )
    df = create_skewed_df(session).withColumn("key", F.nullif("key", F.lit(0)))
    joined_df = lookup_join(df, session.range(50).toDF("key"), ["key"], "left")
    assert joined_df.count() == 900 and get_max_partition_fraction(joined_df) < 0.3


def test_lookup_table_is_broadcast_only_below_size_limit(spark):
    session = create_session_with_conf(
        spark,
        {
            limits.MAX_BROADCAST_BYTES.key: 10_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )

    def get_join_plan(text_length: int) -> str:
        lookup_df = materialize_with_stats(
            session.range(20).selectExpr(
                "id AS key", f"repeat('x', {text_length}) AS text"
            )
        )
        return get_physical_plan(
            lookup_join(create_skewed_df(session), lookup_df, ["key"])
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(1_000)


def test_hot_group_row_numbers_match_window_function(tight):
    df = create_skewed_df(tight)
    window = Window.partitionBy("key")
    groups = SkewAwareGroups.of(df, ["key"])
    assert collect_sorted_tuples(groups.hot.select("key").distinct()) == [(0,)]
    expected_df = df.select(
        "*", F.row_number().over(window.orderBy("draw")), F.count("*").over(window)
    )
    assert collect_sorted_tuples(
        groups.numbered(["key"], ["draw"])
    ) == collect_sorted_tuples(expected_df)


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    df = create_skewed_df(
        create_session_with_conf(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        )
    )
    numbered_rows = collect_sorted_tuples(
        add_distributed_row_numbers(df, [], ["draw"]), "draw", "row_num", "group_size"
    )
    assert [row[1:] for row in numbered_rows] == [
        (row_num, 900) for row_num in range(1, 901)
    ]
    per_key_df = add_distributed_row_numbers(df, ["key"], ["draw"]).drop("group_size")
    assert collect_sorted_tuples(per_key_df) == collect_sorted_tuples(
        df.select("*", F.row_number().over(Window.partitionBy("key").orderBy("draw")))
    )


def test_top_k_applies_partial_limit_for_small_and_large_k(spark):
    assert "Partial" in get_physical_plan(
        select_top_k_per_group(create_skewed_df(spark), ["key"], ["draw"], 5)
    )
    salted_df = select_top_k_per_group(
        create_skewed_df(spark, 9_000), ["key"], ["id"], 2_000
    ).filter("key = 0")
    hot_key_ids = [i for i in range(9_000) if not i % 3 or not i % 50]
    assert collect_sorted_tuples(salted_df, "pos", "id") == list(
        enumerate(hot_key_ids[:2_000], 1)
    )


def test_long_history_is_split_into_bounded_chunks(tight):
    ratings_df = tight.range(3_000).select(
        F.lit(7).cast("long").alias("user_id"), F.col("id").alias("movie_id")
    )
    chunks = build_history_chunks(ratings_df).collect()
    assert sorted(movie for chunk in chunks for movie in chunk.movies) == list(
        range(3_000)
    )
    assert max(len(chunk.movies) for chunk in chunks) < 2 * limits.MAX_GROUP_ROWS.of(
        tight
    )


def test_connected_components_handle_long_chains_and_large_stars(either):
    chain = [(37 * step) % 101 for step in range(101)]
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 560)),
        (2_000, 2_000),
    ]
    roots_df = lowest_connected(either.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_tuples(roots_df) == [(node, 0) for node in range(1, 101)] + [
        (node, 500) for node in [*range(501, 560), 900]
    ]

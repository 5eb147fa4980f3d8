"""Tests for readers, saved splits and models, versioned tables and the scratch directory."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from reelkin.plans.stores import RatingStore, make_key_filter
from reelkin.sources import files, readers, scratch
from reelkin.sources.schemas import LONG, STRING, SchemaError, build_schema
from reelkin.sources.split_store import read_splits, write_splits
from tests import world
from tests.support import (
    SimulatedCrash,
    get_physical_plan,
    crash_before_marker_write,
    collect_sorted_tuples,
)


def test_csv_columns_are_resolved_by_name_and_malformed_fields_become_null(
    spark, tmp_path
):
    # Synthetic export with a reordered header, an extra column and malformed fields.
    csv_text = "rating,note,movieId,userId,timestamp\r\n4.5,x, 2 ,5000000000,86400\r\nhigh,,m1,3,\r\n"
    (tmp_path / "a.csv").write_text(csv_text)
    df = readers.read_ratings(spark, str(tmp_path)).withColumn(
        "rated_at", F.unix_seconds("rated_at")
    )
    assert collect_sorted_tuples(df) == [
        (3, None, None, None),
        (5_000_000_000, 2, 4.5, 86_400),
    ]


def test_timestamp_and_cohort_columns_are_optional(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating\n1,2,3\n")
    (tmp_path / "pairs.csv").write_text("user1,user2,similarity\n1,2,0.5\n")
    assert collect_sorted_tuples(
        readers.read_ratings(spark, str(tmp_path / "ratings.csv"))
    ) == [(1, 2, 3.0, None)]
    assert collect_sorted_tuples(
        readers.read_user_pairs(spark, str(tmp_path / "p*.csv"))
    ) == [(1, 2, None)]


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    spark.createDataFrame(
        [("1", 2, 3.0)], "user_id string, movie_id int, rating float"
    ).write.parquet(f"{tmp_path}/r")
    with pytest.raises(
        SchemaError,
        match="'user_id' is string, expected bigint; column 'rated_at' is missing",
    ):
        readers.read_ratings(spark, f"{tmp_path}/r")


def test_splits_are_fully_overwritten_and_pruned_on_read(spark, tmp_path):
    schema = "user_id long, movie_id long, rating double, split string"
    splits_dir = f"{tmp_path}/splits"
    write_splits(
        spark.createDataFrame([(1, 1, 1.0, "train"), (1, 2, 2.0, "val")], schema),
        splits_dir,
    )
    sizes = write_splits(
        spark.createDataFrame([(2, 3, 3.0, "test")], schema), splits_dir
    )
    assert sizes == {"train": 0, "val": 0, "test": 1}
    assert [
        spark.read.parquet(f"{splits_dir}/split={name}").count() for name in sizes
    ] == [0, 0, 1]
    assert collect_sorted_tuples(read_splits(spark, splits_dir)) == [
        (2, 3, 3.0, "test")
    ]
    assert (
        get_physical_plan(read_splits(spark, splits_dir).filter("split = 'val'")).count(
            "FileScan"
        )
        == 1
    )


def test_partially_written_splits_are_rejected(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 1, 1.0, "train")],
        "user_id long, movie_id long, rating double, split string",
    )
    with crash_before_marker_write(tmp_path, "_sizes"), pytest.raises(SimulatedCrash):
        write_splits(df, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="half-written"):
        read_splits(spark, str(tmp_path))


def test_external_splits_are_read_by_column_name(spark, tmp_path):
    df = spark.createDataFrame([(4.0, 2, 1)], "rating double, movieId int, userId int")
    for name in ("train", "val", "test"):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_tuples(read_splits(spark, str(tmp_path))) == [
        (1, 2, 4.0, name) for name in ("test", "train", "val")
    ]


def test_single_user_batch_reads_and_merges_only_that_users_shard(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    store.ratings = replace(store.ratings, merge_every=2)
    columns = (
        "id div 10 AS user_id",
        "id AS movie_id",
        "3D AS rating",
        "null AS rated_at",
    )
    store.start_from(spark.range(80_000).selectExpr(*columns))
    user_df = store.ratings.read(
        only=make_key_filter(spark.range(7, 8).toDF("user_id"))
    )
    assert (
        user_df.count() == 10
        and spark.read.parquet(*user_df.inputFiles()).count() < 80_000 / 12
    )

    change = 1, 7, 70, "upsert", 5.0, world.NEW_YEAR, world.NEW_YEAR
    store.apply(1, spark.createDataFrame(world.table("rating_changes", [change])))
    assert (
        10
        < spark.read.parquet(f"{tmp_path}/ratings/0000000001/merged").count()
        < 80_000 / 12
    )
    assert collect_sorted_tuples(store.current().groupBy("rating").count()) == [
        (3.0, 79_999),
        (5.0, 1),
    ]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        path = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert urlparse(path).path.startswith(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not files.exists(spark, path)


def test_spark_checkpoint_dir_is_under_application_scratch_dir(spark):
    app_scratch_dir = Path(urlparse(scratch.new_scratch_path(spark, "any")).path).parent
    assert (
        app_scratch_dir
        in Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parents
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

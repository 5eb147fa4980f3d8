"""Tests that incremental updates of stored twin pairs read each rating history once and match a full rebuild."""

from __future__ import annotations

from datetime import UTC, datetime
from unittest import mock

from reelkin import limits
from reelkin.operators.minhash import HashFamily
from reelkin.plans import refresh
from reelkin.plans.stores import TwinStore
from reelkin.queries import similarity, similarity_sql
from reelkin.sources.readers import read_table
from reelkin.sources.schemas import RATING_CHANGES
from tests import world
from tests.support import (
    assert_same_rows,
    track_rows_read,
    run_sql,
    create_session_with_conf,
    collect_sorted_tuples,
)

NOW = datetime(2024, 1, 1, tzinfo=UTC)


def make_rating_rows(histories: dict[int | None, range]) -> list[tuple]:
    return [
        (user, movie, 4.0, None)
        for user, movies in histories.items()
        for movie in movies
    ]


def feed(**histories_by_change_type: dict[int | None, range]) -> list[tuple]:
    changes = [
        {
            "user_id": user,
            "movie_id": movie,
            "rating": rating,
            "change_type": change_type,
        }
        for change_type, histories in histories_by_change_type.items()
        for user, movie, rating, _ in make_rating_rows(histories)
    ]
    records = (
        {"change_id": i, "changed_at": NOW, "received_at": NOW, **change}
        for i, change in enumerate(changes)
    )
    return [tuple(record[name] for name in RATING_CHANGES.names) for record in records]


def test_update_reads_changed_users_and_their_candidates_once(spark, tmp_path):
    ratings = make_rating_rows({1: range(60), 2: range(60), 3: range(100, 160)})
    data_dir = world.write_data_folder(
        tmp_path / "tables",
        ratings=ratings,
        rating_changes=feed(upsert={2: range(60, 61)}),
    )
    rating_store = refresh.open_store(
        spark, f"{tmp_path}/store", f"{data_dir}/ratings.parquet"
    )
    twin_store = TwinStore(spark, f"{tmp_path}/store", HashFamily.seeded())
    refresh._sync_twin_store(twin_store, rating_store)
    rating_store.apply(1, read_table(spark, data_dir, "rating_changes"))

    rows_read = spark.sparkContext.accumulator(0)
    original_current = rating_store.current
    with mock.patch.object(
        rating_store,
        "current",
        lambda *args: track_rows_read(original_current(*args), rows_read),
    ):
        refresh._sync_twin_store(twin_store, rating_store)
    assert collect_sorted_tuples(twin_store.pairs.read()) == [(1, 2, 60 / 61)]
    assert rows_read.value == 60 + 61


def test_update_handles_histories_over_group_limit_with_nulls_and_duplicates(
    spark, tmp_path
):
    # User 1 is unchanged. Before the update, user 2 is active, 3 is inactive, 4 does not exist and 5 has a longer
    # history. The update drops user 6 below the activity threshold.
    ratings = make_rating_rows(
        {
            1: range(52),
            2: range(50),
            3: range(39),
            5: range(110),
            6: range(52),
            None: range(52),
        }
    )
    changes = feed(
        upsert={2: range(50, 51), 3: range(39, 52), 4: range(53), None: range(52)},
        delete={5: range(52, 110), 6: range(30, 52)},
    )
    rows_with_nulls = [(1, None, 4.0, None), (2, 500, None, None)]
    data_dir = world.write_data_folder(
        tmp_path, ratings=2 * ratings + rows_with_nulls, rating_changes=2 * changes
    )
    pairs = similarity.refresh_twin_pairs(
        create_session_with_conf(spark, {limits.MAX_GROUP_ROWS.key: 50}), data_dir
    ).toArrow()
    assert pairs["new_similarity"].drop_null().length() == 10
    assert_same_rows(pairs, run_sql(data_dir, similarity_sql.REFRESH_TWIN_PAIRS))


def test_update_returns_no_pairs_without_hash_functions(spark, tmp_path):
    changes = feed(upsert={1: range(40), 2: range(40)})
    data_dir = world.write_data_folder(
        tmp_path, rating_changes=changes, hash_coefficients=[]
    )
    assert similarity.refresh_twin_pairs(spark, data_dir).isEmpty()

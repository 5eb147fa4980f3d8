"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelkin.queries import streams_sql
from reelkin.sources.schemas import RATING_CHANGES, SCORED_PAIRS
from reelkin.streaming import hits, ingest, ratings, twins
from reelkin.streaming.runner import TriggerConfig
from tests import world
from tests.support import (
    assert_same_rows,
    run_sql,
    crash_before_marker_write,
    collect_sorted_tuples,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
CHANGE_FEED_TABLES = ["rating_changes"]


class StreamTestCase(NamedTuple):
    job: object
    inputs: list[str]
    last_write: str
    expected: str


STREAM_TEST_CASES = {
    "merge": StreamTestCase(
        ratings.merge_ratings,
        CHANGE_FEED_TABLES,
        "ratings/0000000001",
        streams_sql.STREAM_MERGE_RATINGS,
    ),
    "top": StreamTestCase(
        ratings.top_movies,
        CHANGE_FEED_TABLES,
        "top_movies/0000000002",
        streams_sql.STREAM_TOP_MOVIES,
    ),
    "daily": StreamTestCase(
        ratings.daily_movie_stats,
        CHANGE_FEED_TABLES,
        "daily/0000000001",
        streams_sql.STREAM_DAILY_MOVIE_STATS,
    ),
    "bands": StreamTestCase(
        twins.user_bands,
        ["ratings"],
        "user_buckets/0000000001",
        streams_sql.STREAM_USER_BANDS,
    ),
    "twins": StreamTestCase(
        twins.twin_pairs, ["ratings"], "pairs/0000000001", streams_sql.STREAM_TWIN_PAIRS
    ),
    "hits": StreamTestCase(
        hits.list_hits,
        ["ranked_lists", *CHANGE_FEED_TABLES],
        "hits/0000000001",
        streams_sql.STREAM_LIST_HITS,
    ),
}


def write_stream_input(folder: Path, table_name: str, rows: list[tuple]) -> str:
    input_dir = folder / table_name
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        world.table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def finished(spark, odd_tables, odd_dir, folder):
    """Crash each stream before the final write of its second micro-batch, then restart it with two more batches."""

    def run_stream(name: str, batch_slices: list[slice]):
        case = STREAM_TEST_CASES[name]
        for table in case.inputs:
            for batch_slice in batch_slices:
                write_stream_input(folder / name, table, odd_tables[table][batch_slice])
        job = (
            partial(case.job, spark, f"{odd_dir}/ratings.parquet")
            if name == "top"
            else partial(case.job, spark)
        )
        return job(
            *(str(folder / name / table) for table in case.inputs),
            f"{folder}/{name}/store",
            pace=ONE_FILE_PER_BATCH,
        )

    with ThreadPoolExecutor(len(STREAM_TEST_CASES)) as pool:
        with crash_before_marker_write(
            folder,
            *(
                f"{name}/store/{case.last_write}"
                for name, case in STREAM_TEST_CASES.items()
            ),
        ):
            futures = [
                pool.submit(run_stream, name, [slice(30, None, 2), slice(31, None, 4)])
                for name in STREAM_TEST_CASES
            ]
            assert all(
                isinstance(future.exception(), StreamingQueryException)
                for future in futures
            )
        return {
            name: pool.submit(run_stream, name, [slice(33, None, 4), slice(30)])
            for name in STREAM_TEST_CASES
        }


@pytest.mark.parametrize("name", STREAM_TEST_CASES)
def test_stream_matches_batch_result_after_restart(finished, odd_dir, name):
    assert_same_rows(
        finished[name].result(), run_sql(odd_dir, STREAM_TEST_CASES[name].expected)
    )


def test_twin_pairs_are_inserted_updated_and_deleted(tight, tmp_path):
    def process_ratings(user: int, movies: range) -> list[tuple]:
        input_dir = write_stream_input(
            tmp_path, "ratings", [(user, movie, None, None) for movie in movies]
        )
        return collect_sorted_tuples(
            twins.twin_pairs(tight, input_dir, f"{tmp_path}/store"), *SCORED_PAIRS.names
        )

    write_stream_input(
        tmp_path, "ratings", [(1, movie, 4.0, None) for movie in range(60)]
    )
    assert process_ratings(3, range(60)) == [(1, 3, 1.0)]
    assert process_ratings(2, range(61)) == [
        (1, 2, 60 / 61),
        (1, 3, 1.0),
        (2, 3, 60 / 61),
    ]
    assert process_ratings(1, range(100, 120)) == [(2, 3, 60 / 61)]


def test_csv_lines_are_ingested_exactly_once(spark, tmp_path):
    def collect_with_file_name(df, *columns: str) -> list[tuple]:
        return [
            (Path(file).name, *values)
            for file, *values in collect_sorted_tuples(df, "file_name", *columns)
        ]

    def run_ingest() -> list[tuple]:
        return collect_with_file_name(
            ingest.ingest_lines(
                spark, str(input_dir), str(output_dir), pace=ONE_FILE_PER_BATCH
            ),
            "user_id",
        )

    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "target"
    input_dir.mkdir()
    # Synthetic input files; the third line of the first file is deliberately malformed.
    (input_dir / "a.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,3,4\n1;2;3;4\n\n1,2,3,4\n"
    )
    assert run_ingest() == [("a.csv", 1)] * 2
    # Delete the checkpoint's commit file so Spark treats the batch as incomplete and replays it.
    for commit_file in output_dir.glob("checkpoint/*/commits/*0*"):
        commit_file.unlink()
    (input_dir / "b.csv").write_text("5,6,0.5,\n")
    assert run_ingest() == [("a.csv", 1), ("a.csv", 1), ("b.csv", 5)]
    rejected_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert collect_with_file_name(rejected_df, "line_text", "reason") == [
        ("a.csv", "1;2;3;4", "field_count")
    ]

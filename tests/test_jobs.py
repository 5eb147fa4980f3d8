"""End-to-end tests of job output, logging, overwrite and resume behavior, mostly through the CLI."""

from __future__ import annotations

import csv
import logging
import re
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelkin import cli
from reelkin.plans import refresh
from reelkin.plans.stores import RatingStore
from reelkin.queries import pairs_sql, ratings_sql, similarity_sql, splits_sql
from reelkin.queries.inputs import saved_splits
from reelkin.sources.split_store import read_splits
from tests import world
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_sql,
    crash_before_marker_write,
    collect_sorted_tuples,
)


def get_current_thread_logs(caplog) -> list[str]:
    """Return only this thread's log messages, since other tests' queries may be running concurrently."""
    return [
        record.getMessage()
        for record in caplog.records
        if record.thread == threading.get_ident()
    ]


@pytest.fixture
def run(spark, caplog):
    """Provide a function that runs a CLI command and returns its log output."""

    def run_command(command_line: str) -> str:
        caplog.clear()
        assert cli.main(command_line.split()) == 0
        return "\n".join(get_current_thread_logs(caplog))

    return run_command


@pytest.fixture(scope="module")
def export(odd_tables, tmp_path_factory):
    """Write the edge-case ratings as two CSV files with headers, plus a data directory with the same rows."""
    export_dir = tmp_path_factory.mktemp("export")
    rows = [
        (*row[:3], row[3] and row[3].replace(microsecond=0))
        for row in odd_tables["ratings"]
    ]
    (export_dir / "csv").mkdir()
    for part in range(2):
        with open(export_dir / "csv" / f"{part}.csv", "w", newline="") as file:
            csv_rows = [
                (*row[:3], row[3] and int(row[3].timestamp())) for row in rows[part::2]
            ]
            csv.writer(file).writerows(
                [("userId", "movieId", "rating", "timestamp"), *csv_rows]
            )
    return export_dir / "csv", world.write_data_folder(
        export_dir / "tables", ratings=rows
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: reelkin {command}" in capsys.readouterr().out


def test_schema_mismatch_fails_job_with_error_message(spark, odd_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "clean",
                "--ratings",
                f"{odd_dir}/movies.parquet",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 2
    )
    assert (
        "column 'user_id' is missing" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_similar_users_writes_single_csv_usable_for_validation(run, export, tmp_path):
    csv_dir, data_dir = export
    (tmp_path / "notes.txt").write_text("not the job's to replace")
    run(
        f"similar-users --ratings {csv_dir} --output {tmp_path} --min-movies 100 --n-pairs 3"
    )
    log = run(f"similar-users --ratings {csv_dir} --output {tmp_path}")
    (counts,) = run_sql(data_dir, similarity_sql.LSH_COUNTS).to_pylist()
    assert "{n_users} active users, {n_pairs} candidate pairs".format(**counts) in log
    (output_file,) = tmp_path.glob("similar_users/*.csv")
    assert (tmp_path / "notes.txt").exists()
    ranked = run_sql(data_dir, similarity_sql.SIMILAR_USERS).sort_by("pos").to_pylist()
    expected_lines = ["{user1},{user2},{similarity}".format(**row) for row in ranked]
    assert output_file.read_text().split() == [
        "user1,user2,similarity",
        *expected_lines,
    ]
    log = run(f"validate-similarity --ratings {csv_dir} --pairs {output_file}")
    for row in run_sql(data_dir, pairs_sql.VALIDATE_SIMILARITY).to_pylist():
        assert ", ".join(f"{name}={value}" for name, value in row.items()) in log


def test_query_result_is_printed_and_saved(spark, run, odd_dir, tmp_path, capsys):
    run(f"query --name split_counts --data-dir {odd_dir} --save {tmp_path}")
    assert "n_cold_users" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/split_counts"),
        run_sql(odd_dir, splits_sql.SPLIT_COUNTS),
    )


def test_mean_correlation_of_empty_cohort_is_logged_as_undefined(run, export, tmp_path):
    (tmp_path / "pairs.csv").write_text("user1,user2,similarity\n")
    log = run(f"validate-similarity --ratings {export[0]} --pairs {tmp_path} --seed 1")
    assert (
        "cohort=similar, n_pairs=0, n_defined=0, mean_corr=undefined" in log
        and "cohort=random" in log
    )


def test_csv_ratings_are_converted_split_and_evaluated(
    spark, run, export, odd_tables, tmp_path
):
    csv_dir, data_dir = export
    run(f"split --ratings {csv_dir} --output {tmp_path} --weights 1 0 0 --by-time")
    log = run(f"split --ratings {csv_dir} --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/ratings").count() == len(
        odd_tables["ratings"]
    )
    assert_same_rows(
        read_splits(spark, f"{tmp_path}/splits"),
        run_sql(data_dir, splits_sql.WRITE_SPLITS),
    )
    for row in run_sql(data_dir, splits_sql.SPLIT_COUNTS).to_pylist():
        assert "{split} {n_ratings}".format(**row) in log
    log = run(
        f"evaluate-popularity --splits {tmp_path}/splits --betas 0 9000001 9000000"
    )
    assert log.count("beta=9000001,") == 4


def test_csv_to_parquet_keeps_extra_columns_and_counts_malformed_fields(
    spark, run, tmp_path
):
    # Synthetic export with an extra column and deliberately malformed fields.
    csv_text = "userId,device.name,movieId,rating,timestamp\n1,007,2,4.5,\nx,,y,,soon\nz,tv,3,1,\n"
    (tmp_path / "a.csv").write_text(csv_text)
    log = run(f"csv-to-parquet --source {tmp_path}/a.csv --target {tmp_path}")
    output_df = spark.read.parquet(f"{tmp_path}/ratings")
    assert output_df.columns == [
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        "device.name",
    ]
    assert collect_sorted_tuples(output_df) == [
        (None,) * 5,
        (None, 3, 1.0, None, "tv"),
        (1, 2, 4.5, None, "007"),
    ]
    assert "Unreadable fields: user_id 2, movie_id 1, rating 0, rated_at 1" in log


@pytest.mark.parametrize(
    "line, options",
    [
        (
            "similar-users --ratings {ratings} --output {output}",
            ["--bands 1", "--band-width 4", "--seed 1"],
        ),
        ("evaluate-popularity --splits {splits}", ["--min-rating 4.5"]),
        (
            "evaluate-als --splits {splits} --ranks 2 --iterations 1 --blocks 1",
            ["--seed 1", "--iterations 2", "--blocks 2", "--min-rating 4.5"],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_each_option_changes_the_result(spark, run, odd_dir, tmp_path, line, options):
    command = line.format(
        ratings=f"{odd_dir}/ratings.parquet",
        output=tmp_path,
        splits=saved_splits(spark, odd_dir),
    )
    assert len({run(f"{command} {option}") for option in ["", *options]}) == 1 + len(
        options
    )


def test_merged_accounts_are_reported_and_can_be_split(spark, run, odd_dir, tmp_path):
    log = run(
        f"merge-twin-accounts --ratings {odd_dir}/ratings.parquet --output {tmp_path}"
    )
    owners = run_sql(
        odd_dir,
        f"SELECT user_id, segment_id AS owner_id FROM ({similarity_sql.TWIN_SEGMENTS})",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/owners"), owners)
    n_merged = len(run_sql(odd_dir, similarity_sql.MERGE_TWIN_ACCOUNTS))
    n_clean = len(run_sql(odd_dir, ratings_sql.CLEAN_RATINGS))
    assert (
        f"{len(owners) - len(owners['owner_id'].unique())} accounts and {n_clean - n_merged} ratings"
        in log
    )
    run(f"split --ratings {tmp_path}/merged_ratings --output {tmp_path}")
    assert read_splits(spark, f"{tmp_path}/splits").count() == n_merged


def test_twin_study_with_explicit_bands_resumes_after_crash(run, odd_dir, tmp_path):
    command = f"twin-study --ratings {odd_dir}/ratings.parquet --output {tmp_path} --bands 8 --band-width 16"
    with crash_before_marker_write(tmp_path, "_finished/similar_users"), pytest.raises(
        SimulatedCrash
    ):
        run(command)
    assert re.findall(r"Running stage (\w+)", run(command)) == [
        "similar_users",
        "validation",
    ]
    (output_file,) = tmp_path.glob("similar_users/*.csv")
    ranked = run_sql(odd_dir, similarity_sql.SIMILAR_USERS).sort_by("pos").to_pylist()
    assert output_file.read_text().split()[1:] == [
        "{user1},{user2},{similarity}".format(**row) for row in ranked
    ]


def test_invalid_rows_and_malformed_lines_are_quarantined_with_reason(
    spark, run, odd_dir, tmp_path
):
    run(f"clean --ratings {odd_dir}/ratings.parquet --output {tmp_path}/clean")
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/clean/quarantine").select("reason").distinct()
    )
    assert collect_sorted_tuples(reasons_df) == [
        ("invalid_rating",),
        ("null_movie",),
        ("null_rating",),
        ("null_user",),
    ]
    # Synthetic input file with a stray carriage return and deliberately malformed lines.
    csv_bytes = (
        b"userId,movieId,rating,timestamp\r\n1,\r2,4.5,\r\n\r\n1,2\n1,2,9,3\n\xff,2,3,4"
    )
    (tmp_path / "day1.csv").write_bytes(csv_bytes)
    run(f"ingest --source {tmp_path}/day1.csv --target {tmp_path}/typed")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/typed/ratings")) == [
        (1, 2, 4.5, None)
    ]
    rejected = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/typed/quarantine"), "file_name", "reason"
    )
    source_uri = (tmp_path / "day1.csv").as_uri().replace("///", "/")
    assert rejected == [
        (source_uri, reason) for reason in ("bad_id", "bad_rating", "field_count")
    ]


def write_batches(rows: list[tuple], output_dir: Path, n_batches: int) -> list[str]:
    paths = [str(output_dir / f"batch{i}.parquet") for i in range(n_batches)]
    for i, path in enumerate(paths):
        pq.write_table(world.table("rating_changes", rows[i::n_batches]), path)
    return paths


def test_incremental_refresh_matches_full_rebuild_after_crash_and_replay(
    spark, odd_dir, odd_tables, tmp_path
):
    first_batch, second_batch = write_batches(odd_tables["rating_changes"], tmp_path, 2)
    ratings_path = f"{odd_dir}/ratings.parquet"
    store_path = f"{tmp_path}/store"
    refresh.refresh_movie_stats(spark, ratings_path, first_batch, store_path)
    with crash_before_marker_write(tmp_path, "pairs/0000000002"), pytest.raises(
        SimulatedCrash
    ):
        refresh.refresh_twin_pairs(spark, ratings_path, second_batch, store_path)

    with pytest.raises(ValueError, match="other parameters"):
        refresh.refresh_twin_pairs(
            spark, ratings_path, second_batch, store_path, min_movies=5
        )
    pairs_df = refresh.refresh_twin_pairs(spark, ratings_path, second_batch, store_path)
    rebuild_sql = (
        f"FROM ({similarity_sql.REFRESH_TWIN_PAIRS}) WHERE status <> 'removed'"
    )
    pair_columns = ["user1", "user2", "new_similarity"]
    assert collect_sorted_tuples(pairs_df.select("status").distinct()) == [("same",)]
    assert_same_rows(
        pairs_df.select(*pair_columns),
        run_sql(odd_dir, rebuild_sql).select(pair_columns),
    )
    stats_df = refresh.refresh_movie_stats(
        spark, ratings_path, first_batch, store_path
    ).filter("old_sum = rating_sum")
    stats_sql = f"SELECT * EXCLUDE (old_count, old_sum) FROM ({ratings_sql.REFRESH_MOVIE_STATS}) WHERE rating_count > 0"
    assert_same_rows(stats_df.drop("old_count", "old_sum"), run_sql(odd_dir, stats_sql))
    merged_df = refresh.merge_changes(spark, ratings_path, second_batch, store_path)
    assert_same_rows(merged_df, run_sql(odd_dir, ratings_sql.MERGE_RATING_CHANGES))
    invalid_sql = f"SELECT change_id FROM rating_changes EXCEPT SELECT change_id FROM ({ratings_sql.USABLE_CHANGES})"
    assert_same_rows(
        RatingStore(spark, store_path).quarantine.read().select("change_id"),
        run_sql(odd_dir, invalid_sql),
    )

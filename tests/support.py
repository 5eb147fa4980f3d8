"""Shared test helpers for Spark sessions, data directories and comparing results with DuckDB."""

from __future__ import annotations

import io
import os
from collections.abc import Mapping
from contextlib import redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from reelkin import limits
from reelkin.session import build_session
from reelkin.sources import files, schemas

# Limits low enough that small tables exercise every code path for hot keys and for tables too large to broadcast.
TIGHT_LIMITS = {
    limits.MAX_GROUP_ROWS.key: 50,
    limits.MAX_JOIN_ROWS.key: 6,
    limits.MAX_BUCKET_USERS.key: 2,
    limits.MAX_BROADCAST_BYTES.key: -1,
    limits.MAX_TILE_VECTORS.key: 60,
    limits.MAX_TASK_VALUES.key: 300,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.unionOutputPartitioning": "true",
}


def start_session() -> SparkSession:
    session = build_session(
        "reelkin-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Fail any test that runs an accidental cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, object]
) -> SparkSession:
    """Create a new session in the same Spark application with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and ``extra_tables``, without spilling to disk."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    left, right = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    for name in left.schema.names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(),
                right[name].to_numpy(),
                1e-10,
                2e-12,
                err_msg=name,
            )
        else:
            assert left[name].equals(right[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.schema.names, dtypes)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def track_rows_read(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each evaluation adds the number of rows read to ``accumulator``."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_marker_write(directory: Path, *substrings: str):
    """Return a patch that crashes a job before it writes a matching marker file.

    A marker matches if its path is under ``directory`` and contains any of ``substrings``.
    """
    write_text = files.write_text

    def write_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(str(directory)) and any(
            substring in path for substring in substrings
        ):
            raise SimulatedCrash(path)
        write_text(spark, path, text)

    return mock.patch.object(files, "write_text", write_or_crash)

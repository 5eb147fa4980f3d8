"""Intermediate tables on the cluster's shared storage.

A result reused by several steps is materialized once as Parquet under ``spark.checkpoint.dir``. This
truncates its lineage, protects it from executor loss, and provides the measured size used for all
broadcast decisions. Each application creates its own scratch folder, which is deleted on exit.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from reelkin import limits
from reelkin.sources import files

# Small row groups limit how much a reader decodes at once, even when rows contain long arrays.
_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_ROW_OVERHEAD_BYTES = 16
_CHECKPOINT_FOLDER_NAME = "reelkin-checkpoints"
_application_folders: dict[tuple[str, str], str] = {}
_folder_creation_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or _get_external_checkpoint_folder(spark)
    if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return folder or Path(tempfile.gettempdir()).as_uri()


def _get_external_checkpoint_folder(spark: SparkSession) -> str | None:
    folder = spark.sparkContext.getCheckpointDir()
    return None if folder and f"/{_CHECKPOINT_FOLDER_NAME}/" in folder else folder


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create the application's scratch folder.

    Spark checkpoints are also stored there, unless the caller set a checkpoint directory explicitly.
    """
    key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    with _folder_creation_lock:
        if key not in _application_folders:
            folder = files.join(key[1], f"reelkin-{uuid.uuid4().hex}")
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            if key[1] != _get_external_checkpoint_folder(spark):
                spark.sparkContext.setCheckpointDir(
                    files.join(folder, _CHECKPOINT_FOLDER_NAME)
                )
            _application_folders[key] = folder
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the current scope or application ends."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return files.join(parent, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in the block, so long-running streams don't accumulate them."""
    folder = new_scratch_path(spark, "scope")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to the shared folder and return the stored copy."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the statistics collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= limits.MAX_BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if its measured size is within the broadcast limit."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def renamed(self, rename_fn: Callable[[DataFrame], DataFrame]) -> MaterializedTable:
        """Return a copy with renamed columns and the same statistics."""
        return replace(self, rows=rename_fn(self.rows))


def materialize_with_stats(df: DataFrame, **totals: Column) -> MaterializedTable:
    """Materialize a DataFrame, collecting its row count, size and any extra aggregates in the same pass."""
    column_sizes = (
        _estimate_size_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("_n_rows"),
        F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES))).alias("_n_bytes"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    materialized_df = materialize(observed_df)
    metrics = observation.get
    return MaterializedTable(
        materialized_df, metrics.pop("_n_rows"), metrics.pop("_n_bytes") or 0, metrics
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size, as an int for fixed-width types and a Column otherwise."""
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            data_bytes = 8 * F.array_size(value)
        else:
            data_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
            )
        return 16 + F.coalesce(data_bytes, F.lit(0))
    return 8

"""Schemas, readers and helpers shared by all text corpus operators.

Operators select the columns they need by name and ignore any others, regardless of their names. Null text is treated
as empty. Character-level operations decode invalid UTF-8 bytes as the replacement character.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from reelkin import limits
from reelkin.functions.hashing import hash_bucket
from reelkin.sources.readers import get_table_path
from reelkin.sources.schemas import LONG, STRING, conform_to_schema, build_schema

TEXTS_SCHEMA = build_schema(doc_id=LONG, text=STRING)
PAGES_SCHEMA = build_schema(page_id=LONG, url=STRING, html=STRING)
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Maximum bytes of text a task loads into arrays at a time.
MAX_PARTITION_BYTES = limits.IntConf("spark.reelkin.llm.packBytes", 6 * 2**20)
_MIN_PARTITION_BYTES = 2**16
_ROW_OVERHEAD_BYTES = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Project documents to ``doc_id, text``."""
    return conform_to_schema(docs, TEXTS_SCHEMA, "the documents")


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, with null replaced by an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_hash() -> Column:
    """Compute a 64-bit hash of a document's id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def wrap_rows(rows: DataFrame, **keys: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with the added key columns.

    ``salt`` hashes the integer and string columns other than ``text``, so joins can avoid skew from duplicate texts.
    """
    salt_cols = (
        f.name
        for f in rows.schema
        if f.name != "text" and isinstance(f.dataType, (IntegralType, StringType))
    )
    salt = F.xxhash64(F.lit(0), *(f"`{name.replace('`', '``')}`" for name in salt_cols))
    return rows.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in {**keys, "salt": salt}.items()),
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, since Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def make_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap a kernel in a UDF that passes it the argument columns as Arrow batches."""

    def run(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    return F.arrow_udf(run, return_type)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for tables written inside the ``with`` block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def choose_num_partitions(spark: SparkSession, n_bytes: int, max_bytes: int) -> int:
    """Choose a partition count that bounds partition size and, unless the data is tiny, uses full parallelism."""
    return max(
        math.ceil(n_bytes / max_bytes),
        min(limits.get_shuffle_partitions(spark), n_bytes // _MIN_PARTITION_BYTES),
        1,
    )


@dataclass(frozen=True)
class PartitionedCorpus:
    """Documents hash-partitioned into bounded-size groups, with columns ``doc_id, text, row_hash, pack``.

    ``pack`` is the partition id. Partitioning is deterministic, so other tasks can refer to a position within a
    partition, even after a retry. Duplicate texts are spread across all partitions. All passes in one query plan
    reuse the same shuffle.
    """

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> PartitionedCorpus:
        spark = docs.sparkSession
        texts = select_texts(docs)
        n_bytes = (
            texts.agg(
                F.sum(
                    F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
                )
            ).first()[0]
            or 0
        )
        partition_id = hash_bucket(
            choose_num_partitions(spark, n_bytes, MAX_PARTITION_BYTES.of(spark)),
            "row_hash",
        )
        return cls(
            texts.withColumn("row_hash", row_hash()).withColumn("pack", partition_id),
            n_bytes,
        )

    def n_parts(self, coalesce_factor: float) -> int:
        """Choose a partition count for derived data, with about ``coalesce_factor`` corpus partitions feeding each."""
        spark = self.rows.sparkSession
        return choose_num_partitions(
            spark,
            self.n_bytes,
            math.ceil(MAX_PARTITION_BYTES.of(spark) * coalesce_factor),
        )

    def apply(self, kernel: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a kernel to each partition."""
        return self._grouped().applyInArrow(lambda docs: kernel(docs), schema)

    def apply_with(
        self,
        other_df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``other_df`` on ``pack`` and apply a kernel to each pair of groups."""
        cogrouped = self._grouped().cogroup(other_df.groupBy("pack"))
        return cogrouped.applyInArrow(lambda docs, other: kernel(docs, other), schema)

    def _grouped(self):
        # toDF assigns fresh expression ids, avoiding ambiguous columns when cogrouping with an earlier pass's output.
        return self.rows.toDF(*self.rows.columns).groupBy("pack")

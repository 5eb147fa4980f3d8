"""Sources and triggers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from reelkin.sources import files, scratch


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default, it processes all available input and then stops.

    Set ``every`` to a processing-time interval, such as ``"1 minute"``, to keep it running.
    ``files_per_batch`` caps the number of files in a micro-batch.
    """

    every: str | None = None
    files_per_batch: int = 1_000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # Raise maxFileAge, since by default Spark skips files more than a week older than the newest file.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since streaming file sources require a directory or a glob."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return str(path)
    return files.join(
        hadoop_path.getParent().toString(), f"{{{hadoop_path.getName()}}}"
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a path using an explicit schema."""
    return (
        trigger_config.reader(spark)
        .schema(schema)
        .parquet(to_stream_source_path(spark, path))
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch. Interrupted batches are replayed."""

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    await_queries(
        trigger_config.start(
            stream_df.writeStream.foreachBatch(process_in_scope),
            files.join(store, "checkpoint"),
        )
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. On the first failure, stop the others and raise the error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()

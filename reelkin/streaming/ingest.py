"""Streaming ingestion of ratings export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators import csv_lines
from reelkin.sources import files, schemas
from reelkin.sources.readers import read_text_lines
from reelkin.streaming.runner import (
    TriggerConfig,
    read_parquet_stream,
    await_queries,
    to_stream_source_path,
)


def ingest_lines(
    spark: SparkSession,
    source: str,
    target: str,
    line_table: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append valid lines from incoming CSV files to ``<target>/ratings`` and invalid ones to ``<target>/quarantine``.

    If ``line_table`` is set, the incoming files are Parquet tables of lines. Both outputs are Spark file
    sinks, whose commit log provides exactly-once semantics.
    """
    if line_table:
        lines_df = read_parquet_stream(spark, source, schemas.RATING_LINES, pace)
    else:
        lines_df = read_text_lines(
            pace.reader(spark), to_stream_source_path(spark, source)
        )

    def start_sink(df: DataFrame, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option(
            "path", files.join(target, name)
        )
        return pace.start(writer, files.join(target, "checkpoint", name))

    accepted_df = csv_lines.parse_accepted_lines(lines_df)
    await_queries(
        start_sink(accepted_df, "ratings"),
        start_sink(csv_lines.get_rejected_lines(lines_df), "quarantine"),
    )
    return spark.read.schema(accepted_df.schema).parquet(files.join(target, "ratings"))

"""SparkSession builders for the CLI and long-running jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Write the three splits concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Spark 4.1.2 can plan a join that relies on a union's output partitioning, then fail to preserve it.
    "spark.sql.unionOutputPartitioning": "false",
    # Jobs run many short queries, so cache their generated code and skip the per-expression call-site lookup.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the config of ``spark`` that deletes each query's shuffle files when it finishes.

    Use it for pipelines that materialize each step, where shuffle files would otherwise accumulate until the next
    garbage collection. Do not pass unmaterialized shuffle output from this session to Spark ML estimators, because
    they read it after the query has finished.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return session


def build_session(
    app_name: str = "reelkin", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; the library also works without them."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )

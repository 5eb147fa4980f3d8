"""Writers for published outputs. Reruns overwrite the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.sources import schemas


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a Parquet table and return the stored copy."""
    df.write.mode("overwrite").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_pairs_csv(top_pairs_df: DataFrame, path: str) -> None:
    """Write the top pairs to a folder as a single CSV file with a header, sorted by descending similarity."""
    sorted_df = (
        top_pairs_df.select(*schemas.SCORED_PAIRS.names)
        .coalesce(1)
        .sortWithinPartitions(F.desc("similarity"), "user1", "user2")
    )
    sorted_df.write.mode("overwrite").csv(str(path), header=True)

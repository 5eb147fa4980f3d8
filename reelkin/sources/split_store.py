"""Storage for the train, validation and test splits shared by the modelling jobs."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import SPLITS
from reelkin.sources import files, schemas

_SIZES_FILE = "_sizes.json"


def write_splits(splits_df: DataFrame, folder: str) -> dict[str, int]:
    """Overwrite all three splits in one pass over the labelled ratings and return their row counts.

    Each split is a separate Parquet table at ``<folder>/split=<name>``, even when empty. The sizes
    file is written last and serves as the completion marker.
    """
    spark = splits_df.sparkSession
    observation = Observation()
    observed_df = splits_df.select(*schemas.SPLIT_RATINGS.names, "split").observe(
        observation,
        *(F.count_if(F.col("split") == name).alias(name) for name in SPLITS),
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("split").parquet(str(folder))
    row_counts = {name: observation.get.get(name) or 0 for name in SPLITS}
    for name in SPLITS:
        if not row_counts[name]:
            empty_df = splits_df.select(*schemas.SPLIT_RATINGS.names).limit(0)
            empty_df.write.parquet(files.join(folder, f"split={name}"))
    files.write_text(spark, files.join(folder, _SIZES_FILE), json.dumps(row_counts))
    return row_counts


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read all three splits as ``user_id, movie_id, rating, split``. Filtering on ``split`` prunes the others.

    Also accepts external splits named ``train``, ``val`` and ``test``, with or without a ``.parquet`` suffix.
    """
    entries = files.list_names(spark, folder)
    if (
        any(name.startswith("split=") for name in entries)
        and _SIZES_FILE not in entries
    ):
        raise FileNotFoundError(
            f"The splits in {folder} are half-written; run the split again."
        )

    def read_split(name: str) -> DataFrame:
        matches = [
            entry
            for entry in (f"split={name}", name, f"{name}.parquet")
            if entry in entries
        ]
        if not matches:
            raise FileNotFoundError(f"No '{name}' set in {folder}")
        path = files.join(folder, matches[0])
        df = spark.read.parquet(path).withColumnsRenamed(schemas.EXPORT_HEADERS)
        return schemas.conform_to_schema(df, schemas.SPLIT_RATINGS, path).withColumn(
            "split", F.lit(name)
        )

    return reduce(DataFrame.unionByName, map(read_split, SPLITS))

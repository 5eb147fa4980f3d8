"""Intermediate inputs that are derived from a data directory and shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.lsh import BandIndex
from reelkin.operators.minhash import HashFamily
from reelkin.operators.splits import split_ratings
from reelkin.sources.readers import read_table
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.split_store import write_splits


def hash_family(spark: SparkSession, data_dir: str) -> HashFamily:
    """Load the hash family from the ``hash_coefficients`` table."""
    return HashFamily.from_table(read_table(spark, data_dir, "hash_coefficients"))


def band_index(spark: SparkSession, data_dir: str) -> BandIndex:
    """Build the LSH band index of active users."""
    return BandIndex.of(
        read_table(spark, data_dir, "ratings"), hash_family(spark, data_dir)
    )


def labelled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default train/validation/test split to the ratings without saving it."""
    return split_ratings(read_table(spark, data_dir, "ratings"))


def saved_splits(spark: SparkSession, data_dir: str) -> str:
    """Write the default train, validation and test splits to a scratch directory and return its path."""
    splits_dir = new_scratch_path(spark, "splits")
    write_splits(labelled_ratings(spark, data_dir), splits_dir)
    return splits_dir

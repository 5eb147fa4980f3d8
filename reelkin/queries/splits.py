"""Queries for the train, validation and test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import HOLDOUT_SPLITS
from reelkin.operators import evaluation, splits
from reelkin.plans import ingest
from reelkin.queries.inputs import labelled_ratings, saved_splits
from reelkin.sources import split_store
from reelkin.sources.readers import read_table, get_table_path
from reelkin.sources.scratch import new_scratch_path


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random 60/20/20 split per user and return each cleaned rating with its rank and split label."""
    return ingest.split(
        spark, get_table_path(data_dir, "ratings"), new_scratch_path(spark, "split")
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a chronological 60/20/20 split per user and return the labelled ratings."""
    labelled_df = ingest.split(
        spark,
        get_table_path(data_dir, "ratings"),
        new_scratch_path(spark, "split"),
        by_time=True,
    )
    return labelled_df.drop("user_count")


def shuffle_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's cleaned ratings in a deterministic pseudorandom order."""
    return splits.rank_randomly(read_table(spark, data_dir, "ratings")).drop(
        "user_count"
    )


def attach_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned rating with its user's total number of cleaned ratings."""
    return splits.attach_user_counts(read_table(spark, data_dir, "ratings"))


def label_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned rating with its split, without writing any output."""
    return labelled_ratings(spark, data_dir).drop("row_num", "user_count")


def select_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the train split."""
    return splits.select_split(labelled_ratings(spark, data_dir), "train")


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three splits and read them back."""
    return split_store.read_splits(spark, saved_splits(spark, data_dir))


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the two saved holdout splits without scanning the train split."""
    return write_splits(spark, data_dir).filter(F.col("split").isin(*HOLDOUT_SPLITS))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's size and its number of cold-start users and movies (those absent from train)."""
    return splits.split_counts(labelled_ratings(spark, data_dir))


def relevant_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's relevant movies per split, as ground truth for evaluation."""
    return evaluation.collect_relevant_movies(
        labelled_ratings(spark, data_dir), by=["split"]
    )


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's relevant movies in the validation split, as ground truth for tuning."""
    return evaluation.collect_relevant_movies(
        splits.select_split(labelled_ratings(spark, data_dir), "val")
    )

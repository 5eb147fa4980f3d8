"""Queries that evaluate recommendation lists served by external rankers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import served_lists
from reelkin.sources.readers import read_table


def _load_list_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    lists_df = read_table(spark, data_dir, "ranked_lists")
    return served_lists.compute_list_outcomes(
        lists_df, read_table(spark, data_dir, "ratings")
    )


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested lists into cleaned, ranked rows for evaluation."""
    entries_df = served_lists.explode_list_entries(
        read_table(spark, data_dir, "ranked_lists")
    )
    return entries_df.select("list_id", "pos", "user_id", "ranker", "movie_id", "score")


def list_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served list's average precision against the user's relevant movies."""
    return served_lists.compute_average_precisions(_load_list_outcomes(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's mean average precision, and its MAP, precision, recall and NDCG at 10 and 100."""
    return served_lists.compute_ranking_metrics(_load_list_outcomes(spark, data_dir))


def ranker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of rankers on the users that both served."""
    return served_lists.compare_rankers(_load_list_outcomes(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's catalog coverage and popularity bias."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("ranked_lists", "ratings", "movies")
    )
    return served_lists.compute_catalog_coverage(*input_dfs)

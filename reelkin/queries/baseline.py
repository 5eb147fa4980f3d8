"""Queries that fit, tune and evaluate the popularity baseline, and fit the movie and user bias baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import HOLDOUT_SPLITS, SPLIT_SEED
from reelkin.functions import metrics
from reelkin.functions.sets import format_id_list
from reelkin.operators import biases, bootstrap, evaluation, popularity, splits
from reelkin.operators.cleaning import clean_ratings
from reelkin.operators.profiling import select_distinct_users
from reelkin.plans import baseline, studies
from reelkin.queries.inputs import labelled_ratings, saved_splits
from reelkin.sources.readers import read_table, get_table_path
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.split_store import read_splits

STABILITY_SEEDS = range(SPLIT_SEED, SPLIT_SEED + 5)


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and count of training ratings per movie."""
    return popularity.compute_train_stats(labelled_ratings(spark, data_dir))


def damped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the damped score of each movie in the training split."""
    return popularity.add_damped_scores(item_stats(spark, data_dir))


def movie_damped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted baseline: every movie in the training split with its damped score and rank."""
    return popularity.rank_movies(damped_scores(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's recommendations: the top 100 movies in the training split."""
    return popularity.top_movies(
        damped_scores(spark, data_dir).select("movie_id", "score")
    )


def attach_global_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the baseline's recommendations to every user evaluated on the validation split."""
    splits_df = read_splits(spark, saved_splits(spark, data_dir))
    relevant_df = evaluation.filter_relevant(splits.select_split(splits_df, "val"))
    top_movies_df = popularity.top_movies(
        popularity.add_damped_scores(popularity.compute_train_stats(splits_df))
    )
    return popularity.attach_ranking(
        select_distinct_users(relevant_df), top_movies_df.select("pos", "movie_id")
    )


def join_predictions_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's hit positions and average precision per holdout split and user."""
    outcomes_df = popularity.compute_baseline_outcomes(
        labelled_ratings(spark, data_dir), HOLDOUT_SPLITS
    )
    return outcomes_df.select(
        "split",
        "user_id",
        "n_relevant",
        format_id_list("hits").alias("hit_places"),
        metrics.average_precision().alias("ap"),
    )


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's mean average precision on the holdout splits without saving them."""
    outcomes_df = popularity.compute_baseline_outcomes(
        labelled_ratings(spark, data_dir), HOLDOUT_SPLITS
    )
    return evaluation.mean_average_precision(outcomes_df, split=HOLDOUT_SPLITS)


def evaluate_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's mean average precision on the saved train, validation and test splits."""
    return baseline.evaluate_popularity(spark, saved_splits(spark, data_dir))


def tune_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation score for each damping value and flag the best one."""
    return popularity.tune_beta(labelled_ratings(spark, data_dir))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damping value with the highest validation score. Ties go to the first value."""
    return tune_popularity(spark, data_dir).filter("best").drop("best")


def baseline_study_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and evaluate the baseline end to end from raw CSV lines, saving the intermediate stages."""
    return studies.baseline_study(
        spark,
        get_table_path(data_dir, "rating_lines"),
        new_scratch_path(spark, "study"),
    )


def split_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's holdout scores for five split seeds to measure their variability."""
    seeded_splits = splits.split_by_seeds(
        read_table(spark, data_dir, "ratings"), STABILITY_SEEDS
    )
    return popularity.evaluate_seed_stability(seeded_splits, STABILITY_SEEDS)


def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's holdout precision, recall, MAP and NDCG at 100, overall and by user activity."""
    metrics_df = popularity.compute_metrics_by_activity(
        labelled_ratings(spark, data_dir)
    )
    metric_cols = "precision_at_100", "recall_at_100", "map_at_100", "ndcg_at_100"
    return metrics_df.select("split", "activity", "n_users", *metric_cols)


def map_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the baseline's holdout mean average precision."""
    outcomes_df = popularity.compute_baseline_outcomes(
        labelled_ratings(spark, data_dir), HOLDOUT_SPLITS
    )
    interval_df = bootstrap.bootstrap_mean_ci(
        outcomes_df.withColumn("ap", metrics.average_precision()), "split", "ap"
    )
    return interval_df.withColumnsRenamed({"n": "n_users", "mean": "mean_ap"})


def popularity_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 100 most popular movies each user has not rated, and read back the published table."""
    return baseline.publish_popular_unseen(
        spark, get_table_path(data_dir, "ratings"), new_scratch_path(spark, "lists")
    )


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most popular movies per genre, with titles."""
    scores_df = popularity.add_damped_scores(
        popularity.movie_stats(clean_ratings(read_table(spark, data_dir, "ratings")))
    )
    ranked_df = popularity.rank_movies_by_genre(
        scores_df, read_table(spark, data_dir, "movies")
    )
    return ranked_df.select(
        "genre", "pos", "movie_id", "title", "rating_count", "score"
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit damped movie and user biases, which separate movie quality from users' rating tendencies."""
    return biases.fit_biases(
        splits.select_split(labelled_ratings(spark, data_dir), "train")
    ).rows()

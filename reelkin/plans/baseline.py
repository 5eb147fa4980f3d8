"""Jobs that evaluate the popularity baseline and publish its recommendations."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import BETA, NUM_RECOMMENDATIONS, MIN_RELEVANT_RATING
from reelkin.operators import popularity
from reelkin.operators.cleaning import clean_ratings
from reelkin.plans.reporting import report
from reelkin.sources import files
from reelkin.sources.readers import read_ratings
from reelkin.sources.split_store import read_splits
from reelkin.sources.writers import write_table

log = logging.getLogger(__name__)


def evaluate_popularity(
    spark: SparkSession,
    splits: str,
    betas: Sequence[int] = (BETA,),
    k: int = NUM_RECOMMENDATIONS,
    min_rating: float = MIN_RELEVANT_RATING,
) -> DataFrame:
    """Tune beta on the saved validation split and report MAP for every split. Ties go to the first beta."""
    splits_df = read_splits(spark, splits)
    if len(betas) == 1:
        beta = betas[0]
    else:
        beta = get_best_beta(
            report(
                log,
                "Validation",
                popularity.tune_beta(splits_df, betas, k, min_rating, first_wins=True),
            )
        )
    return report(
        log, "Popularity baseline", popularity.evaluate(splits_df, beta, k, min_rating)
    )


def get_best_beta(tuning_df: DataFrame) -> int:
    return tuning_df.filter("best").first()["beta"]


def publish_popular_unseen(
    spark: SparkSession,
    ratings: str,
    output: str,
    beta: int = BETA,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Write the most popular movies each user has not rated to ``<output>/popular_lists``."""
    recommendations_df = popularity.recommend_unseen(
        clean_ratings(read_ratings(spark, ratings)), beta, k
    )
    return write_table(recommendations_df, files.join(output, "popular_lists"))

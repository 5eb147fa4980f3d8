"""Distributed confidence intervals for a mean, using the Poisson bootstrap (Chamandy et al. 2012)."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.defaults import SPLIT_SEED
from reelkin.functions.hashing import hash_bucket
from reelkin.sources.scratch import materialize_with_stats

NUM_RESAMPLES = 1_000


def bootstrap_mean_ci(
    df: DataFrame,
    group_col: str,
    value_col: str,
    confidence: float = 0.95,
    n_resamples: int = NUM_RESAMPLES,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Return ``n``, the exact ``mean``, ``ci_low`` and ``ci_high`` for each group with at least two rows.

    ``group_col`` must be a string column. Each resample weights every row by a Poisson(1) draw, so shards are
    resampled independently and emit two sums per resample. Rows with equal values share one Poisson(n) draw.
    Draws depend only on the seed and the shard's content, so task retries are deterministic.
    """
    value_counts = materialize_with_stats(
        df.groupBy(
            F.col(group_col).alias("group"), F.col(value_col).alias("value")
        ).agg(F.count("*").alias("n"))
    )
    n_shards = max(
        1,
        math.ceil(
            value_counts.n_rows
            * n_resamples
            / limits.MAX_TASK_VALUES.of(df.sparkSession)
        ),
    )

    def resample_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        group_name, shard_id = (part.as_py() for part in key)
        shard = shard.sort_by("value")
        rng = np.random.default_rng([seed, zlib.crc32(group_name.encode()), shard_id])
        weights = rng.poisson(shard["n"].to_numpy(), (n_resamples, len(shard)))
        sums = {
            "weight": weights.sum(axis=1),
            "weighted": weights @ shard["value"].to_numpy(),
        }
        return pa.table(
            {
                "group": [group_name] * n_resamples,
                "resample": np.arange(n_resamples),
                **sums,
            }
        )

    resample_means = (
        value_counts.rows.withColumn("shard", hash_bucket(n_shards, "value"))
        .repartition(limits.get_shuffle_partitions(df.sparkSession), "group", "shard")
        .groupBy("group", "shard")
        .applyInArrow(
            resample_shard, "group string, resample long, weight long, weighted double"
        )
        .groupBy("group", "resample")
        .agg(F.try_divide(F.sum("weighted"), F.sum("weight")).alias("mean"))
    )
    bounds = resample_means.groupBy("group").agg(
        F.percentile("mean", [(1 - confidence) / 2, (1 + confidence) / 2]).alias(
            "bounds"
        )
    )
    exact_means = value_counts.rows.groupBy("group").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
    )
    return (
        exact_means.filter(F.col("n") >= 2)
        .join(bounds, "group")
        .select(
            F.col("group").alias(group_col),
            "n",
            "mean",
            F.least(F.col("bounds")[0], "mean").alias("ci_low"),
            F.greatest(F.col("bounds")[1], "mean").alias("ci_high"),
        )
    )

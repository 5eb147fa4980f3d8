"""Range partitioning with overlap, to find neighbouring rows in a global order without a single-task sort."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from reelkin import limits
from reelkin.functions.hashing import hash_bucket

# Range boundaries are estimated from a sample with a fixed number of keys per range and a cap on the total.
_SAMPLE_KEYS_PER_RANGE = 256
_MAX_SAMPLE_KEYS = 500_000


def range_partition_with_overlap(
    df: DataFrame, key: str, overlap: int, cyclic: bool = False
) -> DataFrame:
    """Range-partition rows by ``key``, replicating boundary rows into the adjacent partitions.

    Adds ``range`` and ``side``: 0 for a range's own rows, and -1 or 1 for rows replicated from the ``overlap`` keys
    before or after it. A window partitioned by ``range`` and ordered by ``side`` and the key therefore gives every
    row with ``side`` 0 its neighbours in the global order. If ``cyclic``, the order wraps around from the last key
    to the first. The key must be a non-null number or string.
    """
    n_partitions = limits.get_shuffle_partitions(df.sparkSession)
    keys = df.select(key).distinct()
    sample_size = min(_SAMPLE_KEYS_PER_RANGE * n_partitions, _MAX_SAMPLE_KEYS)
    candidate_keys = keys.filter(hash_bucket(df.count() // sample_size + 1, key) == 0)
    sampled_keys = sorted(
        row[0]
        for row in candidate_keys.orderBy(F.xxhash64(key), key)
        .limit(sample_size)
        .collect()
    )
    stride = max(len(sampled_keys) // n_partitions, overlap)
    bounds = sampled_keys[stride : len(sampled_keys) - stride + 1 : stride]
    n_ranges = len(bounds) + 1
    range_id = _bisect_right(bounds, F.col(key), df.schema[key].dataType)

    range_window = Window.partitionBy("range").orderBy(key)
    flagged_keys = keys.withColumn("range", range_id).select(
        key,
        "range",
        F.lag(key, overlap).over(range_window).isNull().alias("is_early"),
        F.lead(key, overlap).over(range_window).isNull().alias("is_late"),
    )
    copy_to_previous = F.col("is_early") & ((F.col("range") > 0) | cyclic)
    copy_to_next = F.col("is_late") & ((F.col("range") < n_ranges - 1) | cyclic)
    sides = F.array_compact(
        F.array(F.lit(0), F.when(copy_to_previous, 1), F.when(copy_to_next, -1))
    )
    # Small enough to broadcast: at most 2 * overlap keys per partition.
    boundary_keys = F.broadcast(
        flagged_keys.filter(copy_to_previous | copy_to_next).select(
            key, sides.alias("side")
        )
    )
    return (
        df.join(boundary_keys, key, "left")
        .withColumn("side", F.explode(F.coalesce("side", F.array(F.lit(0)))))
        .withColumn("range", F.pmod(range_id - F.col("side"), F.lit(n_ranges)))
        .repartitionById(n_ranges, "range")
    )


def _bisect_right(bounds: list, value: Column, data_type: DataType) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), ArrayType(data_type))
    strides = F.lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda n, stride: F.when(
            F.get(bounds_array, n + stride - 1) <= value, n + stride
        ).otherwise(n),
    )

"""Size limits that control partitioning and execution strategy. They never affect results.

Each limit is a Spark session config, so it can be tuned per cluster with ``--conf``, and tests can
lower it to exercise the large-data code paths on small tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntConf:
    """An integer Spark session config with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key that a single task may sort or collect into an array.
MAX_GROUP_ROWS = IntConf("spark.reelkin.groupRows", 20_000)
# Maximum narrow rows a task holds while aggregating or sorting whole groups.
MAX_TASK_ROWS = IntConf("spark.reelkin.taskRows", 500_000)
# Maximum join output rows per key before the key is split into tiles.
MAX_JOIN_ROWS = IntConf("spark.reelkin.joinRows", 100_000)
# Maximum distinct user histories in a bucket for its pairs to be generated with a join.
MAX_BUCKET_USERS = IntConf("spark.reelkin.bucketUsers", 300)
# Maximum measured, uncompressed size of a broadcast table.
MAX_BROADCAST_BYTES = IntConf("spark.reelkin.broadcastBytes", 32 * 2**20)
# Maximum vectors per side of a score matrix tile.
MAX_TILE_VECTORS = IntConf("spark.reelkin.tileVectors", 100_000)
# Maximum scalar values (ids, scores or edges) a task loads into NumPy arrays.
MAX_TASK_VALUES = IntConf("spark.reelkin.taskValues", 4_000_000)
# Number of shard directories a new table is partitioned into by key. Existing tables keep their shard count.
NUM_STORE_SHARDS = IntConf("spark.reelkin.storeShards", 16)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use for expensive stages."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

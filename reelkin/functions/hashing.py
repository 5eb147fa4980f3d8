"""Deterministic hash-based alternatives to random functions, so retried tasks compute the same values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(seed: int | Column, *id_cols: str) -> Column:
    """Return a pseudo-random sort key: the hex MD5 of ``<seed>:<id>:<id>``."""
    return F.md5(F.concat_ws(":", F.lit(seed), *id_cols))


def hash_bucket(n_buckets: int | Column, *cols: str | Column) -> Column:
    """Hash the columns uniformly into buckets ``0 .. n_buckets - 1``."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: int | Column) -> Column:
    """Replicate each row once per bucket ``0 .. n_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1))

"""Helpers for small reports whose grouping keys are known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_values(values: Sequence) -> Column:
    """Replicate each row once per distinct value. Integers are cast to ``bigint``."""
    literals = [
        F.lit(v).cast("long") if isinstance(v, int) else F.lit(v)
        for v in dict.fromkeys(values)
    ]
    return F.explode(F.array(*literals))


def group_by_grid(rows: DataFrame, **grid: Sequence):
    """Group rows by the named columns, ensuring a group exists for every combination of the given values.

    Each combination gets a placeholder row that is null in all other columns, so count a column
    instead of ``*``.
    """
    placeholders = rows.sparkSession.range(1, numPartitions=1).select()
    for name, values in grid.items():
        placeholders = placeholders.withColumn(name, explode_values(values))
    return rows.unionByName(placeholders, allowMissingColumns=True).groupBy(*grid)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))

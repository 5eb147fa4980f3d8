"""Expressions over arrays of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_sum(vector: str, length: int, weight: str = "1D") -> Column:
    """Aggregate: the element-wise sum of a vector column, each row scaled by the SQL ``weight``.

    It is one plain ``sum`` per element, so it is combined before the shuffle like any other.
    """
    return F.expr(
        f"array({', '.join(f'sum(({weight}) * {vector}[{i}])' for i in range(length))})"
    )


def dot_product(first: str, second: str, length: int) -> Column:
    """The dot product of two vector columns, in double precision and as generated code."""
    return F.expr(
        " + ".join(
            f"CAST({first}[{i}] AS double) * {second}[{i}]" for i in range(length)
        )
    )


def unit_vector(vector: Column | str) -> Column:
    """The vector scaled to length 1; a zero vector stays zero."""

    def scaled(squares: Column) -> Column:
        return F.transform(
            vector, lambda x: F.coalesce(F.try_divide(x, F.sqrt(squares)), F.lit(0.0))
        )

    return F.aggregate(
        vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x, scaled
    )

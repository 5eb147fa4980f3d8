"""Ranking metrics for a single recommendation list.

The metrics use two columns: ``hits``, the ascending 1-based positions of relevant movies in the
list, and ``n_relevant``, the user's total number of relevant movies. ``hits`` is bounded by the
list length, so no metric needs to collect a user's full history into one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Cutoff = int | Column


def _hit_positions(k: Cutoff | None) -> Column:
    return (
        F.col("hits") if k is None else F.filter("hits", lambda position: position <= k)
    )


def _precision_sum(k: Cutoff | None) -> Column:
    precisions = F.transform(
        _hit_positions(k), lambda position, index: (index + 1) / position
    )
    return F.aggregate(precisions, F.lit(0.0), lambda acc, precision: acc + precision)


def _dcg(positions: Column) -> Column:
    return F.aggregate(
        positions, F.lit(0.0), lambda acc, position: acc + 1 / F.log2(position + 1)
    )


def _max_hits(k: Cutoff) -> Column:
    return F.least("n_relevant", F.lit(k))


def average_precision(k: Cutoff | None = None) -> Column:
    """Sum the precision at each hit and divide by ``n_relevant``, even if it exceeds k."""
    return _precision_sum(k) / F.col("n_relevant")


def average_precision_at(k: Cutoff) -> Column:
    """Like ``average_precision``, but normalized by ``min(n_relevant, k)``."""
    return _precision_sum(k) / _max_hits(k)


def precision_at(k: Cutoff) -> Column:
    """Compute precision@k. The denominator is k even if the list is shorter."""
    return F.array_size(_hit_positions(k)) / k


def recall_at(k: Cutoff) -> Column:
    return F.array_size(_hit_positions(k)) / F.col("n_relevant")


def ndcg_at(k: Cutoff) -> Column:
    """Compute NDCG@k: the DCG of the hits divided by the ideal DCG."""
    return _dcg(_hit_positions(k)) / _dcg(F.sequence(F.lit(1), _max_hits(k)))

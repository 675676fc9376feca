"""Column expressions for ranking metrics with binary relevance.

For one user with ``n`` held-out items, a list cut at ``k`` and hits at 1-based
ranks ``r1 < r2 < ...``:

- average precision = sum over hits of (hits so far / rank), over min(n, k)
- precision = hits / k, even when the list is shorter than k
- NDCG = sum over hits of 1 / log2(rank + 1), over the same sum for ranks 1..min(n, k)

The hit ranks arrive as a sorted array of at most ``k`` integers, so every
expression is a bounded higher-order function evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _log2(x: Column) -> Column:
    return F.log2(x)


def discount_sum(hit_ranks: Column) -> Column:
    """Sum of 1 / log2(rank + 1) over the hit ranks."""
    return F.aggregate(hit_ranks, F.lit(0.0), lambda acc, r: acc + F.lit(1.0) / _log2(r.cast("double") + 1.0))


def ideal_discount_sum(n: Column, k: int) -> Column:
    """Sum of 1 / log2(r + 1) for r = 1..min(n, k); 0 when n is 0."""
    m = F.least(n.cast("int"), F.lit(k))
    return F.when(m <= 0, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0),
                    lambda acc, r: acc + F.lit(1.0) / _log2(r.cast("double") + 1.0))
    )


def precision_sum(hit_ranks: Column) -> Column:
    """Sum over hits of (hits up to and including that rank) / rank."""
    return F.aggregate(
        F.transform(hit_ranks, lambda r, i: (i + 1).cast("double") / r.cast("double")),
        F.lit(0.0), lambda acc, x: acc + x,
    )


def average_precision(hit_ranks: Column, n: Column, k: int) -> Column:
    m = F.least(n.cast("double"), F.lit(float(k)))
    return F.when(m > 0, precision_sum(hit_ranks) / m).otherwise(F.lit(0.0))


def precision_at(hit_ranks: Column, k: int) -> Column:
    return F.size(hit_ranks).cast("double") / F.lit(float(k))


def ndcg(hit_ranks: Column, n: Column, k: int) -> Column:
    ideal = ideal_discount_sum(n, k)
    return F.when(ideal > 0, discount_sum(hit_ranks) / ideal).otherwise(F.lit(0.0))

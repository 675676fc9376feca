"""Approximate profiles for very large logs.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group instead of a shuffle of distinct keys.
- Heavy hitters use Misra-Gries summaries: each partition keeps at most
  ``counters`` items, the summaries are merged by adding counters and
  subtracting the (counters + 1)-th largest sum.  Every estimate is at most
  N / (counters + 1) below the true count (Agarwal et al., Mergeable
  Summaries, 2012), and never above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.session import cut_lineage, release, ship_library

# relative standard deviation of HyperLogLog++: 0.01 gives 16384 registers,
# 0.02 gives 4096 registers (Spark rounds up to a power of two)
PROFILE_RSD = 0.01
PER_ITEM_RSD = 0.02


def approx_log_profile(plays: DataFrame, rsd: float = PROFILE_RSD) -> DataFrame:
    """Estimated distinct users and items, exact number of plays."""
    return plays.agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.least(F.count(F.lit(1)), F.lit(1))).alias("num_users"),
        F.greatest(F.approx_count_distinct("item_id", rsd), F.least(F.count(F.lit(1)), F.lit(1))).alias("num_items"),
        F.count(F.lit(1)).alias("num_interactions"),
    )


def approx_item_listeners(plays: DataFrame, rsd: float = PER_ITEM_RSD) -> DataFrame:
    """Per item: estimated distinct listeners (at least 1) and exact plays."""
    return plays.groupBy("item_id").agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("num_users"),
        F.count(F.lit(1)).alias("num_plays"),
    )


def _reduce(summary: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (counters + 1)-th largest count, keep positives."""
    if len(summary) <= counters:
        return summary
    cut = summary.nlargest(counters + 1).iloc[-1]
    summary = summary - cut
    return summary[summary > 0]


def _summarize(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counts = batch["item_id"].value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), counters)
        out = pd.DataFrame({"item_id": summary.index.astype(object), "count": summary.to_numpy("int64"),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"item_id": [None], "count": [total], "is_total": [True]})],
                        ignore_index=True)
    return run


def heavy_hitters(plays: DataFrame, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Items with at least ``share`` of all plays: ``item_id, est_plays, share``.

    With ``counters = ceil(1 / error)`` every estimate is within ``error * N``
    below the truth, and items are reported when their estimate reaches
    ``(share - error) * N``: every item at ``share`` is reported and none below
    ``share - error`` is.  One pass over the plays; only the summaries
    (``counters`` rows per partition) are shuffled.
    """
    ship_library(plays.sparkSession)
    counters = math.ceil(1.0 / error)
    summaries = plays.select("item_id").mapInPandas(_summarize(counters),
                                                    "item_id string, count long, is_total boolean")
    summaries = cut_lineage(summaries)
    n = summaries.where("is_total").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    merged = cut_lineage(summaries.where(~F.col("is_total")).groupBy("item_id").agg(F.sum("count").alias("count")))
    release(summaries)
    # the (counters + 1)-th largest merged counter: a top-n of bounded size
    ranked = merged.orderBy(F.desc("count"), F.asc("item_id")).limit(counters + 1)
    stats = ranked.agg(F.count(F.lit(1)).alias("rows"), F.min("count").alias("low")).first()
    cut = stats["low"] if stats["rows"] > counters else 0
    est = merged.select("item_id", (F.col("count") - F.lit(cut)).alias("est_plays"))
    return est.where(F.lit(n > 0) & (F.col("est_plays") >= F.lit((share - error) * n))).select(
        "item_id", F.col("est_plays").cast("long").alias("est_plays"),
        (F.col("est_plays").cast("double") / F.lit(float(max(n, 1)))).alias("share"))

"""Data-quality and list-diversity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.operators.topk import FACTOR_TOPK_SQL

# plays stamped before this are treated as broken device clocks
EARLIEST_PLAUSIBLE = "2000-01-01 00:00:00"


def late_arrivals(log: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per month of arrival: plays, late plays, plays from the future and plays
    stamped before 2000, over every row of the raw log.

    A play is late when it arrives more than ``late_after_days`` after it was
    played, and from the future when it was played more than that after it
    arrived.  One aggregation, partial before the shuffle.
    """
    gap = F.make_dt_interval(F.lit(late_after_days))
    listened, inserted = F.col("listened_at"), F.col("inserted_at")
    ancient = listened < F.to_timestamp_ntz(F.lit(EARLIEST_PLAUSIBLE))
    return log.groupBy(F.to_date(F.date_trunc("month", inserted)).alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("num_plays"),
        F.count(F.when(~ancient & (listened < inserted - gap), True)).alias("late_plays"),
        F.count(F.when(listened > inserted + gap, True)).alias("future_plays"),
        F.count(F.when(ancient, True)).alias("ancient_plays"),
    )


def catalog_coverage(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``num_users, num_recommended, catalog_size, coverage`` of ranked lists
    ``user_id, rank, item_id`` against a catalog of ``item_id`` rows.

    The lists and the catalog are stacked and counted in one aggregation."""
    stacked = recs.select("user_id", "item_id", F.lit(None).cast("string").alias("catalog_item")).unionByName(
        catalog.select(F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("string").alias("item_id"),
                       F.col("item_id").alias("catalog_item")))
    counts = stacked.agg(F.count_distinct("user_id").alias("num_users"),
                         F.count_distinct("item_id").alias("num_recommended"),
                         F.count_distinct("catalog_item").alias("catalog_size"))
    return counts.select("num_users", "num_recommended", "catalog_size",
                         (F.col("num_recommended").cast("double") / F.col("catalog_size").cast("double"))
                         .alias("coverage"))


LATE_ARRIVALS_SQL = f"""
SELECT CAST(date_trunc('month', inserted_at) AS DATE) AS arrival_month, count(*) AS num_plays,
       count(*) FILTER (WHERE listened_at >= TIMESTAMP '{EARLIEST_PLAUSIBLE}'
                        AND listened_at < inserted_at - INTERVAL 1 DAY) AS late_plays,
       count(*) FILTER (WHERE listened_at > inserted_at + INTERVAL 1 DAY) AS future_plays,
       count(*) FILTER (WHERE listened_at < TIMESTAMP '{EARLIEST_PLAUSIBLE}') AS ancient_plays
FROM listens GROUP BY 1
"""

CATALOG_COVERAGE_SQL = f"""
WITH top AS ({FACTOR_TOPK_SQL})
SELECT count(DISTINCT user_id) AS num_users, count(DISTINCT item_id) AS num_recommended,
       (SELECT count(DISTINCT recording_msid) FROM item_factors) AS catalog_size,
       CAST(count(DISTINCT item_id) AS DOUBLE) / (SELECT count(DISTINCT recording_msid) FROM item_factors) AS coverage
FROM top
"""

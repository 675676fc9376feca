"""Replaying the logs month by month, to see how much of the past the popular chart should learn from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators import metrics
from feedrank.session import cut_lineage

WINDOWS = (1, 3, 6, 12)


def _month(column: str):
    """Months since year 0 of a time, without regard to time zones."""
    return F.year(column) * 12 + F.month(column) - 1


def past_charts(plays: DataFrame, months: DataFrame, windows: Sequence[int] = WINDOWS, beta: float = 10, k: int = 100) -> DataFrame:
    """The chart that each month would have begun with: ``month, window_months, rank, item_id``.

    A chart holds the ``k`` best items by plays / (listeners + ``beta``) among plays of the
    ``window_months`` months before, as far as they had arrived when the month began.

    A play counts towards up to ``max(windows)`` months.  So plays are dealt by item
    once, and all that they are multiplied for is added up where they are.  All
    windows of a month come from one pass.
    """
    dealt = plays.select("user_id", "item_id", _month("listened_at").alias("heard"), _month("inserted_at").alias("received")).repartition("item_id")
    counts = dealt.groupBy("user_id", "item_id", "heard", "received").agg(F.count("*").alias("n"))
    first = F.greatest(F.col("heard"), F.col("received")) + 1
    last = F.col("heard") + max(windows)
    learned = (counts.where(first <= last).withColumn("month", F.explode(F.sequence(first, last)))
               .join(F.broadcast(months), "month", "left_semi").withColumn("age", F.col("month") - F.col("heard")))
    by_user = learned.groupBy("month", "item_id", "user_id").agg(*[F.sum(F.when(F.col("age") <= w, F.col("n"))).alias(f"plays_{w}") for w in windows])
    by_item = by_user.groupBy("month", "item_id").agg(
        F.array(*[F.struct(F.lit(w).alias("window_months"), F.sum(f"plays_{w}").alias("plays"), F.count(f"plays_{w}").alias("users")) for w in windows]).alias("w"))
    scored = (by_item.select("month", "item_id", F.explode("w").alias("w")).where("w.plays is not null")
              .select("month", "w.window_months", "item_id", (F.col("w.plays") / (F.col("w.users") + F.lit(float(beta)))).alias("score")))
    place = Window.partitionBy("month", "window_months").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("month", "window_months", "rank", "item_id")


def chart_window_sweep(plays: DataFrame, windows: Sequence[int] = WINDOWS, beta: float = 10, k: int = 100) -> DataFrame:
    """How well charts learned from the last 1, 3, 6 or 12 months foretell a month's plays.

    ``month, window_months, num_users, map_at_k, precision_at_k, ndcg_at_k`` for every
    month with plays and a chart.  ``plays`` holds ``user_id, item_id, listened_at,
    inserted_at``.  Everyone who plays something in the month is served the chart;
    what they play counts whenever it arrives.
    """
    truth = cut_lineage(plays.select(_month("listened_at").alias("month"), "user_id", "item_id").distinct(), "monthly-plays")
    # a row for each calendar month of the log, and k rows for each window of it
    months = cut_lineage(truth.select("month").distinct(), "months")
    charts = cut_lineage(past_charts(plays, months, windows, beta, k), "past-charts")
    by = ["month", "window_months"]
    users = metrics.truth_sizes(truth, ["month"]).join(F.broadcast(charts.select(*by).distinct()), "month")
    hits = truth.join(F.broadcast(charts), ["month", "item_id"]).select(*by, "user_id", "rank")
    means = metrics.mean_metrics(metrics.per_user_metrics(users, hits, k, by), by)
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return means.withColumn("month", first_day)


CHART_WINDOW_SWEEP_SQL = """
WITH plays AS (
  SELECT user_id, recording_msid AS item_id, date_trunc('month', listened_at) AS heard, inserted_at
  FROM (FROM listens UNION ALL FROM listens_test)
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
    AND listened_at >= TIMESTAMP '2000-01-01' AND listened_at <= inserted_at + INTERVAL 24 HOUR
), truth AS (SELECT DISTINCT heard AS month, user_id, item_id FROM plays),
scores AS (
  SELECT m.month, w.w, p.item_id, count(*) / (count(DISTINCT p.user_id) + 10) AS score
  FROM (SELECT DISTINCT month FROM truth) m CROSS JOIN (SELECT unnest([1, 3, 6, 12]) AS w) w
  JOIN plays p ON p.heard < m.month AND p.heard >= m.month - to_months(CAST(w.w AS INTEGER)) AND p.inserted_at < m.month
  GROUP BY ALL
), charts AS (
  SELECT month, w, item_id, row_number() OVER (PARTITION BY month, w ORDER BY score DESC, item_id) AS rank FROM scores QUALIFY rank <= 100
), users AS (
  SELECT c.month, c.w, t.user_id, t.n FROM (SELECT DISTINCT month, w FROM charts) c
  JOIN (SELECT month, user_id, count(*) AS n FROM truth GROUP BY ALL) t ON t.month = c.month
), hits AS (
  SELECT c.month, c.w, t.user_id, c.rank, row_number() OVER (PARTITION BY c.month, c.w, t.user_id ORDER BY c.rank) AS c
  FROM charts c JOIN truth t ON t.month = c.month AND t.item_id = c.item_id
), ideal AS (SELECT r AS m, sum(1.0 / log2(r + 1)) OVER (ORDER BY r) AS idcg FROM range(1, 101) t(r)),
per_user AS (
  SELECT u.month, u.w, u.user_id, coalesce(sum(h.c / h.rank), 0) / least(u.n, 100) AS ap, count(h.rank) / 100 AS prec,
         coalesce(sum(1.0 / log2(h.rank + 1)), 0) / max(i.idcg) AS ndcg
  FROM users u LEFT JOIN hits h ON h.month = u.month AND h.w = u.w AND h.user_id = u.user_id JOIN ideal i ON i.m = least(u.n, 100)
  GROUP BY u.month, u.w, u.user_id, u.n
)
SELECT CAST(month AS DATE) AS month, w AS window_months, count(*) AS num_users, avg(ap) AS map_at_k, avg(prec) AS precision_at_k, avg(ndcg) AS ndcg_at_k
FROM per_user GROUP BY ALL
"""

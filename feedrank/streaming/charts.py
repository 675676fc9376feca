"""Weekly charts kept current as plays arrive, late ones included.

Two tables are stored.  ``plays`` has the counts of each batch by week, a
partition for each week and batch.  ``charts`` has a partition for each week with
its chart.  A batch writes its own counts and then rebuilds the charts of the
weeks it touches, from these weeks' counts only; a play that arrives weeks late
thus corrects the chart of its own week.  A replayed batch replaces what it
wrote before, so restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.session import path_exists
from feedrank.sources.listens import dated_plays
from feedrank.streaming.counts import run_batches
from feedrank.streaming.listens import read_listen_stream

PLAYS = "user_id long, item_id string, frequency long, week_start date, batch string"
CHART = "rank int, item_id string, num_users long, num_plays long, week_start date"


def monday(when: Column) -> Column:
    """The Monday of the week that a time lies in, without regard to time zones."""
    day = when.cast("date")
    return F.date_sub(day, F.weekday(day))


def _replace(rows: DataFrame, path: str, *by: str) -> None:
    """Write partitions in place of those that exist; large ones are split into several files and small ones not."""
    (rows.hint("rebalance", *by).write.partitionBy(*by).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def top_of_week(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` items of each week with the most listeners, then plays, then the smallest id."""
    items = (counts.groupBy("week_start", "item_id", "user_id").agg(F.sum("frequency").alias("frequency"))
             .groupBy("week_start", "item_id").agg(F.count("*").alias("num_users"), F.sum("frequency").alias("num_plays")))
    place = Window.partitionBy("week_start").orderBy(F.desc("num_users"), F.desc("num_plays"), "item_id")
    return (items.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("rank", "item_id", "num_users", "num_plays", "week_start"))


def add_batch(log: DataFrame, root: str, batch: str, k: int = 100) -> None:
    """Count one batch of the play log and rebuild the charts of its weeks."""
    spark = log.sparkSession
    counts = (dated_plays(log).groupBy("user_id", "item_id", monday(F.col("listened_at")).alias("week_start"))
              .agg(F.count("*").alias("frequency")))
    _replace(counts.withColumn("batch", F.lit(batch)), f"{root}/plays", "week_start", "batch")
    if not path_exists(spark, f"{root}/plays"):
        return
    stored = spark.read.schema(PLAYS).parquet(f"{root}/plays")
    # one value a calendar week; naming them lets the scan skip all other partitions
    weeks = [r[0] for r in stored.where(F.col("batch") == batch).select("week_start").distinct().collect()]
    if weeks:
        _replace(top_of_week(stored.where(F.col("week_start").isin(weeks)), k), f"{root}/charts", "week_start")


def stream_weekly_charts(spark: SparkSession, source: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True, k: int = 100):
    """Start (or resume) the stream that keeps the charts at ``root`` current; returns the query."""
    stream = read_listen_stream(spark, source, max_files_per_trigger)
    return run_batches(stream, lambda batch, number: add_batch(batch, root, str(number), k), checkpoint, available_now)


def read_charts(spark: SparkSession, root: str) -> DataFrame:
    """All stored charts with each item's rank a week earlier and its number of charts so far."""
    columns = ["week_start", "rank", "item_id", "num_users", "num_plays"]
    path = f"{root}/charts"
    charts = spark.read.schema(CHART).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CHART)
    of_item = Window.partitionBy("item_id").orderBy("week_start")
    week_before = F.lag("week_start").over(of_item) == F.date_sub("week_start", 7)
    return charts.select(*columns, F.when(week_before, F.lag("rank").over(of_item)).alias("previous_rank"),
                         F.row_number().over(of_item).cast("long").alias("weeks_on_chart"))


WEEKLY_CHARTS_SQL = """
WITH items AS (
  SELECT CAST(date_trunc('week', listened_at) AS DATE) AS week_start, recording_msid AS item_id,
         count(DISTINCT user_id) AS num_users, count(*) AS num_plays
  FROM listens
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
    AND listened_at >= TIMESTAMP '2000-01-01' AND listened_at <= inserted_at + INTERVAL 24 HOUR
  GROUP BY ALL
), charts AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY num_users DESC, num_plays DESC, item_id) AS INTEGER) AS rank
  FROM items QUALIFY rank <= 100
)
SELECT c.week_start, c.rank, c.item_id, c.num_users, c.num_plays, p.rank AS previous_rank,
       (SELECT count(*) FROM charts e WHERE e.item_id = c.item_id AND e.week_start <= c.week_start) AS weeks_on_chart
FROM charts c LEFT JOIN charts p ON p.item_id = c.item_id AND p.week_start = c.week_start - 7
"""

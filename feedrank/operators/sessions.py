"""Listening sessions: plays of one listener without a long pause between them.

A listener's plays are cut into weeks, and each week is sorted on its own, so the
heaviest listener is many tasks.  What crosses a week's border goes through a
small table with one row for each listener and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import cut_lineage


def with_sessions(plays: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Each play with its ``week`` and the ``session_start`` of its session.

    ``plays`` has ``user_id, item_id, listened_at, inserted_at`` without nulls.  A
    session begins with a play more than ``pause`` after the listener's one before.
    """
    week = F.floor(F.datediff("listened_at", F.lit("2000-01-03")) / 7)
    plays = plays.withColumn("week", week)
    of_user = Window.partitionBy("user_id").orderBy("week")
    weeks = plays.groupBy("user_id", "week").agg(F.max("listened_at").alias("last"))
    weeks = weeks.select("user_id", "week", F.lag("last").over(of_user).alias("earlier"))
    in_week = Window.partitionBy("user_id", "week").orderBy("listened_at")
    before = F.coalesce(F.lag("listened_at").over(in_week), "earlier")
    opens = before.isNull() | (F.col("listened_at") > before + F.expr(f"interval {pause}"))
    marked = cut_lineage(plays.join(weeks, ["user_id", "week"]).withColumn("opened", F.when(opens, F.col("listened_at")))
                         .withColumn("opened", F.max("opened").over(in_week)).drop("earlier"), "openings")
    going_on = F.last("opened", True).over(of_user.rowsBetween(Window.unboundedPreceding, -1))
    last = marked.groupBy("user_id", "week").agg(F.max("opened").alias("opened")).select("user_id", "week", going_on.alias("going_on"))
    return (marked.join(last, ["user_id", "week"])
            .select("user_id", "item_id", "listened_at", "inserted_at", "week", F.coalesce("opened", "going_on").alias("session_start")))


def listening_sessions(plays: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """``user_id, session_start, session_end, num_plays, num_items`` of every session."""
    items = with_sessions(plays, pause).groupBy("user_id", "session_start", "item_id").agg(
        F.max("listened_at").alias("last"), F.count("*").alias("n"))
    return items.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("num_plays"), F.count("*").alias("num_items"))


def next_items(plays: DataFrame, k: int = 100, pause: str = "30 minutes") -> DataFrame:
    """The ``k`` items that most listeners play right after each item: ``item_id, rank, next_id, num_users, num_times``.

    Only plays of one session follow each other.  An item after itself does not
    count, and nothing takes its place.
    """
    # not stored, since it is already dealt by listener and week, as all that follows needs it
    plays = with_sessions(plays, pause)
    order = F.struct("listened_at", "inserted_at", "item_id", "session_start")
    first = plays.groupBy("user_id", "week").agg(F.min(order).alias("first"))
    of_user = Window.partitionBy("user_id").orderBy("week")
    first = first.select("user_id", "week", F.lead("first").over(of_user).alias("later"))
    in_week = Window.partitionBy("user_id", "week").orderBy("listened_at", "inserted_at", "item_id")
    pairs = (plays.join(first, ["user_id", "week"]).withColumn("next", F.coalesce(F.lead(order).over(in_week), "later"))
             .where("next.session_start = session_start and next.item_id != item_id")
             .groupBy("item_id", F.col("next.item_id").alias("next_id"), "user_id").agg(F.count("*").alias("n"))
             .groupBy("item_id", "next_id").agg(F.count("*").alias("num_users"), F.sum("n").alias("num_times")))
    place = Window.partitionBy("item_id").orderBy(F.desc("num_users"), F.desc("num_times"), "next_id")
    return (pairs.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("item_id", "rank", "next_id", "num_users", "num_times"))


_SESSIONS_CTE = """plays AS (
  SELECT user_id, recording_msid AS item_id, listened_at, inserted_at FROM listens
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
    AND listened_at >= TIMESTAMP '2000-01-01' AND listened_at <= inserted_at + INTERVAL 24 HOUR
), gaps AS (
  SELECT *, coalesce(listened_at > lag(listened_at) OVER o + INTERVAL 30 MINUTE, true) AS opens
  FROM plays WINDOW o AS (PARTITION BY user_id ORDER BY listened_at, inserted_at, item_id)
), sessions AS (
  SELECT *, max(CASE WHEN opens THEN listened_at END) OVER (PARTITION BY user_id ORDER BY listened_at) AS session_start FROM gaps
)"""

LISTENING_SESSIONS_SQL = f"""WITH {_SESSIONS_CTE}
SELECT user_id, session_start, max(listened_at) AS session_end, count(*) AS num_plays, count(DISTINCT item_id) AS num_items
FROM sessions GROUP BY user_id, session_start"""

NEXT_RECORDINGS_SQL = f"""WITH {_SESSIONS_CTE}, steps AS (
  SELECT user_id, item_id, lead(item_id) OVER (PARTITION BY user_id, session_start ORDER BY listened_at, inserted_at, item_id) AS next_id
  FROM sessions
), pairs AS (
  SELECT item_id, next_id, count(DISTINCT user_id) AS num_users, count(*) AS num_times FROM steps WHERE next_id != item_id GROUP BY 1, 2
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY num_users DESC, num_times DESC, next_id) AS INTEGER) AS rank,
       next_id, num_users, num_times FROM pairs QUALIFY rank <= 100"""

"""Log profiles, play counts and the minimum-support filter.

Everything here is computed from play counts rather than raw plays: the first
aggregation collapses repeated plays map-side, and the support tests only need
one row per (user, item).  A user or item that holds a third of all plays is
harmless because every aggregation is partial (combined before the shuffle)
and the semi joins are handled by adaptive execution, which broadcasts a key
set whose measured size is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.session import cut_lineage, release


def play_counts(plays: DataFrame) -> DataFrame:
    """One row per (user, item) with ``frequency`` = number of plays."""
    return plays.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("frequency"))


def log_profile(plays: DataFrame) -> DataFrame:
    """Distinct users, distinct items and number of plays, as one row."""
    counts = play_counts(plays)
    return counts.agg(
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("item_id").alias("num_items"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("num_interactions"),
    )


def item_support(counts: DataFrame, more_than: int = 5) -> DataFrame:
    """Items with strictly more than ``more_than`` distinct users."""
    return (counts.groupBy("item_id").agg(F.count(F.lit(1)).alias("num_users"))
                  .where(F.col("num_users") > more_than))


def user_support(counts: DataFrame, more_than: int = 5) -> DataFrame:
    """Users with strictly more than ``more_than`` distinct items."""
    return (counts.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_items"))
                  .where(F.col("num_items") > more_than))


def supported_counts(counts: DataFrame, more_than: int = 5) -> DataFrame:
    """Play counts whose item and user both pass the thresholds, tested once.

    Both key sets come from the unfiltered counts, so a survivor can end with
    ``more_than`` or fewer partners (see :func:`iterated_support_filter`).
    """
    items = item_support(counts, more_than).select("item_id")
    users = user_support(counts, more_than).select("user_id")
    return counts.join(items, "item_id", "left_semi").join(users, "user_id", "left_semi") \
                 .select("user_id", "item_id", "frequency")


def support_filter(plays: DataFrame, more_than: int = 5) -> DataFrame:
    """Plays (repeats kept) whose item and user pass the thresholds, tested once."""
    counts = play_counts(plays)
    items = item_support(counts, more_than).select("item_id")
    users = user_support(counts, more_than).select("user_id")
    return plays.join(items, "item_id", "left_semi").join(users, "user_id", "left_semi") \
                .select("user_id", "item_id")


def iterated_support(counts: DataFrame, more_than: int = 5, max_rounds: int = 1000) -> tuple[DataFrame, int]:
    """The largest set of (user, item) pairs in which every item has more than
    ``more_than`` users and every user more than ``more_than`` items.

    Each round removes the pairs of failing users and items; removal never
    creates new failures' opposites, so the sequence shrinks to the unique
    fixed point (the (k+1)-core of the bipartite graph).  After the first round few
    fail, and leaving out these few takes no shuffle of all pairs.  Every round is
    checkpointed so the plan stays one round deep.  Returns the pairs and the
    number of rounds that removed something.  Each round's copy is removed
    once the next one is written.
    """
    current = cut_lineage(counts.where("user_id is not null and item_id is not null").select("user_id", "item_id", "frequency"))
    size = current.count()
    failing = lambda key: current.groupBy(key).count().where(F.col("count") <= more_than).select(key)
    rounds = 0
    while rounds < max_rounds:
        nxt = cut_lineage(supported_counts(current, more_than) if rounds == 0 else
                          current.join(failing("item_id"), "item_id", "left_anti").join(failing("user_id"), "user_id", "left_anti")
                          .select("user_id", "item_id", "frequency"))
        nxt_size = nxt.count()
        if nxt_size == size:
            release(nxt)
            return current, rounds
        release(current)
        rounds += 1
        current, size = nxt, nxt_size
    raise RuntimeError(f"support filter did not converge in {max_rounds} rounds")


def iterated_support_filter(plays: DataFrame, more_than: int = 5) -> tuple[DataFrame, int]:
    """Plays (repeats kept) of the pairs that survive :func:`iterated_support`."""
    pairs, rounds = iterated_support(play_counts(plays), more_than)
    # what survives is all that surviving items and users have in common, and these are far fewer than the pairs
    kept = plays.join(pairs.select("item_id").distinct(), "item_id", "left_semi").join(pairs.select("user_id").distinct(), "user_id", "left_semi")
    return kept.select("user_id", "item_id"), rounds


LOG_PROFILE_SQL = """
SELECT count(DISTINCT user_id) AS num_users,
       count(DISTINCT recording_msid) AS num_items,
       count(*) AS num_interactions
FROM {log}
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
"""

PLAY_COUNTS_SQL = """
SELECT user_id, recording_msid AS item_id, count(*) AS frequency
FROM listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY user_id, recording_msid
"""

ITEM_SUPPORT_SQL = """
SELECT recording_msid AS item_id, count(DISTINCT user_id) AS num_users
FROM listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY recording_msid
HAVING count(DISTINCT user_id) > 5
"""

USER_SUPPORT_SQL = """
SELECT user_id, count(DISTINCT recording_msid) AS num_items
FROM listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT recording_msid) > 5
"""

_SUPPORTED_PLAYS_CTE = """
WITH plays AS (
  SELECT user_id, recording_msid AS item_id FROM listens
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
), items AS (
  SELECT item_id FROM plays GROUP BY item_id HAVING count(DISTINCT user_id) > 5
), users AS (
  SELECT user_id FROM plays GROUP BY user_id HAVING count(DISTINCT item_id) > 5
), kept AS (
  SELECT p.user_id, p.item_id FROM plays p
  JOIN items i ON p.item_id = i.item_id
  JOIN users u ON p.user_id = u.user_id
)
"""

SUPPORT_FILTER_SQL = _SUPPORTED_PLAYS_CTE + "SELECT user_id, item_id FROM kept"

FILTERED_PROFILE_SQL = _SUPPORTED_PLAYS_CTE + """
SELECT count(DISTINCT user_id) AS num_users, count(DISTINCT item_id) AS num_items,
       count(*) AS num_interactions
FROM kept
"""

FILTERED_PLAY_COUNTS_SQL = _SUPPORTED_PLAYS_CTE + """
SELECT user_id, item_id, count(*) AS frequency FROM kept GROUP BY user_id, item_id
"""

SCAN_INTERACTIONS_SQL = """
SELECT user_id, recording_msid AS item_id FROM listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
"""

DISTINCT_USERS_SQL = """
SELECT DISTINCT user_id FROM listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
"""

"""Play counts per canonical recording.

The same recording can be submitted under several texts, each with an id of its
own.  The catalog names the canonical recording of many of them; plays of the
others stay with the submitted id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_counts(counts: DataFrame, tracks: DataFrame) -> DataFrame:
    """``user_id, item_id, canonical, frequency`` from play counts and the catalog.

    Plays are counted before the join, so a hit adds one row a listener to it.
    Should the catalog repeat an id, its smallest canonical id counts, and no
    play is multiplied.
    """
    named = (tracks.where("recording_mbid is not null").groupBy(F.col("recording_msid").alias("item_id"))
             .agg(F.min("recording_mbid").alias("mbid")))
    return (counts.join(named, "item_id", "left")
            .groupBy("user_id", F.coalesce("mbid", "item_id").alias("item_id"), F.col("mbid").isNotNull().alias("canonical"))
            .agg(F.sum("frequency").alias("frequency")))


CANONICAL_COUNTS_SQL = """
WITH named AS (
  SELECT recording_msid, min(recording_mbid) AS mbid FROM tracks WHERE recording_mbid IS NOT NULL GROUP BY recording_msid
)
SELECT l.user_id, coalesce(n.mbid, l.recording_msid) AS item_id, n.mbid IS NOT NULL AS canonical, count(*) AS frequency
FROM listens l LEFT JOIN named n ON l.recording_msid = n.recording_msid
WHERE l.user_id IS NOT NULL AND l.recording_msid IS NOT NULL
GROUP BY 1, 2, 3
"""

"""When a listener last heard an artist before a play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """A name in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def last_artist_play(plays: DataFrame, earlier: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every row of ``plays`` with the same listener's last play of the artist before it.

    ``plays`` and ``earlier`` have ``user_id, item_id, listened_at``; plays of both
    count as earlier ones.  Returns ``user_id, item_id, listened_at, last_at,
    last_item_id``; of several items played at that time, the smallest id.  Plays
    at the same time are no match.  Items that the catalog lacks have no artist.

    Plays are first reduced to one row for each listener, artist and time.  In
    these rows the last earlier play is the row before.
    """
    artists = tracks.select(F.col("recording_msid").alias("item_id"), plain_name(F.col("artist_name")).alias("artist"))
    named = plays.select("user_id", "item_id", "listened_at").join(artists, "item_id", "left")
    every = named.where("artist is not null").unionByName(earlier.select("user_id", "item_id", "listened_at").join(artists, "item_id"))
    times = every.groupBy("user_id", "artist", "listened_at").agg(F.min("item_id").alias("first"))
    before = Window.partitionBy("user_id", "artist").orderBy("listened_at")
    found = times.select("user_id", "artist", "listened_at", F.lag("listened_at").over(before).alias("last_at"),
                         F.lag("first").over(before).alias("last_item_id"))
    return (named.join(found, ["user_id", "artist", "listened_at"], "left")
            .select("user_id", "item_id", "listened_at", "last_at", "last_item_id"))


LAST_ARTIST_PLAY_SQL = r"""
WITH both_logs AS (SELECT *, false AS test FROM listens UNION ALL SELECT *, true FROM listens_test),
plays AS (
  SELECT l.user_id, l.recording_msid AS item_id, l.listened_at, l.test,
         trim(regexp_replace(lower(t.artist_name), '\s+', ' ', 'g')) AS artist
  FROM both_logs l LEFT JOIN tracks t USING (recording_msid)
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
    AND listened_at >= TIMESTAMP '2000-01-01' AND listened_at <= inserted_at + INTERVAL 24 HOUR
),
times AS (SELECT user_id, artist, listened_at AS last_at, min(item_id) AS last_item_id FROM plays WHERE artist IS NOT NULL GROUP BY ALL)
SELECT p.user_id, p.item_id, p.listened_at, t.last_at, t.last_item_id
FROM (SELECT * FROM plays WHERE test) p ASOF LEFT JOIN times t
  ON p.user_id = t.user_id AND p.artist = t.artist AND p.listened_at > t.last_at
"""

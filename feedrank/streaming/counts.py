"""Play counts kept current as plays arrive in batches.

The stored table has one Parquet partition a batch with the play counts of that
batch alone, so a batch costs work in proportion to its own size.  Storing a
batch again replaces its partition: Structured Streaming replays an unfinished
batch with the same number and data after a restart, and no play is lost or
counted twice.  Readers add the partitions up.

Per-item plays and distinct listeners are derived from the pair counts: a
listener counts once per item however many plays, and a user's state never
has to be held per item in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators.support import play_counts
from feedrank.session import path_exists
from feedrank.streaming.listens import keys_present, read_listen_stream

COUNTS = "user_id long, item_id string, frequency long"


def store_batch(counts: DataFrame, root: str, batch: str) -> None:
    """Store ``user_id, item_id, frequency`` as one batch of the table at ``root``, in place of any earlier version of it."""
    (counts.select("user_id", "item_id", "frequency", F.lit(batch).alias("batch"))
     .write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, item_id, frequency`` over all batches stored at ``root``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], COUNTS)
    return (spark.read.schema(f"{COUNTS}, batch string").parquet(root)
            .groupBy("user_id", "item_id").agg(F.sum("frequency").alias("frequency")))


def stream_play_counts(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream that counts plays into the table at ``root``; returns the query."""
    stream = read_listen_stream(spark, source, max_files_per_trigger)
    plays = stream.where(keys_present()).select("user_id", F.col("recording_msid").alias("item_id"))
    return run_batches(plays, lambda batch, number: store_batch(play_counts(batch), root, str(number)), checkpoint, available_now)


def run_batches(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    """Hand every micro-batch to ``handle(batch, number)``; with ``available_now``, until all present data is consumed."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def item_listeners(counts: DataFrame) -> DataFrame:
    """``item_id, num_plays, num_users`` from pair counts."""
    return counts.groupBy("item_id").agg(
        F.sum("frequency").cast("long").alias("num_plays"),
        F.count(F.lit(1)).alias("num_users"),
    )


STREAM_ITEM_LISTENERS_SQL = """
SELECT recording_msid AS item_id, count(*) AS num_plays, count(DISTINCT user_id) AS num_users
FROM listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY recording_msid
"""

MERGED_PLAY_COUNTS_SQL = """
SELECT user_id, recording_msid AS item_id, count(*) AS frequency
FROM (SELECT user_id, recording_msid FROM listens UNION ALL SELECT user_id, recording_msid FROM listens_test)
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY user_id, recording_msid
"""

"""Streaming ingestion of play logs.

The log is read as a file stream with the declared schema.  Valid plays go to
a clean table and rows with a missing user or recording to a quarantine
table, each through Spark's file sink, whose commit log makes every
micro-batch land exactly once: a restarted query resumes from its checkpoint
and neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.session import path_exists
from feedrank.sources.listens import LISTEN_SCHEMA, check_key_columns

def keys_present():
    """True for rows whose user and recording are both present."""
    return F.col("user_id").isNotNull() & F.col("recording_msid").isNotNull()


def read_listen_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder of Parquet log files, or over one file.

    New files dropped into the folder are picked up by later triggers.
    """
    reader = spark.readStream.schema(LISTEN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    check_key_columns(spark.read.parquet(path).schema, path)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def clean_plays(stream: DataFrame) -> DataFrame:
    return stream.where(keys_present()).select(
        "user_id", F.col("recording_msid").alias("item_id"), "listened_at", "inserted_at")


def quarantined(stream: DataFrame) -> DataFrame:
    return stream.where(~keys_present())


@dataclass
class IngestPaths:
    clean: str
    quarantine: str
    checkpoints: str


def ingest_listens(spark: SparkSession, source: str, paths: IngestPaths,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the two sink queries and, with ``available_now``,
    run them until everything present has been ingested.  Returns the queries."""
    stream = read_listen_stream(spark, source, max_files_per_trigger)
    queries = []
    for name, frame, out in (("clean", clean_plays(stream), paths.clean),
                             ("quarantine", quarantined(stream), paths.quarantine)):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoints}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(out))
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def read_clean(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rows committed to the clean table (through the sink's commit log)."""
    schema = "user_id long, item_id string, listened_at timestamp_ntz, inserted_at timestamp_ntz"
    if not path_exists(spark, paths.clean):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths.clean)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    if not path_exists(spark, paths.quarantine):
        return spark.createDataFrame([], LISTEN_SCHEMA)
    return spark.read.schema(LISTEN_SCHEMA).parquet(paths.quarantine)


CLEAN_PLAYS_SQL = """
SELECT user_id, recording_msid AS item_id, listened_at, inserted_at FROM listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
"""

"""The standard table layout: one Parquet table per name below a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedrank.session import path_exists
from feedrank.sources.listens import read_listens

LISTENS = "listens"
LISTENS_TEST = "listens_test"
TRACKS = "tracks"
USER_FACTORS = "user_factors"
ITEM_FACTORS = "item_factors"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def listen_variants(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """``'all'`` is the full training log; ``'small'`` exists only if a smaller copy does."""
    variants = {"all": table_path(data_dir, LISTENS)}
    small = table_path(data_dir, "listens_small")
    if path_exists(spark, small):
        variants["small"] = small
    return variants


def read_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listens(spark, table_path(data_dir, LISTENS))


def read_test_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listens(spark, table_path(data_dir, LISTENS_TEST))


TRACK_SCHEMA = T.StructType([
    T.StructField("recording_msid", T.StringType(), False),
    T.StructField("artist_name", T.StringType(), True),
    T.StructField("track_name", T.StringType(), True),
    T.StructField("release_name", T.StringType(), True),
    T.StructField("recording_mbid", T.StringType(), True),
])


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TRACK_SCHEMA).parquet(table_path(data_dir, TRACKS))

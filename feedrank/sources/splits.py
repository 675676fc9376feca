"""The stored split table: play counts of train, validation and test in one table.

The table is partitioned by ``split`` on disk, so reading one split prunes the
others at the file listing, and writing uses dynamic partition overwrite: a
split that is written again replaces only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLITS = ("train", "validation", "test")

SPLIT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("frequency", T.LongType(), True),
    T.StructField("split", T.StringType(), True),
])


def write_splits(counts: DataFrame, root: str) -> None:
    """Store ``user_id, item_id, frequency, split`` rows below ``root``.

    Only the splits present in ``counts`` are replaced; the others stay.
    """
    (counts.select("user_id", "item_id", "frequency", "split")
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy("split")
           .parquet(root))


def read_split_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole stored table, ``split, user_id, item_id, frequency``."""
    df = spark.read.schema(SPLIT_SCHEMA).parquet(root)
    return df.select("split", "user_id", "item_id", "frequency")


def scan_splits(spark: SparkSession, root: str, split: str) -> DataFrame:
    """Rows of one named split; the partition filter prunes the other folders."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
    return (spark.read.schema(SPLIT_SCHEMA).parquet(root)
                 .where(F.col("split") == split)
                 .select("user_id", "item_id", "frequency"))

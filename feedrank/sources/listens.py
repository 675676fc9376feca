"""Reading play logs.

A play log has one row per play: ``user_id bigint``, ``recording_msid string``
and two timestamps.  Repeated rows are separate plays.  Rows whose user or
recording is missing cannot be attributed and are dropped at the scan (or set
aside by the streaming ingest).  Ids are kept exactly as stored: no trimming,
case folding or Unicode normalization.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTEN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("recording_msid", T.StringType(), True),
    T.StructField("listened_at", T.TimestampNTZType(), True),
    T.StructField("inserted_at", T.TimestampNTZType(), True),
])

KEY_TYPES = {"user_id": T.LongType(), "recording_msid": T.StringType()}

VARIANTS = ("small", "all")


def check_key_columns(schema: T.StructType, path: str, required: Mapping[str, T.DataType] = KEY_TYPES) -> None:
    """Fail when a key column is missing or has another type."""
    fields = {f.name: f.dataType for f in schema.fields}
    for name, dtype in required.items():
        if name not in fields:
            raise ValueError(f"{path}: column {name!r} is missing")
        if fields[name] != dtype:
            raise ValueError(f"{path}: column {name!r} is {fields[name].simpleString()}, expected {dtype.simpleString()}")


def read_listens(spark: SparkSession, path: str) -> DataFrame:
    """The raw log with its declared schema, after checking the stored key types.

    The footer check is metadata only; the scan then uses the declared schema,
    so nothing is inferred and unused columns are pruned by Catalyst.
    """
    check_key_columns(spark.read.parquet(path).schema, path)
    return spark.read.schema(LISTEN_SCHEMA).parquet(path)


def plays(log: DataFrame) -> DataFrame:
    """Attributable plays: ``user_id, item_id`` with both keys present; repeats kept."""
    return (log.where(F.col("user_id").isNotNull() & F.col("recording_msid").isNotNull())
               .select("user_id", F.col("recording_msid").alias("item_id")))


def dated_plays(log: DataFrame, since: str = "2000-01-01", ahead: str = "24 hours") -> DataFrame:
    """Plays whose time can be trusted: ``user_id, item_id, listened_at, inserted_at``; repeats kept.

    Plays dated before ``since``, or later than ``ahead`` after they were
    received, come from a device with a broken clock.
    """
    trusted = F.expr(f"listened_at >= timestamp_ntz'{since}' and listened_at <= inserted_at + interval {ahead}")
    return (log.where(F.col("user_id").isNotNull() & F.col("recording_msid").isNotNull() & trusted)
               .select("user_id", F.col("recording_msid").alias("item_id"), "listened_at", "inserted_at"))


def scan_interactions(spark: SparkSession, variants: Mapping[str, str], variant: str = "all") -> DataFrame:
    """Plays of the training log named by ``variant`` (``'small'`` or ``'all'``).

    ``variants`` maps variant names to paths.  An unknown name, or one with no
    path, is an error rather than a silent fallback to another size.
    """
    if variant not in VARIANTS:
        raise ValueError(f"invalid dataset size {variant!r}; expected one of {VARIANTS}")
    if variant not in variants:
        raise ValueError(f"no path configured for dataset size {variant!r}")
    return plays(read_listens(spark, variants[variant]))

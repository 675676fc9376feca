"""Reproducible user samples and per-pair train / validation splits.

Every draw is :func:`feedrank.functions.hashing.unit_hash` of the key, so a
sample is a filter that needs no shuffle, no driver round trip and no join,
and it gives the same rows on any cluster layout.  Each draw has its own salt:
reusing one salt for a second sample would keep every user of the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions.hashing import unit_hash, unit_hash_sql

USER_SALT = "user"
MODEL_SALT = "model"
SPLIT_SALT = "split"


def in_user_sample(fraction: float = 0.5, seed: int = 42, salt: str = USER_SALT) -> Column:
    """True for rows whose ``user_id`` falls in the sample."""
    return unit_hash(seed, salt, "user_id") < F.lit(float(fraction))


def sample_users(counts: DataFrame, fraction: float = 0.5, seed: int = 42, salt: str = USER_SALT) -> DataFrame:
    """The distinct users of ``counts`` that fall in the sample."""
    return counts.where(in_user_sample(fraction, seed, salt)).select("user_id").distinct()


def sample_users_exact(counts: DataFrame, fraction: float = 0.5, seed: int = 42, salt: str = USER_SALT) -> DataFrame:
    """Exactly ``round(n * fraction)`` of the ``n`` distinct users: those with the
    smallest draws (ties by user id).

    The users are numbered in draw order by the distributed dense numbering,
    so no user list passes through the driver; only the count does.
    """
    from feedrank.operators.dictionary import dense_number

    users = counts.select("user_id").distinct()
    n = users.count()
    keep = int(round(n * fraction))
    draws = users.select(F.struct(unit_hash(seed, salt, "user_id").alias("draw"), "user_id").alias("key"))
    numbered = dense_number(draws, "key", "pos")
    return numbered.where(F.col("pos") <= keep).select(F.col("key.user_id").alias("user_id"))


def restrict_to_sample(counts: DataFrame, fraction: float = 0.5, seed: int = 42, salt: str = USER_SALT) -> DataFrame:
    """Rows of ``counts`` whose user is in the sample (a filter, not a join)."""
    return counts.where(in_user_sample(fraction, seed, salt))


def restrict_to_users(table: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``table`` whose user is in ``users`` (a semi join)."""
    return table.join(users.select("user_id"), "user_id", "left_semi")


def train_draw(fraction: float = 0.8, seed: int = 42) -> Column:
    """True for (user, item) rows that go to train."""
    return unit_hash(seed, SPLIT_SALT, "user_id", "item_id") < F.lit(float(fraction))


def assign_split(counts: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' or 'validation', drawn per (user, item)."""
    return counts.withColumn("split", F.when(train_draw(fraction, seed), F.lit("train")).otherwise(F.lit("validation")))


def split_train(counts: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    return counts.where(train_draw(fraction, seed))


def split_validation(counts: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """The rows that :func:`split_train` does not take: the negated predicate,
    so no anti join or de-duplication is needed."""
    return counts.where(~train_draw(fraction, seed))


def subtract_rows(counts: DataFrame, train: DataFrame) -> DataFrame:
    """Rows of ``counts`` not in an arbitrary ``train`` table (``EXCEPT DISTINCT``)."""
    return counts.subtract(train.select(*counts.columns))


USER_DRAW_SQL = unit_hash_sql(42, USER_SALT, "user_id")
MODEL_DRAW_SQL = unit_hash_sql(42, MODEL_SALT, "user_id")
SPLIT_DRAW_SQL = unit_hash_sql(42, SPLIT_SALT, "user_id", "item_id")

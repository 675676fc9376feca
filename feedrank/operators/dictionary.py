"""Dense numbering of ids, shared by every split.

``dense_rank().over(Window.orderBy(key))`` has no partition, so Spark moves
every key to a single task.  Here the distinct keys are range-partitioned and
sorted by a global ``orderBy``; each key is tagged with its partition and its
position inside it, and the tagged keys are materialized once in the shared
checkpoint folder (range bounds are sampled, so a recomputation could cut
elsewhere).  A key's number is its position plus the sizes of all earlier
partitions; only one row per partition reaches the prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import cut_lineage


def _number_sorted(keys: DataFrame, order: list[str], group: str | None, base: int) -> DataFrame:
    """Number the distinct rows of ``keys`` in ``order``, restarting per ``group``."""
    ordered = keys.distinct().orderBy(*order)
    tagged = cut_lineage(ordered.select(
        *keys.columns,
        F.spark_partition_id().alias("_part"),
        # within a partition the id counts rows in sorted order from part << 33
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
    ), "dictionary")
    groups = [group] if group else []
    # rows per (group, partition), and where each group starts inside each partition
    sizes = tagged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per group and partition of the sorted keys
    offsets = sizes.select(*groups, "_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), [*groups, "_part"]).select(
        *keys.columns, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(base)).alias("_idx"))


def dense_number(keys: DataFrame, key: str, out: str, base: int = 1) -> DataFrame:
    """``key, out`` with ``out`` = ``base`` + number of distinct smaller keys.

    Strings compare by their UTF-8 bytes, numbers numerically.  Null keys are
    not numbered.
    """
    numbered = _number_sorted(keys.select(key).where(F.col(key).isNotNull()), [key], None, base)
    return numbered.select(key, F.col("_idx").cast("int").alias(out))


def encode_both(table: DataFrame, base: int = 1) -> tuple[DataFrame, DataFrame]:
    """User and item dictionaries of ``table`` from one sort of both key sets.

    Items sort first (by bytes), then users (numerically); numbering restarts
    for each kind, so the result equals two separate :func:`dense_number` calls.
    """
    keys = table.where(F.col("user_id").isNotNull()).select(
        F.lit("user").alias("kind"), F.col("user_id"), F.lit(None).cast("string").alias("item_id")
    ).unionByName(table.where(F.col("item_id").isNotNull()).select(
        F.lit("item").alias("kind"), F.lit(None).cast("long").alias("user_id"), F.col("item_id")))
    numbered = _number_sorted(keys, ["kind", "item_id", "user_id"], "kind", base)
    users = numbered.where(F.col("kind") == "user").select("user_id", F.col("_idx").cast("int").alias("user_idx"))
    items = numbered.where(F.col("kind") == "item").select("item_id", F.col("_idx").cast("int").alias("item_idx"))
    return users, items


def encode_item_ids(*tables: DataFrame, base: int = 1) -> DataFrame:
    """One ``item_id, item_idx`` dictionary over all given tables."""
    keys = tables[0].select("item_id")
    for t in tables[1:]:
        keys = keys.unionByName(t.select("item_id"))
    return dense_number(keys, "item_id", "item_idx", base)


def encode_user_ids(*tables: DataFrame, base: int = 1) -> DataFrame:
    """One ``user_id, user_idx`` dictionary; indices fit 32 bits whatever the ids."""
    keys = tables[0].select("user_id")
    for t in tables[1:]:
        keys = keys.unionByName(t.select("user_id"))
    return dense_number(keys, "user_id", "user_idx", base)


def id_universe(users: DataFrame, items: DataFrame) -> DataFrame:
    """``kind, id, idx``: 0-based matrix indices from 1-based user and item dictionaries."""
    return users.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"),
                        (F.col("user_idx") - 1).cast("int").alias("idx")).unionByName(
        items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"),
                     (F.col("item_idx") - 1).cast("int").alias("idx")))


def encode(table: DataFrame, users: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
    """Add ``user_idx`` and/or ``item_idx`` by joining the dictionaries.

    Adaptive execution broadcasts a dictionary whose measured size is small and
    keeps a sort-merge join for a large one.
    """
    out = table
    if items is not None:
        out = out.join(items.select("item_id", "item_idx"), "item_id")
    if users is not None:
        out = out.join(users.select("user_id", "user_idx"), "user_id")
    return out


def interaction_matrix(counts: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Coordinate form ``user_idx, item_idx, weight`` on 0-based indices, weight = frequency."""
    enc = encode(counts, users, items)
    return enc.select((F.col("user_idx") - 1).cast("int").alias("user_idx"),
                      (F.col("item_idx") - 1).cast("int").alias("item_idx"),
                      F.col("frequency").cast("double").alias("weight"))


def decode_items(table: DataFrame, items: DataFrame) -> DataFrame:
    """Replace ``item_idx`` by the original ``item_id``."""
    return table.join(items.select("item_id", "item_idx"), "item_idx").drop("item_idx")


def decode_users(table: DataFrame, users: DataFrame) -> DataFrame:
    return table.join(users.select("user_id", "user_idx"), "user_idx").drop("user_idx")

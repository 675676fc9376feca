"""Preparation jobs: from raw logs to the stored train / validation / test table.

``prepare_counts`` is one plan: scan → play counts → one-pass support filter →
user sample → per-pair split.  The sample and the split are hash predicates,
so the only shuffles are the play-count aggregation and the two semi joins of
the support filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from feedrank.operators import support
from feedrank.operators.sampling import MODEL_DRAW_SQL, SPLIT_DRAW_SQL, USER_DRAW_SQL, assign_split, restrict_to_sample
from feedrank.session import cut_lineage, release
from feedrank.sources.listens import plays as attributable_plays
from feedrank.sources.splits import read_split_table, scan_splits, write_splits


def pair_counts(plays: DataFrame, materialize: bool = False) -> DataFrame:
    """Play counts; with ``materialize`` they are written once to the shared
    checkpoint folder, so the support tests and the filtered rows all read the
    one aggregation instead of each re-scanning and re-shuffling the log."""
    counts = support.play_counts(plays)
    return cut_lineage(counts) if materialize else counts


def filtered_counts(plays: DataFrame, more_than: int = 5, materialize: bool = False) -> DataFrame:
    """Play counts after the one-pass support filter."""
    return support.supported_counts(pair_counts(plays, materialize), more_than)


def sampled_counts(plays: DataFrame, more_than: int = 5, fraction: float = 0.5, seed: int = 42,
                   materialize: bool = False) -> DataFrame:
    """Filtered play counts of the sampled half of the users."""
    return restrict_to_sample(filtered_counts(plays, more_than, materialize), fraction, seed)


def prepare_counts(plays: DataFrame, more_than: int = 5, user_fraction: float = 0.5,
                   train_fraction: float = 0.8, seed: int = 42, materialize: bool = False) -> DataFrame:
    """``user_id, item_id, frequency, split`` for the sampled users.

    With ``materialize`` the play counts and the resulting split table are each
    computed once and checkpointed; use it whenever the splits feed more than
    one branch of a job.
    """
    rows = assign_split(sampled_counts(plays, more_than, user_fraction, seed, materialize), train_fraction, seed) \
        .select("user_id", "item_id", "frequency", "split")
    return cut_lineage(rows) if materialize else rows


def test_counts(test_plays: DataFrame) -> DataFrame:
    """Play counts of the test log, with no support filter and no sampling."""
    return support.play_counts(test_plays).withColumn("split", F.lit("test")) \
                  .select("user_id", "item_id", "frequency", "split")


def split_sizes(splits: DataFrame) -> DataFrame:
    return splits.groupBy("split").agg(F.count(F.lit(1)).alias("num_rows"))


def user_item_counts(splits: DataFrame) -> DataFrame:
    """Items per (split, user); users absent from a split get no row.  A split
    table holds one row per (split, user, item), so rows are distinct items."""
    return splits.groupBy("split", "user_id").agg(F.count(F.lit(1)).alias("num_items"))


def split_audit(splits: DataFrame) -> DataFrame:
    """Per-user train and validation item counts, for users present in both.

    One aggregation over the split table (one row per split, user and item)
    instead of two aggregations and a join.
    """
    per_user = splits.where(F.col("split").isin("train", "validation")).groupBy("user_id").agg(
        F.count(F.when(F.col("split") == "train", True)).alias("train_count"),
        F.count(F.when(F.col("split") == "validation", True)).alias("val_count"),
    )
    return (per_user.where((F.col("train_count") > 0) & (F.col("val_count") > 0))
                    .withColumn("total_count", F.col("train_count") + F.col("val_count")))


def most_active_users(audit: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the largest total, ties to the smaller id; a top-n
    (TakeOrderedAndProject), not a full sort.  The numbering window sees only
    those ``n`` rows."""
    top = audit.orderBy(F.desc("total_count"), F.asc("user_id")).limit(n)
    order = Window.orderBy(F.desc("total_count"), F.asc("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"),
        "user_id", "train_count", "val_count", "total_count",
    )


@dataclass
class PreparedSplits:
    """What the preparation job produced and measured."""

    root: str
    profile_before: Row
    profile_after: Row
    sizes: dict
    audit: DataFrame
    splits: DataFrame


def prepare_splits_job(log: DataFrame, root: str, more_than: int = 5, user_fraction: float = 0.5,
                       train_fraction: float = 0.8, seed: int = 42) -> PreparedSplits:
    """Profile, filter, count, sample, split, store train and validation, audit.

    ``log`` is the raw log as read by :func:`feedrank.sources.listens.read_listens`.
    Train and validation are written to the split table at ``root``; a stored
    test split is left as it is.  The audit tables are computed from the stored
    table, so the split is drawn once.
    """
    plays = attributable_plays(log)
    counts = pair_counts(plays, materialize=True)
    before = counts.agg(
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("item_id").alias("num_items"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("num_interactions"),
    ).first()
    kept = cut_lineage(support.supported_counts(counts, more_than), "supported")
    release(counts)
    after = kept.agg(
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("item_id").alias("num_items"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("num_interactions"),
    ).first()
    rows = assign_split(restrict_to_sample(kept, user_fraction, seed), train_fraction, seed)
    write_splits(rows, root)
    release(kept)
    stored = read_split_table(log.sparkSession, root).where(F.col("split").isin("train", "validation"))
    sizes = {r["split"]: r["num_rows"] for r in split_sizes(stored).collect()}
    return PreparedSplits(root, before, after, sizes, split_audit(stored), stored)


def prepare_test_job(test_log: DataFrame, root: str) -> tuple[Row, DataFrame]:
    """Profile the test log and store its play counts as the ``test`` split."""
    plays = attributable_plays(test_log)
    profile = support.log_profile(plays).first()
    write_splits(test_counts(plays), root)
    stored = scan_splits(test_log.sparkSession, root, "test").withColumn("split", F.lit("test"))
    return profile, stored


# --- the same results as DuckDB SQL over the raw ``listens`` / ``listens_test`` tables

PREPARED_SPLITS_CTE = f"""
plays AS (
  SELECT user_id, recording_msid AS item_id FROM listens
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
), pairs AS (
  SELECT user_id, item_id, count(*) AS frequency FROM plays GROUP BY user_id, item_id
), ok_items AS (
  SELECT item_id FROM pairs GROUP BY item_id HAVING count(*) > 5
), ok_users AS (
  SELECT user_id FROM pairs GROUP BY user_id HAVING count(*) > 5
), kept AS (
  SELECT p.user_id, p.item_id, p.frequency FROM pairs p
  JOIN ok_items i ON p.item_id = i.item_id JOIN ok_users u ON p.user_id = u.user_id
), sampled AS (
  SELECT * FROM kept WHERE {USER_DRAW_SQL} < 0.5
), splits AS (
  SELECT user_id, item_id, frequency,
         CASE WHEN {SPLIT_DRAW_SQL} < 0.8 THEN 'train' ELSE 'validation' END AS split
  FROM sampled
), test_split AS (
  SELECT user_id, recording_msid AS item_id, count(*) AS frequency, 'test' AS split FROM listens_test
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
  GROUP BY user_id, recording_msid
)"""

PREPARED_SPLITS_SQL = f"WITH {PREPARED_SPLITS_CTE} SELECT user_id, item_id, frequency, split FROM splits"

SAMPLE_USERS_SQL = f"WITH {PREPARED_SPLITS_CTE} SELECT DISTINCT user_id FROM kept WHERE {USER_DRAW_SQL} < 0.5"

SAMPLED_PLAY_COUNTS_SQL = f"WITH {PREPARED_SPLITS_CTE} SELECT user_id, item_id, frequency FROM sampled"

SPLIT_TRAIN_SQL = f"WITH {PREPARED_SPLITS_CTE} SELECT user_id, item_id, frequency FROM splits WHERE split = 'train'"

SPLIT_VALIDATION_SQL = (f"WITH {PREPARED_SPLITS_CTE} "
                        "SELECT user_id, item_id, frequency FROM splits WHERE split = 'validation'")

SPLIT_SIZES_SQL = f"WITH {PREPARED_SPLITS_CTE} SELECT split, count(*) AS num_rows FROM splits GROUP BY split"

USER_ITEM_COUNTS_SQL = (f"WITH {PREPARED_SPLITS_CTE} SELECT split, user_id, count(DISTINCT item_id) AS num_items "
                        "FROM splits GROUP BY split, user_id")

SPLIT_AUDIT_CTE = f"""{PREPARED_SPLITS_CTE}, tc AS (
  SELECT user_id, count(DISTINCT item_id) AS train_count FROM splits WHERE split = 'train' GROUP BY user_id
), vc AS (
  SELECT user_id, count(DISTINCT item_id) AS val_count FROM splits WHERE split = 'validation' GROUP BY user_id
), audit AS (
  SELECT tc.user_id, train_count, val_count, train_count + val_count AS total_count
  FROM tc JOIN vc ON tc.user_id = vc.user_id
)"""

SPLIT_AUDIT_SQL = f"WITH {SPLIT_AUDIT_CTE} SELECT * FROM audit"

MOST_ACTIVE_USERS_SQL = f"""WITH {SPLIT_AUDIT_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_count DESC, user_id) AS INTEGER) AS position,
       user_id, train_count, val_count, total_count
FROM audit ORDER BY total_count DESC, user_id LIMIT 20"""

PREPARE_TEST_SQL = f"WITH {PREPARED_SPLITS_CTE} SELECT user_id, item_id, frequency, split FROM test_split"

WRITE_SPLITS_SQL = f"""WITH {PREPARED_SPLITS_CTE}
SELECT split, user_id, item_id, frequency FROM splits
UNION ALL SELECT split, user_id, item_id, frequency FROM test_split"""

SCAN_TEST_SPLIT_SQL = f"WITH {PREPARED_SPLITS_CTE} SELECT user_id, item_id, frequency FROM test_split"

"""Encoding job: one item dictionary for all splits, stored beside the encoded splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators.dictionary import encode, encode_item_ids
from feedrank.plans.prepare import MODEL_DRAW_SQL, PREPARED_SPLITS_CTE
from feedrank.sources.splits import read_split_table


@dataclass
class EncodedSplits:
    root: str
    dictionary: DataFrame
    encoded: DataFrame


def encode_splits_job(spark: SparkSession, split_root: str, out_root: str) -> EncodedSplits:
    """Read the stored splits, number items once over all of them, store the
    dictionary and the encoded splits below ``out_root`` and read them back.

    Encoding joins each row with the stored dictionary, so the numbers in the
    encoded table are exactly the stored ones.
    """
    stored = read_split_table(spark, split_root)
    encode_item_ids(stored).write.mode("overwrite").parquet(f"{out_root}/item_dictionary")
    dictionary = spark.read.parquet(f"{out_root}/item_dictionary")
    (encode(stored, items=dictionary)
        .select("user_id", "item_id", "item_idx", "frequency", "split")
        .write.mode("overwrite").partitionBy("split").parquet(f"{out_root}/encoded_splits"))
    encoded = spark.read.parquet(f"{out_root}/encoded_splits").select(
        "split", "user_id", "item_id", F.col("item_idx").cast("int").alias("item_idx"), "frequency")
    return EncodedSplits(out_root, dictionary, encoded)


# --- the same results as DuckDB SQL --------------------------------------------

_DICT_CTE = f"""{PREPARED_SPLITS_CTE}, every AS (
  SELECT user_id, item_id, frequency, split FROM splits
  UNION ALL SELECT user_id, item_id, frequency, split FROM test_split
), item_dict AS (
  SELECT item_id, CAST(dense_rank() OVER (ORDER BY item_id) AS INTEGER) AS item_idx
  FROM (SELECT DISTINCT item_id FROM every)
), user_dict AS (
  SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) AS INTEGER) AS user_idx
  FROM (SELECT DISTINCT user_id FROM every)
)"""

ENCODE_ITEM_IDS_SQL = f"WITH {_DICT_CTE} SELECT item_id, item_idx FROM item_dict"

ENCODE_USER_IDS_SQL = f"WITH {_DICT_CTE} SELECT user_id, user_idx FROM user_dict"

ID_UNIVERSE_SQL = f"""WITH {_DICT_CTE}
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS id, user_idx - 1 AS idx FROM user_dict
UNION ALL SELECT 'item' AS kind, item_id AS id, item_idx - 1 AS idx FROM item_dict"""

INTERACTION_MATRIX_SQL = f"""WITH {_DICT_CTE}
SELECT u.user_idx - 1 AS user_idx, i.item_idx - 1 AS item_idx, CAST(s.frequency AS DOUBLE) AS weight
FROM splits s JOIN user_dict u ON s.user_id = u.user_id JOIN item_dict i ON s.item_id = i.item_id
WHERE s.split = 'train'"""

ENCODE_SPLITS_SQL = f"""WITH {_DICT_CTE}
SELECT e.split, e.user_id, e.item_id, i.item_idx, e.frequency
FROM every e JOIN item_dict i ON e.item_id = i.item_id"""

SAMPLE_MODEL_USERS_SQL = f"""WITH {PREPARED_SPLITS_CTE}
SELECT DISTINCT user_id FROM splits WHERE split = 'train' AND {MODEL_DRAW_SQL} < 0.5"""

PROJECT_TRIPLES_SQL = f"""WITH {_DICT_CTE}
SELECT s.user_id, i.item_idx, s.frequency
FROM splits s JOIN item_dict i ON s.item_id = i.item_id WHERE s.split = 'train'"""

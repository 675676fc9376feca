"""Why an item is recommended: the item of the user's own history that is most like it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.session import cut_lineage, ship_library

BLOCK = 4096  # played items compared in one go


def _vectors(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(np.float64)


def closest(lists: pd.DataFrame, played: pd.DataFrame) -> pd.DataFrame:
    """For each listed item, the most similar played item of the same user, by cosine."""
    parts = []
    played = played.sort_values(["user_id", "item_id"], kind="stable")
    history = dict(iter(played.groupby("user_id")))
    for user, listed in lists.groupby("user_id"):
        if user not in history:
            continue
        mine = history[user]
        x, y = _vectors(listed["features"]), _vectors(mine["features"])
        # summed in a fixed order, so that equal vectors tie wherever they stand
        products = sum(x[:, d, None] * y[None, :, d] for d in range(x.shape[1]))
        likeness = products / (np.sqrt((x * x).sum(1))[:, None] * np.sqrt((y * y).sum(1))[None, :])
        likeness[listed["item_id"].to_numpy()[:, None] == mine["item_id"].to_numpy()[None, :]] = -np.inf
        best = likeness.argmax(1)
        value = likeness[np.arange(len(x)), best]
        parts.append(pd.DataFrame({"user_id": user, "rank": listed["rank"].to_numpy(), "reason_id": mine["item_id"].to_numpy()[best],
                                   "likeness": value})[value > -np.inf])
    return pd.concat(parts) if parts else pd.DataFrame({"user_id": [], "rank": [], "reason_id": [], "likeness": []})


def explain_lists(lists: DataFrame, plays: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``user_id, rank, item_id, reason_id, likeness`` for every row of ``lists`` (``user_id, rank, item_id``).

    The reason is the played item, other than the listed one, whose features have the
    greatest cosine with it; ties go to the smallest id.  Items without
    features, or with zeros only, are like nothing; where no reason is left, it is null.

    Many short histories are compared in one task.  A long one is cut into blocks
    of about ``BLOCK`` items, each of which meets the user's whole list.
    """
    ship_library(lists.sparkSession)
    lists = cut_lineage(lists.select("user_id", "rank", "item_id"), "lists")
    vectors = item_factors.where(F.exists("features", lambda x: x != 0)).select("item_id", "features")
    played = plays.select("user_id", "item_id").join(lists.select("user_id").distinct(), "user_id", "left_semi").distinct()
    played = cut_lineage(played.join(vectors, "item_id"), "histories")
    tasks = max(1, played.count() // BLOCK)
    sizes = played.groupBy("user_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    task = lambda block: F.pmod(F.xxhash64("user_id", block), F.lit(tasks)).alias("task")
    history = (played.join(sizes, "user_id").withColumn("block", F.pmod(F.xxhash64("item_id"), "blocks"))
               .select(task("block"), "block", "user_id", "item_id", "features"))
    listed = (lists.join(vectors, "item_id").join(sizes, "user_id")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(task("block"), "block", "user_id", "rank", "item_id", "features"))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        blocks = dict(iter(b.groupby("block")))
        found = [closest(part, blocks[block]) for block, part in a.groupby("block") if block in blocks]
        return pd.concat(found) if found else closest(a, b.iloc[:0])

    reasons = (listed.groupBy("task").cogroup(history.groupBy("task"))
               .applyInPandas(compare, "user_id long, rank int, reason_id string, likeness double")
               .groupBy("user_id", "rank").agg(F.min(F.struct((-F.col("likeness")).alias("distance"), "reason_id")).alias("best")))
    return (lists.join(reasons, ["user_id", "rank"], "left")
            .select("user_id", "rank", "item_id", F.col("best.reason_id").alias("reason_id"), (-F.col("best.distance")).alias("likeness")))


EXPLAIN_RECOMMENDATIONS_SQL = """
WITH scores AS (
  SELECT u.user_id, i.recording_msid AS item_id, i.features,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) + CAST(u.bias AS DOUBLE) + CAST(i.bias AS DOUBLE) AS score
  FROM user_factors u CROSS JOIN item_factors i
), top AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id,
         CAST(features AS DOUBLE[]) AS x
  FROM scores QUALIFY rank <= 100
), played AS (
  SELECT DISTINCT l.user_id, l.recording_msid AS reason_id, CAST(i.features AS DOUBLE[]) AS y
  FROM listens l JOIN item_factors i USING (recording_msid) WHERE list_dot_product(i.features, i.features) > 0
), best AS (
  SELECT t.user_id, t.rank, p.reason_id, list_cosine_similarity(x, y) AS likeness
  FROM top t JOIN played p ON p.user_id = t.user_id AND p.reason_id != t.item_id
  WHERE list_dot_product(x, x) > 0
  QUALIFY row_number() OVER (PARTITION BY t.user_id, t.rank ORDER BY likeness DESC, p.reason_id) = 1
)
SELECT user_id, rank, item_id, reason_id, likeness FROM top LEFT JOIN best USING (user_id, rank)
"""

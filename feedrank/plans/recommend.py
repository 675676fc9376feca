"""Recommendation lists for listeners: unseen items only, and lists to publish with titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators import metrics
from feedrank.operators.popularity import damped_popularity, unseen_popular
from feedrank.operators.topk import factor_topk
from feedrank.plans.prepare import PREPARED_SPLITS_CTE
from feedrank.session import cut_lineage


def recommend_unseen(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame, beta: float = 10, k: int = 100) -> DataFrame:
    """Lists without the listener's train items, scored on their validation items: ``model, user_id, items, ap, precision, ndcg``.

    Model ``popularity`` serves every validation listener from the damped chart
    of the train items, model ``factors`` those that the stored factors know.
    A listener for whom nothing is left has an empty list and scores 0.
    """
    rows = lambda name: splits.where(F.col("split") == name).select("user_id", "item_id", "frequency")
    train, heldout = rows("train"), rows("validation").select("user_id", "item_id")
    users = heldout.select("user_id").distinct()
    known = user_factors.join(users, "user_id", "left_semi")
    seen = train.join(users, "user_id", "left_semi").select("user_id", "item_id")
    lists = cut_lineage(
        unseen_popular(damped_popularity(train, beta), users, seen, k).select(F.lit("popularity").alias("model"), "user_id", "rank", "item_id")
        .unionByName(factor_topk(known, item_factors, k, seen=seen).select(F.lit("factors").alias("model"), "user_id", "rank", "item_id")), "unseen")
    served = users.select(F.lit("popularity").alias("model"), "user_id").union(known.select(F.lit("factors"), "user_id"))
    sized = served.join(metrics.truth_sizes(heldout), "user_id")
    # stored lists are a few bytes a row, so Spark would take them for a small table and send them through the driver
    hits = lists.hint("merge").join(heldout, ["user_id", "item_id"]).select("model", "user_id", "rank")
    arrays = lists.groupBy("model", "user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "item_id"))), lambda s: s["item_id"]).alias("items"))
    return (metrics.per_user_metrics(sized, hits, k, ["model"]).join(arrays, ["model", "user_id"], "left")
            .select("model", "user_id", F.coalesce("items", F.array().cast("array<string>")).alias("items"), "ap", "precision", "ndcg"))


def published_lists(listeners: DataFrame, counts: DataFrame, user_factors: DataFrame, item_factors: DataFrame, tracks: DataFrame,
                    beta: float = 10, k: int = 100) -> DataFrame:
    """``k`` recordings with titles for every listener: ``user_id, rank, item_id, score, source, artist_name, track_name``.

    Listeners with factors get the items that the model scores highest (source
    ``model``), all others the damped chart of ``counts`` (source ``chart``).  Items
    that the catalog gives the same canonical recording are one: only the best of
    them is listed, and others take the places that become free.
    """
    names = tracks.select(F.col("recording_msid").alias("item_id"), "recording_mbid", "artist_name", "track_name")
    canonical = names.select("item_id", F.concat(F.lit("mbid:"), "recording_mbid").alias("recording")).where("recording is not null")
    personal = factor_topk(user_factors, item_factors.join(canonical, "item_id", "left"), k, group_col="recording")
    best = Window.partitionBy(F.coalesce("recording", "item_id")).orderBy(F.desc("score"), "item_id")
    chart = (damped_popularity(counts, beta).join(canonical, "item_id", "left").withColumn("n", F.row_number().over(best)).where("n = 1")
             .orderBy(F.desc("score"), "item_id").limit(k))
    chart = chart.select(F.row_number().over(Window.orderBy(F.desc("score"), "item_id")).alias("rank"), "item_id", "score")
    others = (listeners.select("user_id").distinct().join(user_factors.select("user_id"), "user_id", "left_anti")
              .select("user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank")).join(F.broadcast(chart), "rank"))
    columns = ["user_id", "rank", "item_id", "score"]
    return (personal.select(*columns, F.lit("model").alias("source")).union(others.select(*columns, F.lit("chart")))
            .join(names.drop("recording_mbid"), "item_id", "left")
            .select(*columns, "source", "artist_name", "track_name"))


_MODEL_SCORES = """SELECT u.user_id, i.recording_msid AS item_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) + CAST(u.bias AS DOUBLE) + CAST(i.bias AS DOUBLE) AS score
  FROM user_factors u CROSS JOIN item_factors i"""

RECOMMEND_UNSEEN_SQL = f"""WITH {PREPARED_SPLITS_CTE}, train AS (SELECT * FROM splits WHERE split = 'train'),
val AS (SELECT DISTINCT user_id, item_id FROM splits WHERE split = 'validation'),
users AS (SELECT user_id, count(*) AS n FROM val GROUP BY user_id),
chart AS (SELECT item_id, CAST(sum(frequency) AS DOUBLE) / (count(*) + 10) AS score FROM train GROUP BY item_id),
scored AS (
  SELECT 'popularity' AS model, user_id, item_id, score FROM users CROSS JOIN chart
  UNION ALL SELECT 'factors', * FROM ({_MODEL_SCORES}) WHERE user_id IN (SELECT user_id FROM users)
), lists AS (
  SELECT model, user_id, item_id, row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, item_id) AS rank
  FROM scored s ANTI JOIN train t ON s.user_id = t.user_id AND s.item_id = t.item_id QUALIFY rank <= 100
), hits AS (
  SELECT model, user_id, rank, row_number() OVER (PARTITION BY model, user_id ORDER BY rank) AS c FROM lists JOIN val USING (user_id, item_id)
), gained AS (
  SELECT model, user_id, sum(c / rank) AS ap, count(*) AS hits, sum(1 / log2(rank + 1)) AS dcg FROM hits GROUP BY ALL
), served AS (
  SELECT 'popularity' AS model, * FROM users UNION ALL SELECT 'factors', * FROM users WHERE user_id IN (SELECT user_id FROM user_factors)
)
SELECT s.model, s.user_id, coalesce((SELECT list(item_id ORDER BY rank) FROM lists l WHERE l.model = s.model AND l.user_id = s.user_id), []) AS items,
       coalesce(ap, 0) / least(n, 100) AS ap, coalesce(hits, 0) / 100 AS precision,
       coalesce(dcg, 0) / (SELECT sum(1 / log2(r + 1)) FROM range(1, 101) t(r) WHERE r <= n) AS ndcg
FROM served s LEFT JOIN gained g ON g.model = s.model AND g.user_id = s.user_id"""

PUBLISH_RECOMMENDATIONS_SQL = f"""WITH {PREPARED_SPLITS_CTE},
listeners AS (SELECT user_id FROM listens UNION SELECT user_id FROM listens_test UNION SELECT user_id FROM user_factors),
chart AS (SELECT item_id, CAST(sum(frequency) AS DOUBLE) / (count(*) + 10) AS score FROM kept GROUP BY item_id),
scored AS (
  SELECT *, 'model' AS source FROM ({_MODEL_SCORES})
  UNION ALL SELECT user_id, item_id, score, 'chart' FROM listeners CROSS JOIN chart
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_factors)
), named AS (
  SELECT s.*, artist_name, track_name, coalesce('mbid:' || recording_mbid, item_id) AS recording
  FROM scored s LEFT JOIN tracks t ON t.recording_msid = s.item_id
), best AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY user_id, recording ORDER BY score DESC, item_id) = 1)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
       item_id, score, source, artist_name, track_name
FROM best QUALIFY rank <= 100"""

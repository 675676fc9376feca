"""Scoring a stored latent-factor model on held-out plays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedrank.operators import metrics
from feedrank.operators.topk import factor_topk


def users_to_score(user_factors: DataFrame, heldout: DataFrame) -> DataFrame:
    """Factor rows of the users that have held-out rows; nobody else is scored."""
    return user_factors.join(heldout.select("user_id").distinct(), "user_id", "left_semi")


def factor_lists(user_factors: DataFrame, item_factors: DataFrame, heldout: DataFrame, k: int = 100) -> DataFrame:
    """Top-k lists for the held-out users the model knows."""
    return factor_topk(users_to_score(user_factors, heldout), item_factors, k)


def factor_user_metrics(user_factors: DataFrame, item_factors: DataFrame, heldout: DataFrame,
                        k: int = 100) -> DataFrame:
    """Per-user AP, precision and NDCG at k of a model on held-out ``user_id, item_id`` rows."""
    recs = factor_lists(user_factors, item_factors, heldout, k)
    users = metrics.evaluated_users(recs, heldout)
    return metrics.per_user_metrics(users, metrics.list_hits(recs, heldout, k), k)


def evaluate_factors(user_factors: DataFrame, item_factors: DataFrame, heldout: DataFrame,
                     k: int = 100) -> DataFrame:
    """``num_users, map_at_k, precision_at_k, ndcg_at_k`` of a model on held-out rows."""
    return metrics.mean_metrics(factor_user_metrics(user_factors, item_factors, heldout, k))


_SCORED_CTE = """test AS (
  SELECT DISTINCT user_id, recording_msid AS item_id FROM listens_test
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
), scored_users AS (
  SELECT * FROM user_factors WHERE user_id IN (SELECT user_id FROM test)
), s AS (
  SELECT u.user_id, i.recording_msid AS item_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))
           + CAST(u.bias AS DOUBLE) + CAST(i.bias AS DOUBLE) AS score
  FROM scored_users u CROSS JOIN item_factors i
), top AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank, item_id
  FROM s QUALIFY rank <= 100
), sizes AS (
  SELECT user_id, count(*) AS n FROM test WHERE user_id IN (SELECT user_id FROM scored_users) GROUP BY user_id
), hits AS (
  SELECT t.user_id, t.rank, row_number() OVER (PARTITION BY t.user_id ORDER BY t.rank) AS c
  FROM top t JOIN test h ON t.user_id = h.user_id AND t.item_id = h.item_id
), ideal AS (
  SELECT r AS m, sum(1.0 / log2(r + 1)) OVER (ORDER BY r ROWS UNBOUNDED PRECEDING) AS idcg
  FROM range(1, 101) t(r)
), per_user AS (
  SELECT s.user_id, s.n,
         coalesce(sum(CAST(h.c AS DOUBLE) / h.rank), 0) / least(s.n, 100) AS ap,
         CAST(count(h.rank) AS DOUBLE) / 100 AS prec,
         coalesce(sum(1.0 / log2(h.rank + 1)), 0) / max(i.idcg) AS ndcg
  FROM sizes s LEFT JOIN hits h ON s.user_id = h.user_id JOIN ideal i ON i.m = least(s.n, 100)
  GROUP BY s.user_id, s.n
)"""

FACTOR_PRECISION_SQL = f"WITH {_SCORED_CTE} SELECT user_id, prec AS precision_at_k FROM per_user"

SAVED_MODEL_EVALUATE_SQL = f"""WITH {_SCORED_CTE}
SELECT count(*) AS num_users, avg(ap) AS map_at_k, avg(prec) AS precision_at_k, avg(ndcg) AS ndcg_at_k
FROM per_user"""

"""Damped popularity: one shared top-k list learned from training play counts.

score(item) = total plays / (number of listeners + beta).  With beta = 0 it is
mean plays per listener, so one heavy listener can top the chart; a larger beta
favours items with many listeners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BETAS = tuple(range(0, 100, 10))


def item_stats(train: DataFrame) -> DataFrame:
    """Per item: total plays and number of listeners (rows) in the training counts."""
    return train.groupBy("item_id").agg(
        F.sum("frequency").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
    )


def _check_beta(beta: float) -> None:
    if beta < 0:
        raise ValueError(f"damping constant must be non-negative, got {beta}")


def damped_popularity(train: DataFrame, beta: float = 10) -> DataFrame:
    """``item_id, score`` for every item with a training row."""
    _check_beta(beta)
    return item_stats(train).select(
        "item_id",
        (F.col("plays").cast("double") / (F.col("listeners").cast("double") + F.lit(float(beta)))).alias("score"),
    )


def popular_topk(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best items by score, then item id: ``rank, item_id, score``.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition keeps
    k rows); the numbering window then sees at most k rows.
    """
    top = scores.orderBy(F.desc("score"), F.asc("item_id")).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("item_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "score")


def popular_topk_grid(train: DataFrame, betas: Sequence[float] = DEFAULT_BETAS, k: int = 100) -> DataFrame:
    """Top-k lists for every beta from one aggregation: ``beta, rank, item_id, score``.

    The item statistics are computed once and fanned out over the grid; the
    per-beta ``row_number <= k`` filter is planned as a window group limit,
    so each partition forwards at most k rows per beta to the final ranking.
    """
    for b in betas:
        _check_beta(b)
    grid = F.array(*[F.lit(int(b)) for b in betas])
    scored = item_stats(train).select(
        "item_id", F.explode(grid).alias("beta"), "plays", "listeners"
    ).withColumn("score", F.col("plays").cast("double") / (F.col("listeners").cast("double") + F.col("beta").cast("double")))
    w = Window.partitionBy("beta").orderBy(F.desc("score"), F.asc("item_id"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("beta", "rank", "item_id", "score"))


def popularity_recommend(users: DataFrame, top: DataFrame, k: int = 100) -> DataFrame:
    """Every user gets the same list: ``user_id, rank, item_id``.

    Each user row is expanded to ranks 1..k and joined on rank to the list,
    which holds at most k rows (a bound fixed by the caller) and is broadcast,
    so the users are never shuffled for the join.
    """
    ranks = users.select("user_id").distinct().select("user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    return ranks.join(F.broadcast(top.select("rank", "item_id")), "rank").select("user_id", "rank", "item_id")


def unseen_popular(scores: DataFrame, users: DataFrame, seen: DataFrame, k: int = 100) -> DataFrame:
    """Each user's ``k`` most popular items without those they have seen: ``user_id, rank, item_id``.

    ``seen`` holds distinct ``user_id, item_id``.  Someone who has seen n items
    finds ``k`` others among the first ``k + n`` of the chart, so each user is
    compared with that much of it and no more.
    """
    counts = (users.select("user_id").distinct().join(seen.groupBy("user_id").agg(F.count("*").alias("n")), "user_id", "left")
              .select("user_id", (F.coalesce("n", F.lit(0)) + k).alias("reach")))
    most = counts.agg(F.max("reach")).first()[0] or k
    chart = popular_topk(scores, int(most)).select(F.col("rank").cast("long").alias("place"), "item_id")
    places = counts.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("place"))
    left = places.join(chart, "place").join(seen.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return left.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "item_id")


def shared_list_hits(truth: DataFrame, top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hits of a list shared by all users: ``*by, user_id, rank``.

    Joining the held-out pairs to the broadcast k-row list finds every hit
    without building users x k recommendation rows.
    """
    return truth.select("user_id", "item_id").join(
        F.broadcast(top.select(*by, "rank", "item_id")), "item_id"
    ).select(*by, "user_id", "rank")

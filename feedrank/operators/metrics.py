"""Ranking metrics at k over recommendation lists in long form.

Lists are ``user_id, rank, item_id`` rows and held-out data is ``user_id,
item_id`` pairs, unique per (user, item) as in a split table or after
:func:`truth_pairs`; relying on that saves a de-duplicating shuffle.  Hits come from an equi-join on (user, item), which spreads a
heavy user's rows over many tasks; only the hit ranks, at most k per user, are
gathered per user.  A user's whole truth set is never collected for scoring.

Evaluated users are those with both a list and held-out rows.  A user without
hits scores 0 and stays in the mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions import ranking


def truth_pairs(heldout: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs of a held-out table; frequency is ignored."""
    return heldout.select("user_id", "item_id").distinct()


def truth_sizes(heldout: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, user_id, truth_size`` = held-out items per user (pairs are unique)."""
    return heldout.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("truth_size"))


def ground_truth(heldout: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, user_id, truth`` = the user's distinct held-out items, sorted.

    This is the array form for display and export; the metrics below use the
    long form and never build these arrays.
    """
    return heldout.groupBy(*by, "user_id").agg(F.sort_array(F.collect_set("item_id")).alias("truth"))


def list_hits(recs: DataFrame, heldout: DataFrame, k: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """``*by, user_id, rank`` of list positions whose item is held out."""
    pairs = heldout.select(*by, "user_id", "item_id")
    return (recs.where(F.col("rank") <= k).select(*by, "user_id", "rank", "item_id")
                .join(pairs, [*by, "user_id", "item_id"]).select(*by, "user_id", "rank"))


def evaluated_users(recs: DataFrame, heldout: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, user_id, truth_size`` for users with a list and held-out rows."""
    listed = recs.select(*by, "user_id").distinct()
    return truth_sizes(heldout, by).join(listed, [*by, "user_id"], "left_semi")


def per_user_metrics(users: DataFrame, hits: DataFrame, k: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """One row per evaluated user: ``*by, user_id, truth_size, hits, ap, precision, ndcg``.

    ``users`` carries ``truth_size``; ``hits`` carries the hit ranks.  The hit
    ranks of a user (at most k) are gathered and scored with bounded
    higher-order functions.
    """
    ranks = hits.groupBy(*by, "user_id").agg(F.sort_array(F.collect_list("rank")).alias("hit_ranks"))
    joined = users.join(ranks, [*by, "user_id"], "left")
    hr = F.coalesce(F.col("hit_ranks"), F.array().cast("array<int>"))
    n = F.col("truth_size")
    return joined.select(
        *by, "user_id",
        F.col("truth_size").cast("long").alias("truth_size"),
        F.size(hr).cast("long").alias("hits"),
        ranking.average_precision(hr, n, k).alias("ap"),
        ranking.precision_at(hr, k).alias("precision"),
        ranking.ndcg(hr, n, k).alias("ndcg"),
    )


def mean_metrics(per_user: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted means over users: ``*by, num_users, map_at_k, precision_at_k, ndcg_at_k``."""
    return per_user.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_users"),
        F.avg("ap").alias("map_at_k"),
        F.avg("precision").alias("precision_at_k"),
        F.avg("ndcg").alias("ndcg_at_k"),
    )


def ranking_metrics(recs: DataFrame, heldout: DataFrame, k: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Mean AP, precision and NDCG at k of lists against held-out rows.

    When no user qualifies the result still has one row (per group for an
    empty ``by``) with ``num_users`` 0 and null means.
    """
    users = evaluated_users(recs, heldout, by)
    per_user = per_user_metrics(users, list_hits(recs, heldout, k, by), k, by)
    return mean_metrics(per_user, by)


def list_arrays(recs: DataFrame) -> DataFrame:
    """``user_id, items``: each user's list as an array in rank order (at most k items)."""
    return recs.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "item_id"))), lambda s: s["item_id"]).alias("items")
    )


def eval_pairs(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """``user_id, items, truth``: the ranked list (rank 1 first) beside the truth array,
    for users on both sides."""
    return list_arrays(recs).join(truth.select("user_id", "truth"), "user_id").select("user_id", "items", "truth")

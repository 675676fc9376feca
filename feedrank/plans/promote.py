"""Retraining: fit a model on all plays, compare it with the live one and switch if it is better."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.operators.als import als_input, fit_als
from feedrank.operators.dictionary import encode_both
from feedrank.plans.models import evaluate_lists
from feedrank.session import cut_lineage
from feedrank.sources import live
from feedrank.sources.factors import load_factors, write_factors


def fit_on_all(counts: DataFrame, root: str, rank: int = 20, reg: float = 0.1, alpha: float = 1.0, seed: int = 42) -> None:
    """Fit ALS on all play counts and store its vectors with original ids below ``root``."""
    users, items = encode_both(counts)
    data = als_input(counts, users, items).persist()
    try:
        fitted = fit_als(data, users, items, rank, reg, alpha, seed=seed)
    finally:
        data.unpersist()
    write_factors(fitted.user_factors, fitted.item_factors, root)


def promote_model(counts: DataFrame, heldout: DataFrame, live_root: str, model_root: str, k: int = 100, name: str = "new") -> DataFrame:
    """``model, num_users, map_at_k, precision_at_k, ndcg_at_k, live`` for the live model and a new one.

    The new model is fitted on ``counts`` and stored at ``model_root``.  Both are scored on the
    distinct pairs of ``heldout``, for all of its users; a user whom a model does not know
    counts as 0 for it.  The new model goes live at ``live_root`` only if its mean
    average precision is higher.
    """
    spark = counts.sparkSession
    before = live.live_row(spark, live_root)
    if before is None:
        raise ValueError(f"no model is live at {live_root}")
    fit_on_all(counts, model_root)
    heldout = cut_lineage(heldout.select("user_id", "item_id").distinct(), "heldout")
    users = heldout.select("user_id").distinct()
    score = lambda model, factors: evaluate_lists(*factors, heldout, k, users).select(F.lit(model).alias("model"), "*")
    scores = cut_lineage(score(before["model"], live.live_model(spark, live_root)).union(score(name, load_factors(spark, model_root))), "model-scores")
    means = {r["model"]: r["map_at_k"] or 0.0 for r in scores.collect()}
    better = means[name] > means[before["model"]]
    if better:
        live.make_live(spark, live_root, name, f"{model_root}/user_factors", f"{model_root}/item_factors")
    return scores.withColumn("live", F.col("model") == F.lit(name if better else before["model"]))

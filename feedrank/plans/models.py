"""Factor-model jobs: ALS and WARP fitting, recommendation, evaluation and tuning.

Both models are fitted on the training rows of a second, independent half
sample of the users (salt ``model``) and numbered by dictionaries shared by all
three splits, so a number means the same id in every split.  Lists are
decoded to original ids before scoring, so every model is compared on the
same ids.
"""

from __future__ import annotations

import itertools
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.operators import dictionary, metrics, sampling, sparse_als
from feedrank.operators.als import FittedALS, als_input, fit_als, read_factor_table, write_factor_table
from feedrank.operators.topk import factor_topk
from feedrank.operators.warp import FittedWARP, decode_factors, fit_warp, split_factors
from feedrank.plans.popularity import tie_key
from feedrank.session import cut_lineage, list_dir, path_exists
from feedrank.sources.factors import write_factors

ALS_RANKS = (20, 50, 100)
ALS_REGS = (0.1, 1.0, 10.0)
ALS_ALPHAS = (1.0, 5.0, 10.0)


def split_rows(splits: DataFrame, name: str) -> DataFrame:
    return splits.where(F.col("split") == name).select("user_id", "item_id", "frequency")


def model_train(splits: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Training rows of the users in the model sample."""
    return sampling.restrict_to_sample(split_rows(splits, "train"), fraction, seed, sampling.MODEL_SALT)


@dataclass
class Dictionaries:
    users: DataFrame   # user_id, user_idx (1-based)
    items: DataFrame   # item_id, item_idx (1-based)

    def universe(self) -> DataFrame:
        return dictionary.id_universe(self.users, self.items)

    def save(self, root: str) -> None:
        self.users.write.mode("overwrite").parquet(f"{root}/user_dictionary")
        self.items.write.mode("overwrite").parquet(f"{root}/item_dictionary")


def shared_dictionaries(splits: DataFrame, test: DataFrame) -> Dictionaries:
    every = splits.select("user_id", "item_id").unionByName(test.select("user_id", "item_id"))
    users, items = dictionary.encode_both(every)
    return Dictionaries(users, items)


# --- ALS ----------------------------------------------------------------------

def als_fit(splits: DataFrame, test: DataFrame, rank: int = 20, reg: float = 0.1, alpha: float = 1.0,
            max_iter: int = 5, seed: int = 42, dicts: Dictionaries | None = None) -> FittedALS:
    """Fit one ALS model on the model sample's training rows; the input is
    persisted for the fit and released afterwards."""
    dicts = dicts or shared_dictionaries(splits, test)
    data = als_input(model_train(splits, seed=seed), dicts.users, dicts.items).persist()
    try:
        return fit_als(data, dicts.users, dicts.items, rank, reg, alpha, max_iter, seed)
    finally:
        data.unpersist()


def recommend(user_factors: DataFrame, item_factors: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """``user_id, rank, item_id, score`` for the given users the model knows."""
    known = user_factors.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return factor_topk(known, item_factors, k)


def _as_float_scores(recs: DataFrame) -> DataFrame:
    return recs.select("user_id", "rank", "item_id", F.col("score").cast("float").alias("score"))


def als_recommend(fitted: FittedALS, users: DataFrame, k: int = 100) -> DataFrame:
    return _as_float_scores(recommend(fitted.user_factors, fitted.item_factors, users, k))


def evaluate_lists(user_factors: DataFrame, item_factors: DataFrame, heldout: DataFrame, k: int = 100,
                   users: DataFrame | None = None) -> DataFrame:
    """Mean metrics of model lists on ``heldout`` rows.

    Without ``users``, the evaluated users are the held-out users the model
    knows.  With ``users``, exactly those users (with held-out rows) are
    evaluated and a user without a list scores 0.
    """
    targets = heldout.select("user_id").distinct() if users is None else users
    recs = recommend(user_factors, item_factors, targets, k)
    if users is None:
        who = metrics.evaluated_users(recs, heldout)
    else:
        who = metrics.truth_sizes(heldout).join(users.select("user_id").distinct(), "user_id", "left_semi")
    return metrics.mean_metrics(metrics.per_user_metrics(who, metrics.list_hits(recs, heldout, k), k))


def evaluate_on_splits(user_factors: DataFrame, item_factors: DataFrame, heldouts: dict[str, DataFrame],
                       k: int = 100, users: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per split: ``split, num_users, map_at_k, precision_at_k, ndcg_at_k``.

    The users of all splits are scored in one top-k pass; the lists are then
    paired with each split's held-out rows.  Without ``users``, a split
    evaluates its held-out users the model knows; with ``users``, exactly
    those users with held-out rows, a user without a list scoring 0.
    """
    tagged = reduce(lambda a, b: a.unionByName(b),
                    [h.select(F.lit(name).alias("split"), "user_id", "item_id") for name, h in heldouts.items()])
    if users is None:
        who_by_split = tagged.select("split", "user_id").distinct()
    else:
        who_by_split = reduce(lambda a, b: a.unionByName(b),
                              [u.select(F.lit(name).alias("split"), "user_id") for name, u in users.items()]).distinct()
    recs = recommend(user_factors, item_factors, who_by_split.select("user_id"), k)
    recs_by_split = recs.join(who_by_split, "user_id")
    if users is None:
        who = metrics.evaluated_users(recs_by_split, tagged, ["split"])
    else:
        who = metrics.truth_sizes(tagged, ["split"]).join(who_by_split, ["split", "user_id"], "left_semi")
    per_user = metrics.per_user_metrics(who, metrics.list_hits(recs_by_split, tagged, k, ["split"]), k, ["split"])
    means = metrics.mean_metrics(per_user, ["split"])
    # every requested split gets a row, with 0 users when nobody qualifies
    names = user_factors.sparkSession.createDataFrame([(n,) for n in heldouts], "split string")
    return names.join(means, "split", "left").select(
        "split", F.coalesce(F.col("num_users"), F.lit(0)).alias("num_users"),
        "map_at_k", "precision_at_k", "ndcg_at_k")


@dataclass
class ALSEvaluation:
    fitted: FittedALS
    results: DataFrame
    model_root: str | None = None


def save_als(fitted: FittedALS, dicts: Dictionaries, root: str) -> None:
    """Store the MLlib model, both dictionaries and the decoded factors."""
    fitted.model.write().overwrite().save(f"{root}/als_model")
    dicts.save(root)
    write_factors(fitted.user_factors, fitted.item_factors, f"{root}/factors")


def als_evaluate(splits: DataFrame, test: DataFrame, rank: int = 20, reg: float = 0.1, alpha: float = 1.0,
                 k: int = 100, seed: int = 42, model_root: str | None = None) -> ALSEvaluation:
    dicts = shared_dictionaries(splits, test)
    fitted = als_fit(splits, test, rank, reg, alpha, seed=seed, dicts=dicts)
    if model_root:
        save_als(fitted, dicts, model_root)
    val = sampling.restrict_to_sample(split_rows(splits, "validation"), 0.5, seed, sampling.MODEL_SALT)
    results = evaluate_on_splits(fitted.user_factors, fitted.item_factors,
                                 {"validation": val, "test": test.select("user_id", "item_id")}, k)
    return ALSEvaluation(fitted, results, model_root)


GRID_RESULT_SCHEMA = T.StructType([
    T.StructField("grid_pos", T.IntegerType()), T.StructField("rank", T.IntegerType()),
    T.StructField("reg", T.DoubleType()), T.StructField("alpha", T.DoubleType()),
    T.StructField("fit_seconds", T.DoubleType()), T.StructField("factors", T.StringType()),
])


def als_grid(ranks=ALS_RANKS, regs=ALS_REGS, alphas=ALS_ALPHAS) -> list[tuple[int, int, float, float]]:
    """``(grid_pos, rank, reg, alpha)`` with alpha varying fastest, then reg, then rank."""
    return [(pos, r, float(g), float(a))
            for pos, (r, g, a) in enumerate(itertools.product(ranks, regs, alphas), start=1)]


@dataclass
class GridSearch:
    results: DataFrame
    best: Row
    user_factors: DataFrame    # the winner's factors
    item_factors: DataFrame
    model_root: str
    skipped: list[int] = field(default_factory=list)


def _finished_fits(spark: SparkSession, root: str) -> dict[int, Row]:
    done = {}
    for name in list_dir(spark, root):
        path = f"{root}/{name}"
        if name.startswith("grid_pos=") and path_exists(spark, f"{path}/_SUCCESS"):
            row = spark.read.schema(GRID_RESULT_SCHEMA).parquet(path).first()
            if row is not None:
                done[row["grid_pos"]] = row
    return done


def als_grid_search(splits: DataFrame, test: DataFrame, work_root: str, k: int = 100, seed: int = 42,
                    grid: list[tuple[int, int, float, float]] | None = None, parallelism: int = 1) -> GridSearch:
    """Fit every configuration on one persisted training input, score them all
    on validation in one batched top-k pass, pick the best by MAP (ties to the
    first grid position) and score only the winner on test.

    Fits are those of :mod:`feedrank.operators.sparse_als`, whose cost follows the
    ratings, as most items of a large catalog have few.

    Each fit stores its factors in a folder of its own and then records
    ``work_root/fits/grid_pos=N``; a rerun finds those records and does not
    refit.  Up to ``parallelism`` configurations are fitted at once (each is
    an independent set of Spark jobs on the shared persisted input, as in
    MLlib's cross-validation).  The winner's factors and the dictionaries are
    saved below ``work_root/best`` in the stored-model layout.
    """
    spark = splits.sparkSession
    grid = grid or als_grid()
    dicts = shared_dictionaries(splits, test)
    fits_root = f"{work_root}/fits"
    finished = _finished_fits(spark, fits_root)
    skipped = sorted(pos for pos, *_ in grid if pos in finished)
    todo = [g for g in grid if g[0] not in finished]
    if todo:
        data = als_input(model_train(splits, seed=seed), dicts.users, dicts.items).persist()
        blocks = sparse_als.rating_blocks(data, sparse_als.block_count(data.count(), spark.sparkContext.defaultParallelism))

        def fit_one(config: tuple[int, int, float, float]) -> Row:
            pos, rank, reg, alpha = config
            attempt = f"{work_root}/factors/{uuid.uuid4().hex[:12]}"
            start = time.perf_counter()
            vectors = sparse_als.fit_vectors(spark, blocks, rank, reg, alpha, 5, seed)
            write_factor_table(vectors, dicts.users, dicts.items, attempt)
            sparse_als.release_vectors(vectors)
            record = (pos, rank, reg, alpha, time.perf_counter() - start, attempt)
            spark.createDataFrame([record], GRID_RESULT_SCHEMA).coalesce(1).write.parquet(f"{fits_root}/grid_pos={pos}")
            return Row(**dict(zip(GRID_RESULT_SCHEMA.fieldNames(), record)))

        try:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                for row in pool.map(fit_one, todo):
                    finished[row["grid_pos"]] = row
        finally:
            blocks.unpersist()
            data.unpersist()
    fits = [finished[pos] for pos, *_ in grid]
    val = sampling.restrict_to_sample(split_rows(splits, "validation"), 0.5, seed, sampling.MODEL_SALT)
    val_users = val.select("user_id").distinct()
    stored = [(f["grid_pos"], read_factor_table(spark, f["factors"])) for f in fits]
    stacked_users = reduce(lambda a, b: a.unionByName(b), [
        u.join(val_users, "user_id", "left_semi").withColumn("grid_pos", F.lit(pos)) for pos, (u, _) in stored])
    stacked_items = reduce(lambda a, b: a.unionByName(b), [
        i.withColumn("grid_pos", F.lit(pos)) for pos, (_, i) in stored])
    recs = factor_topk(stacked_users, stacked_items, k, model_col="grid_pos")
    who = recs.select("grid_pos", "user_id").distinct().join(metrics.truth_sizes(val), "user_id")
    hits = recs.join(val.select("user_id", "item_id"), ["user_id", "item_id"]).select("grid_pos", "user_id", "rank")
    scores = metrics.mean_metrics(metrics.per_user_metrics(who, hits, k, ["grid_pos"]), ["grid_pos"])
    table = spark.createDataFrame(fits, GRID_RESULT_SCHEMA).join(scores, "grid_pos", "left")
    table = cut_lineage(table, "als-grid-results")
    best = table.orderBy(tie_key("map_at_k").desc_nulls_last(), F.asc("grid_pos")).first()
    winner_users, winner_items = read_factor_table(spark, best["factors"])
    dicts.save(f"{work_root}/best")
    write_factors(winner_users, winner_items, f"{work_root}/best/factors")
    test_map = evaluate_lists(winner_users, winner_items, test.select("user_id", "item_id"), k).first()["map_at_k"]
    is_best = F.col("grid_pos") == F.lit(best["grid_pos"])
    out = table.select(
        "grid_pos", "rank", "reg", "alpha", "fit_seconds", "map_at_k", "precision_at_k", "ndcg_at_k",
        is_best.alias("best"),
        F.when(is_best, F.lit(test_map)).cast("double").alias("test_map_at_k"),
    )
    return GridSearch(out, best, winner_users, winner_items, f"{work_root}/best", skipped)


# --- WARP ---------------------------------------------------------------------

@dataclass
class WARPModel:
    fitted: FittedWARP
    user_factors: DataFrame   # user_id, features, bias
    item_factors: DataFrame   # item_id, features, bias
    decoded: DataFrame        # side, id, features, bias


def warp_fit(splits: DataFrame, test: DataFrame, rank: int = 10, learning_rate: float = 0.05,
             max_sampled: int = 10, epochs: int = 1, seed: int = 42, blocks: int | None = None,
             dicts: Dictionaries | None = None) -> WARPModel:
    """Fit WARP on the model sample's training matrix over the shared universe."""
    dicts = dicts or shared_dictionaries(splits, test)
    universe = dicts.universe()
    matrix = dictionary.interaction_matrix(model_train(splits, seed=seed), dicts.users, dicts.items)
    fitted = fit_warp(matrix, universe.where(F.col("kind") == "user").select("idx"),
                      universe.where(F.col("kind") == "item").select("idx"),
                      rank, learning_rate, max_sampled, epochs, seed, blocks)
    decoded = cut_lineage(decode_factors(fitted.factors, universe), "warp-factors")
    users, items = split_factors(decoded)
    return WARPModel(fitted, users, items, decoded)


def warp_recommend(model: WARPModel, users: DataFrame, k: int = 100) -> DataFrame:
    return _as_float_scores(recommend(model.user_factors, model.item_factors, users, k))


def warp_evaluate(splits: DataFrame, test: DataFrame, k: int = 100, seed: int = 42,
                  model_root: str | None = None, **params) -> tuple[WARPModel, DataFrame]:
    """Fit WARP and score it on validation (sampled train users with held-out rows) and on test (all users)."""
    dicts = shared_dictionaries(splits, test)
    model = warp_fit(splits, test, seed=seed, dicts=dicts, **params)
    if model_root:
        dicts.save(model_root)
        write_factors(model.user_factors, model.item_factors, f"{model_root}/factors")
    sampled = sampling.sample_users(split_rows(splits, "train"), 0.5, seed, sampling.MODEL_SALT)
    val = split_rows(splits, "validation").join(sampled, "user_id", "left_semi")
    results = evaluate_on_splits(model.user_factors, model.item_factors,
                                 {"validation": val, "test": test.select("user_id", "item_id")}, k)
    return model, results


# --- comparison ---------------------------------------------------------------

def model_comparison(splits: DataFrame, test: DataFrame, beta: float, als_factors: tuple[DataFrame, DataFrame],
                     k: int = 100, seed: int = 42) -> DataFrame:
    """Popularity, ALS and WARP trained on the model sample's training rows and
    scored on the same users: the model sample's users with held-out rows.
    A user without a list scores 0.  ``als_factors`` are the user and item
    factors of the chosen ALS model (for example a grid search winner)."""
    from feedrank.operators.popularity import damped_popularity, popular_topk, shared_list_hits

    train = model_train(splits, seed=seed)
    model_users = sampling.sample_users(split_rows(splits, "train"), 0.5, seed, sampling.MODEL_SALT)
    heldouts = {
        "validation": split_rows(splits, "validation").join(model_users, "user_id", "left_semi"),
        "test": test.select("user_id", "item_id").join(model_users, "user_id", "left_semi"),
    }
    users = {name: h.select("user_id").distinct() for name, h in heldouts.items()}
    top = popular_topk(damped_popularity(train, beta), k)
    parts = []
    for name, heldout in heldouts.items():
        who = metrics.truth_sizes(heldout)
        pm = metrics.mean_metrics(metrics.per_user_metrics(who, shared_list_hits(heldout, top), k))
        parts.append(pm.select(F.lit("popularity").alias("model"), F.lit(name).alias("split"), "*"))
    warp = warp_fit(splits, test, seed=seed)
    for label, (uf, itf) in (("als", als_factors), ("warp", (warp.user_factors, warp.item_factors))):
        res = evaluate_on_splits(uf, itf, heldouts, k, users)
        parts.append(res.select(F.lit(label).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

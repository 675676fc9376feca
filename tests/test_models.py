"""Factor models on planted taste groups, and top-k scoring against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrank.operators import metrics, topk
from feedrank.operators.popularity import damped_popularity, popular_topk, shared_list_hits
from feedrank.operators.topk import factor_topk
from feedrank.plans import models


def _planted(spark, n_users=200, n_items=200, groups=4, seed=5):
    rng = np.random.default_rng(seed)
    per = n_items // groups
    rows = []
    for u in range(n_users):
        g = u % groups
        own = rng.choice(np.arange(g * per, (g + 1) * per), size=20, replace=False)
        other = rng.choice([i for i in range(n_items) if i // per != g], size=1)
        for i in list(own) + list(other):
            rows.append((u + 1, f"item{i:04d}", int(rng.integers(1, 6))))
    # one user id above 2**31 and held-out-only ids
    rows.append((2**31 + 5, "item0001", 2))
    counts = spark.createDataFrame(rows, "user_id long, item_id string, frequency long")
    split = F.when(F.rand(seed) < 0.8, "train").otherwise("validation")
    splits = counts.withColumn("split", split).checkpoint()
    unseen = spark.createDataFrame([(999999, "new-item", 1)], "user_id long, item_id string, frequency long")
    test = splits.where("split = 'validation'").select("user_id", "item_id", "frequency").unionByName(unseen)
    return splits, test


def _popularity_precision(splits, k):
    train = models.model_train(splits)
    users = models.sampling.sample_users(models.split_rows(splits, "train"), 0.5, 42, models.sampling.MODEL_SALT)
    val = models.split_rows(splits, "validation").join(users, "user_id", "left_semi")
    top = popular_topk(damped_popularity(train, 10), k)
    per_user = metrics.per_user_metrics(metrics.truth_sizes(val), shared_list_hits(val, top), k)
    return metrics.mean_metrics(per_user).first()["precision_at_k"], val, users


def test_als_and_warp_beat_popularity_on_planted_groups(spark):
    splits, test = _planted(spark)
    k = 50
    pop_prec, val, users = _popularity_precision(splits, k)
    als = models.als_fit(splits, test, rank=8, reg=0.1, alpha=5.0)
    als_prec = models.evaluate_lists(als.user_factors, als.item_factors, val, k, users).first()["precision_at_k"]
    warp = models.warp_fit(splits, test, epochs=8, blocks=4)
    warp_prec = models.evaluate_lists(warp.user_factors, warp.item_factors, val, k, users).first()["precision_at_k"]
    assert als.fit_seconds > 0 and warp.fitted.fit_seconds > 0
    assert als_prec > 1.5 * pop_prec
    assert warp_prec > 1.5 * pop_prec
    # WARP keeps a vector for every id of the universe, trained or not
    assert warp.decoded.count() == splits.select("user_id").distinct().count() + 1 \
        + splits.select("item_id").distinct().count() + 1


def test_lists_are_unique_and_ordered(spark):
    splits, test = _planted(spark)
    als = models.als_fit(splits, test, rank=8)
    recs = models.als_recommend(als, models.split_rows(splits, "validation"), 20).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r["item_id"] for r in rows}) == len(rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("scores", [topk.SCORES, 200])
def test_factor_topk_matches_brute_force_with_ties(spark, monkeypatch, scores):
    monkeypatch.setattr(topk, "SCORES", scores)
    rng = np.random.default_rng(1)
    users = [(u, [float(x) for x in rng.normal(size=4)], float(rng.normal())) for u in range(1, 31)]
    items = []
    for i in range(500):
        vec = [0.0] * 4 if i % 7 == 0 else [float(x) for x in rng.normal(size=4)]
        items.append((f"i{i:03d}" if i % 2 else f"I{i}", vec, 0.0 if i % 7 == 0 else float(rng.normal())))
    udf = spark.createDataFrame(users, "user_id long, features array<float>, bias float")
    idf = spark.createDataFrame(items, "item_id string, features array<float>, bias float")
    got = factor_topk(udf, idf, k=25, user_block_rows=7, item_block_rows=64).collect()
    ufl = {r["user_id"]: r for r in udf.collect()}
    ifl = idf.collect()
    for u in ufl:
        uv = np.array(ufl[u]["features"], dtype=np.float64)
        scored = [(float(uv @ np.array(r["features"], dtype=np.float64)) + float(ufl[u]["bias"]) + float(r["bias"]),
                   r["item_id"]) for r in ifl]
        scored.sort(key=lambda t: (-t[0], t[1].encode()))
        mine = sorted((r for r in got if r["user_id"] == u), key=lambda r: r["rank"])
        assert [r["item_id"] for r in mine] == [s[1] for s in scored[:25]]
        assert [r["score"] for r in mine] == pytest.approx([s[0] for s in scored[:25]])


def test_a_larger_catalog_gives_no_user_more_candidates():
    """Each share of the catalog yields k candidates a user, so there are only as many shares as cores need."""
    assert topk.block_counts(n_users=30_000, n_items=200_000, user_block_rows=32_768, min_cells=12) == (1, 12)
    assert topk.block_counts(n_users=30_000, n_items=20_000_000, user_block_rows=32_768, min_cells=12) == (1, 12)
    assert topk.block_counts(n_users=300_000, n_items=20_000_000, user_block_rows=32_768, min_cells=12) == (10, 2)


def test_grid_search_resumes_without_refitting(spark, tmp_path):
    splits, test = _planted(spark, n_users=60, n_items=100)
    grid = [(1, 4, 0.1, 1.0), (2, 4, 1.0, 1.0)]
    first = models.als_grid_search(splits, test, str(tmp_path / "grid"), k=10, grid=grid)
    rows = first.results.collect()
    assert len(rows) == 2 and sum(r["best"] for r in rows) == 1
    assert sum(r["test_map_at_k"] is not None for r in rows) == 1
    again = models.als_grid_search(splits, test, str(tmp_path / "grid"), k=10, grid=grid)
    assert again.skipped == [1, 2]
    assert sorted(r["map_at_k"] for r in again.results.collect()) == sorted(r["map_at_k"] for r in rows)


def test_evaluations_count_the_right_listeners(spark, tmp_path):
    """Validation counts sampled train users with held-out rows; a user without train rows never counts there."""
    splits, test = _planted(spark, n_users=60)
    only_held_out = spark.createDataFrame([(u, "item0003", 1, "validation") for u in range(5000, 5040)], splits.schema)
    splits = splits.unionByName(only_held_out).checkpoint()
    users = lambda name: {r[0] for r in models.split_rows(splits, name).select("user_id").distinct().collect()}
    sampled = {r[0] for r in models.sampling.sample_users(models.split_rows(splits, "train"), 0.5, 42, models.sampling.MODEL_SALT).collect()}
    both = len(sampled & users("validation"))
    in_test = test.select("user_id").distinct().count()
    model, results = models.warp_evaluate(splits, test, k=10, model_root=str(tmp_path / "warp"), blocks=2)
    assert {r["split"]: r["num_users"] for r in results.collect()} == {"validation": both, "test": in_test}
    lists = models.warp_recommend(model, test, 10)
    assert lists.count() == 10 * in_test and lists.select("user_id", "item_id").distinct().count() == 10 * in_test
    stored = spark.read.parquet(str(tmp_path / "warp/user_dictionary"))
    assert stored.count() == len(users("train") | users("validation") | {999999})
    als = models.als_evaluate(splits, test, rank=4, k=10, model_root=str(tmp_path / "als"))
    known = {r[0] for r in test.select("user_id").distinct().collect()} & sampled
    assert {r["split"]: r["num_users"] for r in als.results.collect()} == {"validation": both, "test": len(known)}
    assert spark.read.parquet(str(tmp_path / "als/item_dictionary")).count() == splits.select("item_id").distinct().count() + 1
    table = models.model_comparison(splits, test, 10, (als.fitted.user_factors, als.fitted.item_factors), 10).collect()
    assert {(r["model"], r["split"]) for r in table} == {(m, s) for m in ("popularity", "als", "warp") for s in ("validation", "test")}
    assert all(len({r["num_users"] for r in table if r["split"] == s}) == 1 for s in ("validation", "test"))

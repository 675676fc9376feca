"""Hand-sized cases for thresholds, damping, numbering and metrics."""

import math
import random

import pytest
from pyspark.sql import functions as F

from feedrank.operators import dictionary, metrics, popularity, sampling, support
from feedrank.sources.listens import plays, scan_interactions

PLAY = "user_id long, item_id string"
COUNTS = "user_id long, item_id string, frequency long"


def _support_rows():
    rows = []
    for u in range(1, 7):
        rows += [(u, i) for i in "abcdef"]
    rows += [(1, "a"), (1, "a")]
    rows += [(7, i) for i in "abcde"]
    rows += [(8, "a")] + [(8, f"r{j}") for j in range(1, 6)]
    rows += [(u, "g") for u in (1, 2, 3, 4, 5, 9)]
    return rows


def test_support_filter_is_one_pass(spark):
    df = spark.createDataFrame(_support_rows(), PLAY)
    assert df.count() == 55
    kept = support.support_filter(df)
    assert kept.count() == 44
    assert kept.select("user_id").distinct().count() == 7
    assert kept.select("item_id").distinct().count() == 7
    counts = support.play_counts(kept)
    assert counts.count() == 42
    assert counts.where((F.col("user_id") == 1) & (F.col("item_id") == "a")).first()["frequency"] == 3
    # user 8 passed with 6 items but keeps only one: the filter is not repeated
    assert sorted(r["item_id"] for r in kept.where("user_id = 8").collect()) == ["a"]


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame(_support_rows(), PLAY)
    counts = support.play_counts(df)
    items = {r["item_id"]: r["num_users"] for r in support.item_support(counts).collect()}
    assert "g" in items and items["g"] == 6
    assert "r1" not in items
    users = {r["user_id"] for r in support.user_support(counts).collect()}
    assert 7 not in users and 8 in users and 9 not in users


def _brute_force_core(pairs, more_than):
    pairs = set(pairs)
    while True:
        items, users = {}, {}
        for u, i in pairs:
            items[i] = items.get(i, 0) + 1
            users[u] = users.get(u, 0) + 1
        kept = {(u, i) for u, i in pairs if items[i] > more_than and users[u] > more_than}
        if kept == pairs:
            return kept
        pairs = kept


def test_iterated_support_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(40), f"i{rng.randrange(60)}") for _ in range(900)]
    rows += [(None, "i1"), (3, None)]
    df = plays(spark.createDataFrame(rows, "user_id long, recording_msid string"))
    kept, rounds = support.iterated_support_filter(df, more_than=5)
    expected = _brute_force_core([(u, i) for u, i in rows if u is not None and i is not None], 5)
    got = {(r["user_id"], r["item_id"]) for r in kept.collect()}
    assert got == expected
    assert kept.count() == sum(1 for u, i in rows if (u, i) in expected)
    assert rounds >= 1


def test_damping_orders(spark):
    rows = [(1, "a", 10)] + [(u, "b", 3) for u in range(1, 5)] + [(u, "c", 1) for u in range(1, 9)] \
        + [(u, "d", 3) for u in range(1, 5)]
    train = spark.createDataFrame(rows, COUNTS)
    expect = {0: ["a", "b", "d", "c"], 10: ["a", "b", "d", "c"], 20: ["b", "d", "a", "c"]}
    scores = {0: {"a": 10.0, "b": 3.0}, 10: {"a": 0.909091, "c": 0.444444}, 20: {"b": 0.5, "c": 0.285714}}
    for beta, order in expect.items():
        top = popularity.popular_topk(popularity.damped_popularity(train, beta), 100).orderBy("rank").collect()
        assert [r["item_id"] for r in top] == order
        assert [r["rank"] for r in top] == [1, 2, 3, 4]
        got = {r["item_id"]: r["score"] for r in top}
        for item, value in scores[beta].items():
            assert got[item] == pytest.approx(value, abs=1e-6)
    grid = popularity.popular_topk_grid(train, [0, 10, 20], 100).collect()
    for beta, order in expect.items():
        assert [r["item_id"] for r in sorted((r for r in grid if r["beta"] == beta), key=lambda r: r["rank"])] == order
    with pytest.raises(ValueError):
        popularity.damped_popularity(train, -1)


def test_shared_dictionary_across_splits(spark):
    train = spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, "c", 1)], COUNTS)
    val = spark.createDataFrame([(1, "b", 1), (2, "c", 1)], COUNTS)
    test = spark.createDataFrame([(3, "c", 1), (3, "d", 1)], COUNTS)
    d = {r["item_id"]: r["item_idx"] for r in dictionary.encode_item_ids(train, val, test).collect()}
    assert d == {"a": 1, "b": 2, "c": 3, "d": 4}


def test_dense_numbering_over_many_partitions(spark):
    rng = random.Random(3)
    keys = [("".join(rng.choice("aAbB é中🎵 ") for _ in range(rng.randrange(1, 6))),) for _ in range(3000)]
    df = spark.createDataFrame(keys, "item_id string").repartition(13)
    got = {r["item_id"]: r["item_idx"] for r in dictionary.dense_number(df, "item_id", "item_idx").collect()}
    distinct = sorted({k for (k,) in keys}, key=lambda s: s.encode("utf-8"))
    assert got == {k: i + 1 for i, k in enumerate(distinct)}


def test_user_numbering_fits_32_bits(spark):
    df = spark.createDataFrame([(2**40,), (5,), (2**31 + 7,), (5,)], "user_id long")
    got = sorted((r["user_id"], r["user_idx"]) for r in dictionary.encode_user_ids(df).collect())
    assert got == [(5, 1), (2**31 + 7, 2), (2**40, 3)]


def _recs(spark, lists):
    rows = [(u, r + 1, item) for u, items in lists.items() for r, item in enumerate(items)]
    return spark.createDataFrame(rows, "user_id long, rank int, item_id string")


def _truth(spark, truths):
    return spark.createDataFrame([(u, i, 1) for u, items in truths.items() for i in items], COUNTS)


METRIC_CASES = {
    1: (["a", "b", "c"], ["a", "c"], 0.833333, 0.666667, 0.919721),
    2: (["a", "b", "c"], ["b", "x", "y", "z", "w"], 0.166667, 0.333333, 0.296082),
    3: (["a"], ["a", "b"], 0.5, 0.333333, 0.613147),
    4: (["a", "b", "c"], ["x"], 0.0, 0.0, 0.0),
}


def test_metrics_at_3(spark):
    recs = _recs(spark, {u: c[0] for u, c in METRIC_CASES.items()})
    truth = _truth(spark, {u: c[1] for u, c in METRIC_CASES.items()})
    users = metrics.evaluated_users(recs, truth)
    per_user = {r["user_id"]: r for r in metrics.per_user_metrics(users, metrics.list_hits(recs, truth, 3), 3).collect()}
    for u, (_, _, ap, prec, ndcg) in METRIC_CASES.items():
        assert per_user[u]["ap"] == pytest.approx(ap, abs=1e-6)
        assert per_user[u]["precision"] == pytest.approx(prec, abs=1e-6)
        assert per_user[u]["ndcg"] == pytest.approx(ndcg, abs=1e-6)
    mean = metrics.ranking_metrics(recs, truth, 3).first()
    assert mean["num_users"] == 4
    assert mean["map_at_k"] == pytest.approx(0.375, abs=1e-6)
    assert mean["precision_at_k"] == pytest.approx(0.333333, abs=1e-6)
    assert mean["ndcg_at_k"] == pytest.approx(0.457237, abs=1e-6)


def test_users_on_one_side_only_are_left_out(spark):
    recs = _recs(spark, {1: ["a"], 2: ["b"]})
    truth = _truth(spark, {1: ["a"], 3: ["c"]})
    row = metrics.ranking_metrics(recs, truth, 3).first()
    assert row["num_users"] == 1 and row["map_at_k"] == pytest.approx(1.0)


def test_metrics_agree_with_mllib_ranking_metrics(spark):
    from pyspark.mllib.evaluation import RankingMetrics

    rng = random.Random(11)
    lists, truths = {}, {}
    for u in range(60):
        lists[u] = rng.sample([f"i{j}" for j in range(40)], rng.randrange(1, 25))
        truths[u] = rng.sample([f"i{j}" for j in range(40)], rng.randrange(1, 30))
    k = 10
    recs, truth = _recs(spark, lists), _truth(spark, truths)
    mine = metrics.ranking_metrics(recs, truth, k).first()
    rdd = spark.sparkContext.parallelize([(lists[u], truths[u]) for u in lists])
    ref = RankingMetrics(rdd)
    assert mine["map_at_k"] == pytest.approx(ref.meanAveragePrecisionAt(k), abs=1e-9)
    assert mine["precision_at_k"] == pytest.approx(ref.precisionAt(k), abs=1e-9)
    assert mine["ndcg_at_k"] == pytest.approx(ref.ndcgAt(k), abs=1e-9)


def test_split_is_disjoint_and_complete(spark, data_root):
    from feedrank.plans import prepare
    from feedrank.sources import tables
    p = plays(tables.read_train_log(spark, f"{data_root}/sf0.01"))
    sampled = prepare.sampled_counts(p)
    train, val = sampling.split_train(sampled), sampling.split_validation(sampled)
    assert train.join(val, ["user_id", "item_id"]).count() == 0
    assert train.count() + val.count() == sampled.count()
    assert sampling.subtract_rows(sampled, train).count() == val.count()
    # the draw does not depend on layout
    again = sampling.split_train(prepare.sampled_counts(p.repartition(3)))
    assert again.exceptAll(train).count() == 0 and train.exceptAll(again).count() == 0


def test_scan_rejects_unknown_variant_and_bad_schema(spark, data_root, tmp_path):
    path = f"{data_root}/sf0.001/listens.parquet"
    with pytest.raises(ValueError):
        scan_interactions(spark, {"all": path}, "medium")
    with pytest.raises(ValueError):
        scan_interactions(spark, {"all": path}, "small")
    bad = str(tmp_path / "bad.parquet")
    spark.createDataFrame([("1", "a")], "user_id string, recording_msid string").write.parquet(bad)
    with pytest.raises(ValueError):
        scan_interactions(spark, {"all": bad}, "all")
    missing = str(tmp_path / "missing.parquet")
    spark.createDataFrame([(1,)], "user_id long").write.parquet(missing)
    with pytest.raises(ValueError):
        scan_interactions(spark, {"all": missing}, "all")


def test_ideal_dcg_matches_closed_sum(spark):
    from feedrank.functions.ranking import ideal_discount_sum
    df = spark.createDataFrame([(n,) for n in (0, 1, 2, 5, 150)], "n int")
    got = {r["n"]: r["v"] for r in df.select("n", ideal_discount_sum(F.col("n"), 100).alias("v")).collect()}
    for n, v in got.items():
        assert v == pytest.approx(sum(1 / math.log2(r + 1) for r in range(1, min(n, 100) + 1)))


def test_exact_user_sample_has_exact_size_and_smallest_draws(spark):
    import hashlib

    rows = [(u, "a", 1) for u in range(1, 202)] + [(5, "b", 2)]
    counts = spark.createDataFrame(rows, "user_id long, item_id string, frequency long")
    got = sorted(r["user_id"] for r in sampling.sample_users_exact(counts, 0.5, 42).collect())
    draw = {u: int(hashlib.md5(f"42|user|{u}".encode()).hexdigest()[:8], 16) for u in range(1, 202)}
    expected = sorted(sorted(draw, key=lambda u: (draw[u], u))[:round(201 * 0.5)])
    assert got == expected


def test_release_removes_only_own_intermediates(spark, tmp_path):
    import os

    from feedrank.session import cut_lineage, local_path, release

    staged = cut_lineage(spark.range(5).toDF("x"), "probe")
    path = local_path(staged._feedrank_path)
    assert os.path.isdir(path)
    release(staged)
    assert not os.path.exists(path)

    outside = str(tmp_path / "kept")
    spark.range(3).write.parquet(outside)
    foreign = spark.read.parquet(outside)
    foreign._feedrank_path = outside
    release(foreign)
    assert os.path.isdir(outside)

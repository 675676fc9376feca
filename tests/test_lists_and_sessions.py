"""Lists for listeners, similar items and sessions on small made-up logs, with heavy listeners and ties."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest

from feedrank.operators import popularity, sessions, similar, support
from feedrank.operators.topk import factor_topk
from feedrank.plans import backtest, recommend
from feedrank.sources import published


@pytest.mark.parametrize("block", [512, 3])
def test_similar_items_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = random.Random(1)
    liked = {u: set(rng.sample(range(30), rng.randrange(2, 18))) for u in range(40)} | {99: set(range(30)), 98: set(range(29))}
    listeners = defaultdict(set)
    for user, items in liked.items():
        for i in items:
            listeners[f"i{i:02d}"].add(user)
    want = []
    for a, la in listeners.items():
        near = [(-Fraction(len(la & lb) ** 2, len(lb)), b, len(la & lb)) for b, lb in listeners.items() if a != b and len(la & lb) > 5]
        want += [(a, rank, b, n) for rank, (_, b, n) in enumerate(sorted(near)[:7], 1)]
    pairs = spark.createDataFrame([(u, f"i{i:02d}") for u, items in liked.items() for i in items], "user_id long, item_id string")
    got = similar.similar_items(pairs, k=7).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    assert all(r["similarity"] == pytest.approx(r["num_common"] / (len(listeners[r["item_id"]]) * len(listeners[r["similar_id"]])) ** 0.5) for r in got)


@pytest.mark.parametrize("n_items", [50, 100_000])
def test_long_lists_are_counted_piece_by_piece(monkeypatch, n_items):
    """What many users have is counted without a row for each pair of items, whether lists are long for the catalog or short."""
    monkeypatch.setattr(similar, "PIECE", 70)
    lists = [np.array(random.Random(u).sample(range(50), 30), np.int32) for u in range(40)]
    items, common = similar._counts(lists, n_items)
    assert dict(zip(items.tolist(), common.tolist())) == Counter(int(i) for x in lists for i in x)


def test_unseen_lists_reach_past_what_was_seen(spark):
    """User 1 has seen nearly the whole chart, user 2 nothing and user 3 everything."""
    scores = spark.createDataFrame([(f"i{i:02d}", float(-(i // 2))) for i in range(20)], "item_id string, score double")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    seen = {1: set(range(17)), 3: set(range(20))}
    rows = spark.createDataFrame([(u, f"i{i:02d}") for u, items in seen.items() for i in items], "user_id long, item_id string")
    got = defaultdict(list)
    for r in popularity.unseen_popular(scores, users, rows, 5).orderBy("rank").collect():
        got[r["user_id"]].append(r["item_id"])
    assert got == {1: ["i17", "i18", "i19"], 2: [f"i{i:02d}" for i in range(5)]}


def test_lists_of_unseen_items_are_not_broadcast(spark):
    """There are 100 rows for every listener, so they must not pass through the driver, however small their files are."""
    splits = spark.createDataFrame([(u, f"i{i}", 1, "train" if (u + i) % 3 else "validation") for u in range(9) for i in range(9)],
                                   "user_id long, item_id string, frequency long, split string")
    users = spark.createDataFrame([(u, [1.0], 0.0) for u in range(9)], "user_id long, features array<float>, bias double")
    items = spark.createDataFrame([(f"i{i}", [float(i)], 0.0) for i in range(9)], "item_id string, features array<float>, bias double")
    lists = recommend.recommend_unseen(splits, users, items, k=5)
    joins = [line for line in lists._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line and "item_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("rows", [4096, 7])
def test_factor_lists_with_seen_items_and_groups(spark, rows):
    rng = random.Random(2)
    vector = lambda: [float(rng.randrange(-3, 4)) for _ in range(2)]
    users = {u: vector() for u in range(9)}
    items = {f"i{i:03d}": (vector(), rng.choice([None, "g1", "g2", f"g{i}"])) for i in range(40)}
    seen = {(u, i) for u in users for i in items if rng.random() < (0.9 if u == 0 else 0.2)} | {(1, i) for i in items}
    want = {}
    for u, x in users.items():
        order = sorted((-(x[0] * v[0] + x[1] * v[1]), i, g or i) for i, (v, g) in items.items() if (u, i) not in seen)
        best = {}
        for score, i, g in order:
            best.setdefault(g, i)
        want[u] = list(best.values())[:6]
    got = defaultdict(list)
    frame = spark.createDataFrame([(i, v, g, 0.0) for i, (v, g) in items.items()], "item_id string, features array<float>, grp string, bias double")
    lists = factor_topk(spark.createDataFrame([(u, x, 0.0) for u, x in users.items()], "user_id long, features array<float>, bias double"), frame, 6,
                        user_block_rows=4, item_block_rows=rows, seen=spark.createDataFrame(sorted(seen), "user_id long, item_id string"), group_col="grp")
    for r in lists.orderBy("rank").collect():
        got[r["user_id"]].append(r["item_id"])
    assert got == {u: items for u, items in want.items() if items}


def test_sessions_and_next_items_equal_a_walk_through_the_log(spark):
    rng, log = random.Random(3), []
    for user in (1, 2, 3):
        when = datetime(2021, 12, 20)
        for _ in range(400 if user == 1 else 40):
            when += timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 600 if user > 1 else 20]))
            log.append((user, rng.choice("abcd"), when, when + timedelta(seconds=rng.randrange(3))))
    ended, followed = [], defaultdict(Counter)
    for user in (1, 2, 3):
        last = None
        for _, item, when, _ in sorted((r for r in log if r[0] == user), key=lambda r: (r[2], r[3], r[1])):
            if last is None or when - last[2] > timedelta(minutes=30):
                ended.append([user, when, when, 0, set()])
            elif last[1] != item:
                followed[last[1], item][user] += 1
            ended[-1][2] = when
            ended[-1][3] += 1
            ended[-1][4].add(item)
            last = (user, item, when)
    plays = spark.createDataFrame(log, "user_id long, item_id string, listened_at timestamp_ntz, inserted_at timestamp_ntz")
    got = sessions.listening_sessions(plays).collect()
    assert sorted(map(tuple, got)) == sorted((*s[:4], len(s[4])) for s in ended)
    pairs = sessions.next_items(plays).collect()
    assert {(r["item_id"], r["next_id"]): (r["num_users"], r["num_times"]) for r in pairs} == {k: (len(c), c.total()) for k, c in followed.items()}


def test_readers_see_the_last_complete_publication(spark, tmp_path):
    root = str(tmp_path / "lists")
    published.publish(spark.range(3), root)
    published.publish(spark.range(5), root)
    (tmp_path / "lists" / "run-000000003").mkdir()  # a run that stopped before its files were complete
    assert published.read_published(spark, root).count() == 5
    with pytest.raises(ValueError):
        published.read_published(spark, str(tmp_path / "nothing"))


def _stamped(spark):
    return spark.range(60).selectExpr("id % 3 as user_id", "concat('i', id % 7) as item_id", "timestamp_ntz'2021-01-05' as inserted_at",
                                      "timestamp_ntz'2021-01-04' + make_dt_interval(0, 0, int(id)) as listened_at")


def test_plays_are_stored_once_to_find_what_follows(spark, monkeypatch):
    stored, store = [], sessions.cut_lineage
    monkeypatch.setattr(sessions, "cut_lineage", lambda df, name: stored.append(name) or store(df, name))
    assert sessions.next_items(_stamped(spark)).count() and len(stored) == 1


def test_charts_shuffle_plays_before_they_count_for_many_months(spark):
    charts = backtest.past_charts(_stamped(spark), spark.range(24252, 24264).selectExpr("int(id) as month"))
    plan = charts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2  # by item, then by chart


def test_stable_support_joins_plays_with_ids_and_not_with_pairs(spark):
    plays = spark.range(49).selectExpr("id % 7 as user_id", "concat('i', id div 7) as item_id")
    kept, _ = support.iterated_support_filter(plays)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 49
    assert not [line for line in plan.splitlines() if "Join [user_id" in line and "item_id" in line.split("]")[0]]

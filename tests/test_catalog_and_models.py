"""Spelling matches, reasons for recommendations and switching models; all rows are made up for the tests."""

import random

import pytest

from feedrank.operators import reasons, spellings


def edits(a: str, b: str) -> int | None:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] if row[-1] <= max(len(a), len(b)) // 10 else None


def misspelled(rng: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at, letter = rng.randrange(len(name) + 1), rng.choice("abé鳎 ")
        name = rng.choice([name[:at] + letter + name[at:], name[:at] + name[at + 1:], name[:at] + letter + name[at + 1:]])
    return name


def test_names_that_agree_share_a_piece():
    rng, agreeing = random.Random(5), 0
    for _ in range(4000):
        n = rng.choice([0, 1, 8, 9, 10, 11, 17, 18, 19, 27, 45, 62, 63, 64, 65, 70, 71, 72, 90, 150])
        a = "".join(rng.choices("ab" if rng.random() < 0.2 else "abcdefgh", k=n))
        b = misspelled(rng, a, rng.randrange(n // 9 + 2))
        if edits(a, b) is not None:
            agreeing += 1
            assert set(spellings.search_keys(a)) & set(spellings.own_keys(b)) and set(spellings.search_keys(b)) & set(spellings.own_keys(a))
    assert agreeing > 2000


def test_spelling_matches_equal_brute_force(spark):
    rng = random.Random(6)
    artists = ["Nor", "The Quiet Harbour Band", "Ångström Émile  Quartet", "x" * 30]
    songs = ["Intro", "A Song of the Northern Lights", "é" * 25, "Long " * 40] + ["".join(rng.choices("abcd ", k=rng.randrange(1, 40))) for _ in range(12)]
    rows = [(f"t{i:03d}", misspelled(rng, rng.choice(artists), rng.choice([0, 0, 0, 1, 2])), misspelled(rng, rng.choice(songs), rng.choice([0, 0, 1, 2, 3])).upper(),
             rng.choice([None, f"m{rng.randrange(60):02d}"])) for i in range(300)]
    rows += [("u1", "Émilie Pastoral", " in The  rain ", None), ("u2", "ÉMILIE PASTORAL", "In the Rain", "m99"), ("u3", "", "", None)]
    got = spellings.match_spellings(spark.createDataFrame(rows, "recording_msid string, artist_name string, track_name string, recording_mbid string"))
    plain = [(i, spellings.plain_name(a), spellings.plain_name(t), m) for i, a, t, m in rows]
    want = {}
    for i, a, t, m in plain:
        near = [(x + y, m2, j) for j, a2, t2, m2 in plain if m2 and j != i
                for x in [edits(a, a2)] if x is not None for y in [edits(t, t2)] if y is not None]
        want[i] = (m, *((min(near)[1], min(near)[0]) if near else (None, None)))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert want["u1"] == (None, "m99", 0) and sum(w[2] is not None and w[2] > 0 for w in want.values()) > 10
    known = [(m, found) for m, found, _ in want.values() if m]
    quality = spellings.match_quality(got)
    assert quality["precision"] == pytest.approx(sum(m == f for m, f in known) / sum(f is not None for _, f in known))


@pytest.mark.parametrize("block", [4096, 3])
def test_reasons_with_long_histories(spark, monkeypatch, block):
    """Equal vectors tie, zero vectors are like nothing, and user 3 has no plays."""
    monkeypatch.setattr(reasons, "BLOCK", block)
    rng = random.Random(7)
    vectors = {f"i{i:02d}": [float(rng.randrange(-2, 3)), float(rng.randrange(-2, 3))] for i in range(30)}
    played = {1: rng.sample(sorted(vectors), 25), 2: ["i03", "i03", "unknown"]}
    lists = [(u, r, i) for u in (1, 2, 3) for r, i in enumerate(rng.sample(sorted(vectors), 6) + ["i03"], 1)]
    norm = lambda v: (v[0] ** 2 + v[1] ** 2) ** 0.5
    want = {}
    for u, r, i in lists:
        x = vectors[i]
        like = [(-(x[0] * vectors[j][0] + x[1] * vectors[j][1]) / (norm(x) * norm(vectors[j])), j)
                for j in played.get(u, []) if j in vectors and j != i and norm(vectors[j]) and norm(x)]
        want[u, r] = (i, min(like)[1], pytest.approx(-min(like)[0])) if like else (i, None, None)
    got = reasons.explain_lists(spark.createDataFrame(lists, "user_id long, rank int, item_id string"),
                                spark.createDataFrame([(u, i) for u, items in played.items() for i in items], "user_id long, item_id string"),
                                spark.createDataFrame(list(vectors.items()), "item_id string, features array<float>")).collect()
    assert {(r["user_id"], r["rank"]): (r["item_id"], r["reason_id"], r["likeness"]) for r in got} == want

"""Refreshed listener vectors against a least-squares solution over all items."""

import numpy as np

from feedrank.operators.refresh import refresh_user_factors


def test_vectors_minimize_the_weighted_error(spark):
    rng = np.random.default_rng(5)
    vectors, biases = rng.normal(size=(40, 4)).astype(np.float32), rng.normal(size=40).astype(np.float32)
    vectors[7] = 0
    items = spark.createDataFrame([(f"i{i}", v.tolist(), float(b)) for i, (v, b) in enumerate(zip(vectors, biases))],
                                  "item_id string, features array<float>, bias float")
    plays = {(u, i): int(rng.integers(1, 50)) for u in range(6) for i in rng.choice(40, 3 + 6 * u, replace=False)}
    rows = [(u, f"i{i}", n) for (u, i), n in plays.items()] + [(1, "unknown", 9), (77, "unknown", 3)]
    counts = spark.createDataFrame(rows, "user_id long, item_id string, frequency long")
    known = spark.createDataFrame([(0,), (0,), (3,), (None,)], "user_id long")
    found = {r["user_id"]: r for r in refresh_user_factors(counts, items, known).collect()}
    assert set(found) == set(range(6))
    for u, row in found.items():
        f = np.array([plays.get((u, i), 0) for i in range(40)], float)
        root = np.sqrt(1 + f)
        left = np.vstack([vectors * root[:, None], np.sqrt(0.1) * np.eye(4)])
        right = np.append(((f > 0) - biases.astype(float)) * root, np.zeros(4))
        np.testing.assert_allclose(row["features"], np.linalg.lstsq(left, right, rcond=None)[0], atol=1e-9)
        assert row["num_items"] == (f > 0).sum() and row["is_new"] == (u not in (0, 3))


def test_empty_model(spark):
    items = spark.createDataFrame([], "item_id string, features array<float>, bias float")
    counts = spark.createDataFrame([(1, "a", 2)], "user_id long, item_id string, frequency long")
    assert refresh_user_factors(counts, items, counts).count() == 0

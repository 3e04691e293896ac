"""Learned and approximate recommenders, on ratings built here with known structure."""

import random

import numpy as np
import pyarrow as pa

from folio.operators import predicted as P

SCHEMA = "user_name string, item string, rating int"


def planted(users=60, items=40, density=0.5, seed=5):
    """Ratings from two hidden tastes plus a little noise (made up for the test)."""
    rnd = random.Random(seed)
    taste = {f"u{u}": rnd.choice([0, 1]) for u in range(users)}
    kind = {f"t{i}": rnd.choice([0, 1]) for i in range(items)}
    rows = []
    for u in taste:
        for i in kind:
            if rnd.random() < density:
                base = 9 if taste[u] == kind[i] else 2
                rows.append((u, i, max(1, min(10, base + rnd.choice([-1, 0, 1])))))
    return rows


def test_best_unseen_items_without_scoring_all(spark):
    # User 2 has seen the largest items, user 3 all but one; items 4 and 5 are alike.
    items = spark.createDataFrame([(i, [8.0 / (1 + i), 0.5]) for i in range(4)] + [(i, [1.0, 0.5]) for i in (5, 4)] +
                                  [(i, [0.001 * i, 0.0]) for i in range(6, 400)], "id int, features array<float>")
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, -1.0]), (4, [1.0, 1.0])], "id int, features array<float>")
    seen = spark.createDataFrame([(1, 9), (2, 0), (2, 1), (2, 2), (2, 3)] + [(3, i) for i in range(400) if i != 7], "uid int, iid int")
    for start in (2, 1000):
        found = {(r.uid, r["rank"]): (r.iid, round(r.score, 4)) for r in P.best_unseen(users, items, seen, 2, start).collect()}
        assert found == {(1, 1): (0, 8.0), (1, 2): (1, 4.0), (2, 1): (4, 1.0), (2, 2): (5, 1.0), (3, 1): (7, 0.0)}


def test_few_scores_are_worked_out_for_large_factors():
    rnd = np.random.default_rng(1)
    vectors = rnd.random((20_000, 4)) * np.linspace(9, 1, 20_000)[:, None]
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    users = pa.table({"features": pa.array(rnd.random((30, 4)).tolist()), "least": [-np.inf] * 30, "seen": pa.array([[0]] * 30)})
    asked = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            asked.append(key)
            return super().__getitem__(key)

    who, item, _score = P._best_of(users, np.arange(20_000), vectors.view(Watched), 5)
    scores = np.array(users["features"].to_pylist()) @ vectors.T
    scores[:, 0] = -np.inf
    assert item.reshape(30, 5).tolist() == np.argsort(-scores, axis=1)[:, :5].tolist()
    assert max(key.stop for key in asked if isinstance(key, slice)) < 10_000

"""Centroid clustering against plain Python integers."""

import hashlib
import math
import random

from folio.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def brute(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    sums = {k: sum(d for _, d, c in found if c == k) for _, _, k in found}
    return sorted((i, k, d, sums[k], sum(sums.values()),
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, d, k in found)


def test_clusters_equal_plain_arithmetic(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.choice((-1, 1)) * 0.5 + rnd.gauss(0, 0.1) for _ in range(4)]) for i in range(300)]
    rows = [(i, [float.fromhex(x.hex()) for x in v]) for i, v in rows]
    rows += [(1000 + i, [0.25, -0.25, 0.0, 1.0]) for i in range(20)]  # ties
    rows += [rows[3], (2000, None), (2001, []), (2002, [0.1] * 5), (2003, [0.1, None, 0.1, 0.1]),
             (2004, [float("nan"), 0.1, 0.1, 0.1]), (2005, [float("inf"), 0.1, 0.1, 0.1])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    stored = [(r.vec_id, r.embedding) for r in table.collect()]  # single precision
    got = cluster_vectors(table.repartition(5), components=4, clusters=7, rounds=3)
    assert sorted(map(tuple, got.collect())) == brute(stored, 7, 3)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_few_vectors_and_odd_ids(spark):
    rows = [(None, [1.0, 1.0, 1.0, 1.0], "x", 1), (5, [0.0, 0.0, 0.0, 0.0], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: (r.cluster, r.distance, r.inertia) for r in cluster_vectors(table, components=4, clusters=1, rounds=0).collect()}
    assert got == {5: (0, 0, 4 * 256 ** 2), None: (0, 4 * 256 ** 2, 4 * 256 ** 2)}
    assert len(cluster_vectors(table, components=4).collect()) == 2
    assert cluster_vectors(table.limit(0), components=4).collect() == []
    large = spark.createDataFrame([(1, [1e30, 0.0, 0.0, 0.0], "x", 1)], SCHEMA)
    assert cluster_vectors(large, components=4).collect() == []

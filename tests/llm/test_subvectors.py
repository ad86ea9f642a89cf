"""Exact k-means against a plain version. All vectors are made up."""

import hashlib
import math

import numpy as np

from salescope.llm import subvectors


def brute_force(rows, k, rounds, seed=3):
    x = {i: [math.floor(1024 * c) for c in v] for i, v in rows}
    first = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [x[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in x.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: nearest(v) for i, v in x.items()}
    inertia = [sum(d for d, c in found.values() if c == i) for i in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (d, c) in found.items()}


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:250] = vectors[7]  # one vector many times
    vectors[250:300] = np.round(vectors[250:300])  # ties between centroids
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 7, [None] * 8, [float("nan")] * 8, [float("-inf")] * 8, [1e300] * 8]
    schema = "vec_id long, embedding array<double>, cluster string"
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(900 + i, v, "x") for i, v in enumerate(odd)], schema)
    for k in (1, 8):
        got = subvectors.cluster(df.repartition(7), k=k, dims=8, rounds=5)
        assert {tuple(r) for r in got.collect()} == brute_force(rows, k, 5)


def test_encoding_loses_nothing_and_widens_blocks_for_repeated_vectors():
    rng = np.random.default_rng(3)
    for x, width in ((rng.integers(-9, 9, (500, 16)), 1), (np.repeat(rng.integers(-9, 9, (5, 16)), 100, axis=0), 8)):
        chunk = subvectors.encode(list(range(500)), x)
        assert chunk.width == width
        assert (np.hstack([e[chunk.codes[:, b]] for b, e in enumerate(chunk.entries)]) == x).all()


def test_repeated_rows_missing_ids_and_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    df = spark.createDataFrame([(None, [1.0, 0.0]), (2**60 + 1, [0.0, 1.0]), (2**60 + 1, [0.0, 1.0])], schema)
    got = subvectors.cluster(df, k=8, dims=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (2**60 + 1, 0), (2**60 + 1, 0)]
    assert subvectors.cluster(df, dims=3).collect() == []

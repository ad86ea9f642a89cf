"""Digest trees against a plain version that rebuilds the whole tree. All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salescope.llm import manifest


def sha(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def up(nodes, place):
    """The root over ``nodes``, and the siblings of the node at ``place`` on its way there."""
    siblings = []
    while len(nodes) > 1:
        first = place - place % 3
        siblings += nodes[first:place] + nodes[place + 1 : first + 3]
        nodes, place = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], place // 3
    return nodes[0], siblings


def brute_force(rows):
    parts = {}
    for key, part, leaf, now in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf, now))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))

    def roots(changed="none", place=None, now=None):
        found = []
        for part in order:
            leaves = [leaf for _, leaf, _ in parts[part]]
            if part == changed:
                leaves[place] = now
            found.append(up(leaves, 0)[0])
        return found

    subroots = roots()
    out = []
    for i, part in enumerate(order):
        for place, (key, leaf, now) in enumerate(parts[part]):
            root, higher = up(subroots, i)
            proof = sha(*up([x for _, x, _ in parts[part]], place)[1], *higher)
            folded = up(roots(part, place, now), i)[0]
            out.append((key, leaf, subroots[i], root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_brute_force(spark, height):
    rng = random.Random(height)
    sizes = {"hot": 70, None: 4, "": 3, "é": 1, "z": 10, "Z": 9, "a": 2, "b": 1, "c": 1, "d": 1, "e": 28}
    rows = []
    for part, n in sizes.items():
        for _ in range(n):
            leaf = sha(str(rng.random()))
            rows.append((rng.randrange(10**6), part, leaf, leaf if rng.random() < 0.5 else sha("changed")))
    rows += [(None, "hot", sha("x"), sha("x"))] + [(5, "hot", sha("y"), sha("z"))] * 5  # repeated rows
    df = spark.createDataFrame(rows, "key long, part string, leaf string, now string").repartition(5)
    got = manifest.merkle_manifest(df).collect()
    
    def key(r):
        return [str(v) for v in r]

    assert sorted((tuple(r) for r in got), key=key) == sorted(brute_force(rows), key=key)


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(1, None, "ab", "ab")], "key int, part string, leaf string, now string")
    assert [tuple(r) for r in manifest.merkle_manifest(df).collect()] == [(1, "ab", "ab", "ab", sha(""), "ab", True)]
    none = manifest.merkle_manifest(df.limit(0))
    assert none.collect() == [] and none.dtypes[0] == ("key", "int")


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    df = spark.createDataFrame([("é", None), ("", "é"), ("é", ""), (None, "é")], "a string, b string")
    got = [r.d for r in df.select(manifest.row_digest([F.col("a"), F.col("b")]).alias("d")).collect()]
    assert got == [sha(t) for t in ("2:é-", "0:2:é", "2:é0:", "-2:é")]

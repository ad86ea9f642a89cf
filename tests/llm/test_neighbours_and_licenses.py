"""Nearest neighbours against brute force, licences on a small tree of made-up files."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import licenses, neighbours


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16))
    vectors[500:900] = vectors[20]  # one vector many times
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows += [(5000 + 50 * i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard int")
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(got) == set(range(0, 3000, 50))
    hits = 0
    for q, found in got.items():
        scores = (unit @ unit[q]).round(12)
        scores[q] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len(set(best) & {v for v, _ in found})
        assert len(found) == 5 and all(abs(scores[v] - s) < 1e-9 for v, s in found)
    assert hits / (5 * len(got)) > 0.95
    assert [v for v, _ in got[500]] == [20, 501, 502, 503, 504]


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(df, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).collect() == []


def test_query_blocks_do_not_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 64)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.random.default_rng(4).normal(size=(300, 8)))]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_own_notice_then_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/b/COPYING.txt", "intro\nLicensed under CC BY-NC 4.0."),
        ("a/b/c/x.py", "nothing here"),
        ("a/y.py", None),
        ("a/b/z.py", "Licensed under the Apache License, Version 2.0. More text follows."),
        ("ab/z.py", "this license is not the version of the work"),
        (None, "no licence"),
        ("a/y.py", None),
    ]
    df = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, license string")
    got = sorted((r.path or "", r.license, r.found_in) for r in licenses.license_scan(df, licenses.notice_templates(spark)).collect())
    assert got == [
        ("", None, None),
        ("LICENSE", "MIT", "LICENSE"),
        ("a/b/COPYING.txt", "CC-BY-NC-4.0", "a/b/COPYING.txt"),
        ("a/b/c/x.py", "CC-BY-NC-4.0", "a/b"),
        ("a/b/z.py", "Apache-2.0", "a/b/z.py"),
        ("a/y.py", "MIT", ""),
        ("a/y.py", "MIT", ""),
        ("ab/z.py", "MIT", ""),
    ]
    assert licenses.license_scan(df.limit(0), licenses.notice_templates(spark)).collect() == []


@pytest.mark.parametrize("n", [200, 5000])
def test_a_common_word_does_not_hide_a_notice(spark, n):
    rows = [(f"{i}.txt", f"and the river w{i} flows by the town") for i in range(n)]
    rows.append(("notice.txt", "And released under the MIT License."))
    got = licenses.license_scan(spark.createDataFrame(rows, "path string, text string"), licenses.notice_templates(spark))
    assert [(r.path, r.license, r.score > 0.95) for r in got.where("license is not null").collect()] == [("notice.txt", "MIT", True)]


def test_full_licence_files_apply_to_their_folders(spark):
    # Holders are made up; the MIT text has them in several lines, as is usual after many years.
    holders = "".join(f"Copyright (c) {y} Ada Quillfeather{y} and the Zorbex{y} authors\n" for y in range(2001, 2009))
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "Apache-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "ISC"]
    rows = [(f"x{i}.txt", f"the river w{i} and this software") for i in range(300)]
    for name in names:
        text = (licenses.TEXTS / f"{name}.txt").read_text()
        rows += [(f"{name}/LICENSE", f"The Zorbex project\n{holders}\n{text}"), (f"{name}/src/a.py", "nothing")]
    got = licenses.license_scan(spark.createDataFrame(rows, "path string, text string"), licenses.notice_templates(spark))
    found = {r.path: (r.license, r.found_in) for r in got.where("license is not null").collect()}
    assert found == {p: x for n in names for p, x in ((f"{n}/LICENSE", (n, f"{n}/LICENSE")), (f"{n}/src/a.py", (n, n)))}


def test_affero_licence_is_told_from_the_general_one(spark):
    gpl = (licenses.TEXTS / "GPL-3.0.txt").read_text()
    # A stand-in for the Affero licence, whose text is that of the general one but for its title and a section.
    affero = gpl.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE").replace("Use with the GNU Affero", "Remote Network Interaction; Use with the GNU")
    rows = [(f"x{i}.txt", f"the river w{i} and this software") for i in range(300)]
    rows += [("a/LICENSE", affero), ("g/COPYING", gpl), ("h/COPYING", gpl.replace("your program", "this program"))]
    got = licenses.license_scan(spark.createDataFrame(rows, "path string, text string"), licenses.notice_templates(spark))
    found = {r.path: r.license for r in got.where("license is not null").collect()}
    assert found == {"a/LICENSE": "AGPL-3.0", "g/COPYING": "GPL-3.0", "h/COPYING": "GPL-3.0"}


def test_scores_equal_brute_force(spark):
    rng = random.Random(9)
    words = "licensed under the mit license river stone town and of version 2.0 3 gpl".split()
    files = [(f"{i}.txt", "\n".join(" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(4))) for i in range(150)]
    files += [("150.txt", "license license under the mit"), ("151.txt", "mit " * 5000)]
    templates = [("A", "licensed under the mit license"), ("B", "under the gpl license version 3"), ("C", "under the gpl license version 3")]
    idf = {}
    for _, text in files:
        for word in set(text.split()):
            idf[word] = idf.get(word, 0) + 1
    idf = {w: math.log((len(files) + 1) / (n + 1)) + 1 for w, n in idf.items()}

    def vector(text):
        return {w: n * idf[w] for w, n in Counter(text.split()).items()}

    def cosine(a, b):
        return sum(a[w] * b.get(w, 0) for w in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    want = {}
    for path, text in files:
        scores = [(-round(cosine(vector(line), vector(t)), 9), name) for line in text.split("\n") for name, t in templates if line.strip()]
        score, name = min(scores)
        want[path] = (name, -score) if -score >= 0.8 else (None, None)
    got = licenses.license_scan(
        spark.createDataFrame(files, "path string, text string"), spark.createDataFrame(templates, "license string, text string")
    )
    found = {r.path: (r.license, r.score and round(r.score, 9)) for r in got.collect()}
    assert found == want and {w[0] for w in want.values()} == {"A", "B", None}

"""Repeated passages against brute force; source mixing by its shares. All texts are made up."""

import random

import numpy as np

from salescope.llm import mixing, repeats


def brute_force(texts, window):
    seen = {}
    words = {d: (t or "").encode().split() for d, t in texts.items()}
    for w in words.values():
        for i in range(len(w) - window + 1):
            seen[tuple(w[i : i + window])] = seen.get(tuple(w[i : i + window]), 0) + 1
    left = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        left[d] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    return left


def test_removal_equals_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "bb", "é", "word", "X"]) + str(rng.randint(0, 40))
    shared = [" ".join(word() for _ in range(n)) for n in (34, 35, 36, 60)]
    texts = {1: None, 2: "", 3: "a " * 34, 4: "b " * 40, 5: " \n "}
    for d in range(10, 60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 50))) for _ in range(3)]
        texts[d] = f"{parts[0]}\n{rng.choice(shared)}\t{parts[1]}  {rng.choice(shared)} {parts[2]}"
    texts[60] = texts[10]
    df = spark.createDataFrame([(d, t, "own") for d, t in texts.items()], "doc_id long, text string, hits string").repartition(4)
    got = {r.doc_id: r for r in repeats.remove_repeats(df, 35).collect()}
    assert len(got) == len(texts)
    for d, (n, removed, left) in brute_force(texts, 35).items():
        assert (got[d].n_words, got[d].n_removed, got[d].hits) == (n, removed, "own")
        assert (got[d].text or "").encode().split() == left
        if not removed:
            assert got[d].text == texts[d]


def test_long_documents_are_hashed_in_pieces(monkeypatch):
    text = " ".join(map(str, range(500)))
    whole = [tuple(h) for _, hs in repeats.window_hashes(text, 7, 7) for h in hs]
    monkeypatch.setattr(repeats, "PIECE_WORDS", 64)
    assert [tuple(h) for _, hs in repeats.window_hashes(text, 7, 7) for h in hs] == whole and len(set(whole)) == 494


def test_alike_windows_with_very_long_words_stay(spark):
    # The two long words are made so that many sums over letters cannot tell them apart.
    bits = [i.bit_count() % 2 for i in range(2048)]
    same = " ".join(f"w{i}" for i in range(34))
    texts = [f"{same} {''.join('ab'[b ^ flip] for b in bits)}" for flip in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(docs, 35).collect()] == [0, 0]


def test_a_passage_in_every_document_travels_once_for_each_pack():
    hashes = np.tile(np.random.default_rng(1).integers(1, 1 << 63, 35, dtype=np.uint64), 1000)[:, None]
    at = np.tile(np.arange(35), 1000)
    rows = repeats._rows([(np.repeat(np.arange(1000), 35), hashes, at, at % 18 == 0)], 4, 4).to_pylist()
    looked_up = sum(len(r["hashes"]) // 4 for r in rows if r["probe"])
    assert looked_up == 33 * 1000  # what no mark of these texts settles
    hashes = np.tile(hashes, 2)
    rows = repeats._rows([(np.repeat(np.arange(1000), 35), hashes, at, np.ones(35_000, bool))], 4, 16).to_pylist()
    assert sum(len(r["hashes"]) // 16 for r in rows) == 35 and sum(r["probe"] for r in rows) == 1


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert repeats.remove_repeats(empty).collect() == []
    assert mixing.mix_sources(empty, mixing.temperature_weights(empty)).collect() == []


def test_mixture_follows_the_weights(spark):
    rows = [(i, f"text {i}", s, i) for i, s in enumerate(["big"] * 6000 + ["small"] * 300 + [None] * 300 + ["out"] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy long")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("out", 0.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, size=2.0, seed=1)
    assert mixed.columns == docs.columns
    got = mixed.collect()
    share = {s: sum(r.source == s for r in got) / 13300 for s in ("big", "small", None, "out")}
    assert abs(share["big"] - 0.25) < 0.02 and abs(share["small"] - 0.5) < 0.03 and abs(share[None] - 0.25) < 0.02
    assert share["out"] == 0
    assert sorted(got) != got  # shuffled
    again = mixing.mix_sources(docs.repartition(7), weights, size=2.0, seed=1).collect()
    key = lambda r: r.doc_id
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_repetitions_are_poisson(spark):
    docs = spark.createDataFrame([(i, "t", "a") for i in range(20000)], "doc_id long, text string, source string")
    one = spark.createDataFrame([("a", 3.0)], "source string, weight double")
    times = {r.doc_id: r["count"] for r in mixing.mix_sources(docs, one).groupBy("doc_id").count().collect()}
    counts = [sum(1 for i in range(20000) if times.get(i, 0) == k) / 20000 for k in range(4)]
    assert all(abs(a - b) < 0.015 for a, b in zip(counts, (0.3679, 0.3679, 0.1839, 0.0613)))

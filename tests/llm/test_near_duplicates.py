"""SimHash groups against a brute-force search. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from salescope.llm import repeats, simhash
from salescope.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string"  # a column with a name used inside the operator


def brute_force(rows, max_bits):
    prints = {}
    for doc, text, _ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {(d, f"{prints[d]:016x}", group[d]) for d in prints}


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_groups_equal_brute_force(spark, max_bits):
    rng = random.Random(3)
    rows = [(1, None, "x"), (2, "", None), (3, " \t\n", "x"), (4, "Two Words", "x"), (5, "two  words", "x")]
    for i in range(30):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(120)]
        for copy in range(4):
            rows.append((100 + 4 * i + copy, " ".join(words), "x"))
            words[rng.randrange(120)] = "changed"
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {tuple(r) for r in simhash.near_duplicates(df, 4, max_bits).collect()}
    assert got == brute_force(rows, max_bits)
    stay = simhash.near_distinct(df, 4, max_bits)
    assert stay.columns == df.columns
    assert {r.doc_id for r in stay.collect()} == {g[2] for g in got}


def test_common_values_are_split_without_losing_links(spark, monkeypatch):
    rng = random.Random(8)
    same, prints = rng.getrandbits(40), set()
    for _ in range(1500):  # fingerprints that share 40 bits
        fp = rng.getrandbits(24) << 40 | same
        prints |= {fp, fp ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    signed = [(fp - (1 << 64) if fp >> 63 else fp,) for fp in prints]
    df = spark.createDataFrame(signed, "fp long").repartition(5)
    split = []
    whole = simhash._split_values
    monkeypatch.setattr(simhash, "_split_values", lambda *a: split.append(1) or whole(*a))

    def groups():
        return {r.node: r.component for r in connected_components(simhash.close_pairs(df, 4).toDF("a", "b")).collect()}

    want = groups()
    monkeypatch.setattr(simhash, "HOT", 64)
    assert groups() == want and split == [1] and len(want) > 1000


def test_repeated_rows_leave_one_that_keeps_its_text(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(rng.choice("abcdefghij") * rng.randint(1, 6) for _ in range(80)) for _ in range(4))
    # Rows 1 and 2 are stored twice, 7 is a copy of 1, two texts share the id 3, and two rows have no id.
    rows = [(1, a), (1, a), (7, a), (2, b), (2, b), (3, c), (3, d), (3, d), (None, "no id"), (None, "no id")]
    stay = simhash.near_distinct(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    want = sorted([(1, a), (2, b), (3, c), (3, d), (0, "no id"), (0, "no id")])
    assert sorted((r.doc_id or 0, r.text) for r in stay.collect()) == want
    assert sorted((r.doc_id or 0, r.text) for r in repeats.remove_repeats(stay, window=35).collect()) == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [100, 10**6, 10**10])
@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_planned_parts_miss_no_pair(n, max_bits):
    parts = simhash.plan_parts(n, np.full((64, 64), n / 4) + np.eye(64) * n / 4, max_bits)
    rng = random.Random(n)
    for _ in range(500):
        differ = sum(1 << b for b in rng.sample(range(64), max_bits))
        assert any((differ & mask).bit_count() <= threshold for mask, threshold in parts)


def test_large_groups_are_linked_without_all_pairs():
    fps = np.array([1 << i for i in range(60)], np.int64)  # each two bits from the others
    links = simhash.spanning_links(fps, 2)
    assert links.shape == (2, 59)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(50)] + [(200, 100), (100, 100), (None, 7), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 200: 100}

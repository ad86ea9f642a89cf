"""The corpus pipeline's stages, each on its own input, and the whole of it on stored tables."""

import random

import pytest
from conftest import data_dir

import corpus_pipeline
from salescope.sources.tables import read_table

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(n))


def documents(spark, texts):
    rows = [(i, None if i % 5 == 0 else f"s{i % 3}", "en", None if t is None else len(t), t) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def test_good_documents_stay(spark):
    folder = data_dir("sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    out = corpus_pipeline.keep_good(spark, docs, folder)
    assert out.columns == docs.columns
    left = {r.doc_id for r in out.select("doc_id").collect()}
    marks = {r.doc_id: r.quality for r in labels.collect()}
    good, bad = ([d in left for d, q in marks.items() if q == mark] for mark in (1, 0))
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_one_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(1)
    long, other = prose(rng, 900), prose(rng, 300)
    texts = [(4, long), (2, long + " end"), (2, long + " end"), (9, other), (7, None), (8, ""), (6, prose(rng, 3))]
    out = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in out.collect()) == [2, 6, 7, 9]
    assert [f.name for f in out.schema] == ["doc_id", "source", "lang", "n_chars", "text"]


def test_repeated_passages_are_cut_and_empty_remains_go(spark):
    rng = random.Random(2)
    shared, start, end = prose(rng, 50), prose(rng, 20), prose(rng, 20)
    texts = [(1, f"{start} {shared} {end}"), (2, shared), (3, f"{end} x"), (4, None), (5, "")]
    out = corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "")
    left = {r.doc_id: (r.text, r.n_chars) for r in out.collect()}
    rest = f"{start} {end}"
    assert left == {1: (rest, len(rest)), 3: (f"{end} x", len(end) + 2), 4: (None, None), 5: ("", 0)}


def test_mixture_repeats_whole_rows(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(600)] + [(600, None), (601, ""), (1, "text 1")])
    out = corpus_pipeline.mix_evenly(spark, docs, "")
    assert out.columns == docs.columns
    rows = [tuple(r) for r in out.collect()]
    assert set(rows) <= {tuple(r) for r in docs.collect()} and 500 < len(rows) < 700


def test_encoded_texts_come_back(spark):
    docs = documents(spark, [(1, "One text."), (1, "One text."), (2, None), (3, "")])
    rows = corpus_pipeline.encode(spark, docs, "").collect()
    assert [r.doc_id for r in rows] == [1, 1, 2, 3] and all(r.exact and r.n_ids == len(r.ids) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_stages(spark, folder):
    out = corpus_pipeline.run(spark, data_dir(folder))
    known = {r.doc_id for r in read_table(spark, data_dir(folder), "documents").select("doc_id").collect()}
    rows = out.collect()
    assert len(known) / 2 < len(rows) <= 1.2 * len(known)
    assert {r.doc_id for r in rows} <= known and all(r.exact for r in rows)

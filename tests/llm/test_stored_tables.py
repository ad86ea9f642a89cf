"""Queries over stored tables, odd rows included, against plain Python over the same rows."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from conftest import data_dir

from salescope.llm import pieces, queries
from salescope.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def texts(spark, folder):
    rows = read_table(spark, data_dir(folder), "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@FOLDERS
@pytest.mark.parametrize("query, groups, group, least", [("document_quality", 3, 1, 0.5), ("document_toxicity", 4, 2, 0.3)])
def test_scores_and_held_out_documents(spark, folder, query, groups, group, least):
    rows = getattr(queries, query)(spark, data_dir(folder)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts(spark, folder))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % groups == group)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)


@FOLDERS
def test_digests_of_texts_without_repeated_passages(spark, folder):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t) for d, t in texts(spark, folder).items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[d] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    rows = queries.without_repeated_passages(spark, data_dir(folder)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected and len(rows) == len(words)


@FOLDERS
def test_ids_of_stored_texts(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = queries.piece_ids(spark, data_dir(folder)).collect()
    assert {r.doc_id: r.ids for r in rows} == {d: model.encode(t) for d, t in texts(spark, folder).items()}


@FOLDERS
def test_edited_texts_of_stored_documents(spark, folder):
    known = texts(spark, folder)
    ids = sorted(known)
    expected = {}
    for d, after in zip(ids, ids[1:] + ids[:1]):
        n = len(known[d]) // 4
        edited = known[d][: len(known[d]) - n] + known[after][:n]
        expected[d] = (len(known[d]), hashlib.sha256(edited.encode()).hexdigest())
    rows = queries.edit_fingerprint_survival(spark, data_dir(folder)).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == expected
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in rows)

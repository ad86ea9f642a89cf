"""Chunks of a giant text give the ids that the model's library gives for the whole text."""

import random
import struct

import pytest
import sentencepiece

from salescope.llm import best_paths, pieces


def field(number, data):
    assert len(data) < 1 << 14
    size = bytes([len(data)]) if len(data) < 128 else bytes([len(data) & 127 | 128, len(data) >> 7])
    return bytes([number << 3 | 2]) + size + data


def unigram_model(names, byte_pieces):
    """A small unigram model made up for the test; its scores are eighths, so that sums are exact."""
    rng = random.Random(4)
    rows = [("<unk>", 0.0, 2)] + [(n, -rng.randrange(8, 60) / 8, 1) for n in names]
    rows += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] if byte_pieces else []
    model = b"".join(field(1, field(1, n.encode()) + b"\x15" + struct.pack("<f", s) + b"\x18" + bytes([k])) for n, s, k in rows)
    trainer = b"\x18\x01" + (b"\x98\x02\x01" if byte_pieces else b"")  # unigram; unknown characters as bytes
    return model + field(2, trainer) + field(3, field(1, b"identity") + b"\x20\x00")


@pytest.mark.parametrize("byte_pieces", [False, True])
def test_ids_equal_the_library(spark, tmp_path, byte_pieces):
    rng = random.Random(7)
    names = {"▁", *"abc", *("".join(rng.choices("▁abc", k=rng.randrange(2, 7))) for _ in range(60)), "aa", "aaa"}
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_model(sorted(names), byte_pieces))
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices("abc é語", [9, 9, 9, 5, 1, 1], k=rng.randrange(1, 200))) for _ in range(60)]
    texts += ["a" * 100, "é" * 50, " " * 40, "", None, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' ids", "1 key", "2 k")
    for chunk in (3, 16):
        rows = best_paths.encode_best_paths(docs, str(path), chunk=chunk).collect()
        assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t or "") for i, t in enumerate(texts)}
        assert len(rows) == len(texts) and rows[0].key == 1


def test_other_models_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with pytest.raises(ValueError, match="unigram"):
        best_paths.encode_best_paths(docs, pieces.default_model())

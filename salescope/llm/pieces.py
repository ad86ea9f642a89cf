"""Encode texts into the ids of a SentencePiece model, and decode them.

A piece never holds a space after another character, so the ids of a text are those of its
words, each taken with the spaces before it, one after the other.  Long documents are
therefore worked through in parts cut before a space, and a word that comes back is looked up
instead of being encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import free_name, in_small_batches

SPACE = "▁"  # how a model writes a space
SPACED_WORD = re.compile(r" +[^ ]*")
PART = 1 << 20  # characters of a document that are taken apart at once
REMEMBERED = 200_000  # words whose ids a task keeps


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Encoder:
    """Encodes whole texts with one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}  # words and their ids, four bytes each
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        names = list(names)
        self.opens = np.array([n.startswith(SPACE) for n in names])
        self.last_space = self.pieces.encode("a ")[len(self.pieces.encode("a")) :]
        # Whether words can be encoded apart, and a text's first word has a space put before it.
        self.by_word = (
            not any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names)
            and self.pieces.encode("a") == self.pieces.encode("b a")[len(self.pieces.encode("b")) :]
            and self.pieces.encode(" a") == self.pieces.encode("b  a")[len(self.pieces.encode("b")) :]
        )

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if not self.by_word or SPACE in text:
            return np.array(self.pieces.encode(text), np.int32)
        return np.concatenate([np.zeros(0, np.int32), *map(self._words, _parts(text))])

    def _words(self, part: str) -> np.ndarray:
        """The ids of a part of a text, which is not empty."""
        words = part.split(" ") if "  " not in part and part[0] != " " else [w[1:] for w in SPACED_WORD.findall(" " + part)]
        missing = set(words).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = set(words)
        self._learn(list(missing))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w and " " not in w]
        for i in range(0, len(plain), 5000):
            # Encoded in one go; each word begins with the only piece that opens with a space.
            some = plain[i : i + 5000]
            ids = np.array(self.pieces.encode(" ".join(some)), np.int32)
            cuts = [*(np.flatnonzero(self.opens[ids]) * 4).tolist(), len(ids) * 4]
            self.known.update(zip(some, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:]))))
        for w in words:
            if not w or " " in w:
                self.known[w] = np.array(self.pieces.encode(w) if w else self.last_space, np.int32).tobytes()


def _parts(text: str):
    """Parts of a text, each without the first of the spaces it was cut at."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + PART)
        while end > 0 and text[end - 1] == " ":
            end = text.find(" ", end + 1)
        yield text[start : end if end > 0 else len(text)]
        start = end + 1 if end > 0 else len(text)


@cache
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str, column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``column``.

    They are the ids that the model's own library gives for the text.  Null and empty texts
    have none.  ``model_path`` is read once where the job is started.
    """
    model = _read(model_path)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([_encoder(model).encode(t) for t in texts], dtype=object)

    return in_small_batches(docs).withColumn(column, encode("text"))


def decode_ids(encoded: DataFrame, model_path: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ids stand for in ``column``; null ids give an empty text."""
    model = _read(model_path)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([_encoder(model).pieces.decode([] if r is None else r.tolist()) for r in rows], dtype=object)

    return in_small_batches(encoded).withColumn(column, decode(ids))


def encode_checked(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` without ``text`` but with ``ids``, ``n_ids`` and ``exact``: whether decoding gives the text back.

    A text that holds the model's own sign for a space does not come back exactly.  Columns of
    these names are replaced.  Words are remembered within a task only, so workers that wait for
    their next task hold none.
    """
    model, name = _read(model_path), free_name(docs, "_encoded")

    @F.pandas_udf("ids array<int>, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model)
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            exact = [encoder.pieces.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "exact": exact})

    encoded = in_small_batches(docs).withColumn(name, encode("text")).drop("text", "ids", "n_ids", "exact")
    return encoded.select("*", f"{name}.ids", F.size(f"{name}.ids").alias("n_ids"), f"{name}.exact").drop(name)

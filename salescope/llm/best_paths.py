"""Encode giant texts with a SentencePiece unigram model, many tasks working on one text.

Such a model splits a text into the pieces of greatest total score.  A text is cut into chunks,
and a piece may reach over a cut, so a chunk can be entered at any of its first few characters
and left at any of the first few after it.  The best score between each way in and each way out
makes a small matrix.  Products of these matrices, with maximum for sum and sum for product, can
be grouped at will and give the best score of every way into every chunk.  From there each chunk
finds its pieces by itself.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import free_name, in_small_batches, kept

CHUNK = 1 << 16  # characters of a text that one step works on
NEVER = -(1 << 61)  # score of what cannot be reached
SCALE = 1 << 20  # scores are whole multiples of its inverse, so sums do not depend on their order
UNKNOWN_PENALTY = 10  # how far an unknown character scores below the worst piece
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # kinds of pieces in a model file
UNIGRAM = 1  # kind of model in a model file


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, data[at : at + size]
            at += size


class Unigram:
    """The pieces of a unigram model, and the steps that encode a chunk with them."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, tuple[int, int]] = {}
        self.bytes: dict[int, int] = {}
        kind, self.unknown = UNIGRAM, 0
        number = 0
        for field, value in _fields(model):
            if field == 2:
                kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 1:
                piece = dict(_fields(value))
                name, sort = piece[1].decode(), piece.get(3, NORMAL)
                if sort == USER_DEFINED:
                    raise ValueError("models with user-defined pieces are not supported")
                if sort == NORMAL:
                    self.pieces[name] = round(struct.unpack("<f", piece.get(2, bytes(4)))[0] * SCALE), number
                elif sort == BYTE:
                    self.bytes[int(name[1:-1], 16)] = number
                elif sort == UNKNOWN:
                    self.unknown = number
                number += 1
        if kind != UNIGRAM:
            raise ValueError("not a unigram model: its ids do not follow from scores alone")
        self.longest = max(map(len, self.pieces))
        self.unknown_score = min(score for score, _ in self.pieces.values()) - UNKNOWN_PENALTY * SCALE

    def _pieces_at(self, text: str, at: int) -> Iterator[tuple[int, int, int]]:
        """End, score and id of each piece that the text holds at a position; -1 for an unknown character."""
        known = False
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            piece = self.pieces.get(text[at:end])
            if piece:
                known |= end == at + 1
                yield end, *piece
        if not known:
            yield at + 1, self.unknown_score, -1

    def transfer(self, text: str, own: int) -> np.ndarray:
        """Best score from each way into the first ``own`` characters to each way out of them."""
        n = self.longest
        best = np.full((own + n, n), NEVER)
        best[range(n), range(n)] = 0
        for at in range(own):
            for end, score, _ in self._pieces_at(text, at):
                np.maximum(best[end], best[at] + score, out=best[end])
        return np.where(best[own:] > NEVER // 2, best[own:], NEVER).T

    def follow(self, text: str, own: int, start: np.ndarray) -> tuple[list[int], list[tuple[int, int] | None]]:
        """For each position the way in that its best path took, and that path's last piece.

        Of equally good pieces that end at a position the longest is taken, as the library does.
        """
        best = start.tolist() + [NEVER] * own
        entry, last = list(range(len(best))), [None] * len(best)
        for at in range(own):
            if best[at] > NEVER // 2:
                for end, score, piece in self._pieces_at(text, at):
                    if best[at] + score > best[end]:
                        best[end], entry[end], last[end] = best[at] + score, entry[at], (at, piece)
        return entry, last

    def ids(self, text: str, own: int, start: np.ndarray, way_out: int) -> list[int]:
        """The ids of the pieces that begin in the first ``own`` characters."""
        last, at, found = self.follow(text, own, start)[1], own + way_out, []
        while last[at]:
            at, piece = last[at]
            if piece >= 0:
                found.append(piece)
            elif self.bytes:
                found.extend(self.bytes[b] for b in reversed(text[at].encode()))
            else:
                found.append(self.unknown)
        return found[::-1]


@cache
def _unigram(model: bytes) -> Unigram:
    return Unigram(model)


def _ways_in(chunks: pd.DataFrame) -> pd.DataFrame:
    """The best score of each way into each chunk of a text, from the chunks' matrices."""
    chunks, starts = chunks.sort_values("k"), []
    for step in chunks["step"]:
        step = np.frombuffer(step, np.int64)
        step = step.reshape(int(len(step) ** 0.5), -1)
        if not starts:
            score = np.full(len(step), NEVER)
            score[0] = 0
        starts.append(score.tobytes())
        score = np.maximum((score[:, None] + step).max(axis=0), NEVER)
    return chunks[["key", "k"]].assign(start=starts)


def _ways_out(chunks: pd.DataFrame) -> pd.DataFrame:
    """The way out that the best path of a text takes from each chunk, followed back from the text's end."""
    chunks, way, ways = chunks.sort_values("k", ascending=False), 0, []
    for entries in chunks["entries"]:
        ways.append(way)
        way = int(entries[way])
    return chunks[["key", "k"]].assign(way_out=ways)


def encode_best_paths(docs: DataFrame, model_path: str, column: str = "ids", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with the ids of each whole ``text`` in ``column``, which is replaced if it exists.

    Texts of up to ``chunk`` characters are encoded by the model's own library.  Longer ones are
    worked on in chunks, once for all rows that share a text; their ids are those of the library
    unless its rounding of long sums decides between nearly equal splits.  Null and empty texts
    have no ids, and repeated rows stay.  Models of another kind than unigram, and those with
    user-defined pieces, raise a ``ValueError``.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    unigram = Unigram(model)
    ahead = unigram.longest - 1

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([_unigram(model).library.encode(t or "") for t in texts], dtype=object)

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        plain = map(_unigram(model).library.normalize, texts)
        return pd.Series([[t[a : a + chunk + ahead] for a in range(0, len(t), chunk)] for t in plain], dtype=object)

    @F.pandas_udf("binary")
    def step(texts: pd.Series) -> pd.Series:
        return pd.Series([_unigram(model).transfer(t, min(len(t), chunk)).tobytes() for t in texts], dtype=object)

    @F.pandas_udf("array<int>")
    def entries(texts: pd.Series, starts: pd.Series) -> pd.Series:
        sizes = [min(len(t), chunk) for t in texts]
        rows = zip(texts, sizes, starts)
        return pd.Series([_unigram(model).follow(t, n, np.frombuffer(s, np.int64))[0][n:] for t, n, s in rows], dtype=object)

    @F.pandas_udf("array<int>")
    def trace(texts: pd.Series, starts: pd.Series, ways: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ways)
        return pd.Series(
            [_unigram(model).ids(t, min(len(t), chunk), np.frombuffer(s, np.int64), w) for t, s, w in rows], dtype=object
        )

    docs = in_small_batches(docs.drop(column))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    key = free_name(docs, "_text_key")
    giant = docs.where(is_long).withColumn(key, F.sha2("text", 256))
    texts = giant.groupBy(F.col(key).alias("key")).agg(F.first("text").alias("text"))
    chunks = kept(texts.select("key", F.posexplode(cut("text")).alias("k", "chunk")).repartition("key", "k"))
    steps = chunks.select("key", "k", step("chunk").alias("step"))
    starts = kept(steps.groupBy("key").applyInPandas(_ways_in, "key string, k int, start binary"))
    begun = chunks.join(starts, ["key", "k"])
    ways = begun.select("key", "k", entries("chunk", "start").alias("entries"))
    ways = ways.groupBy("key").applyInPandas(_ways_out, "key string, k int, way_out int")
    traced = begun.join(ways, ["key", "k"]).select("key", F.struct("k", trace("chunk", "start", "way_out").alias("ids")).alias("part"))
    whole = traced.groupBy("key").agg(F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias(column))
    if not unigram.bytes:  # a run of unknown characters has one id
        ids, unknown = F.col(column), unigram.unknown
        first = F.filter(ids, lambda x, i: (x != unknown) | (i == 0) | (F.get(ids, i - 1) != unknown))
        whole = whole.withColumn(column, first)
    encoded = giant.join(whole.withColumnRenamed("key", key), key).drop(key)
    return docs.where(~is_long).withColumn(column, encode("text")).unionByName(encoded)

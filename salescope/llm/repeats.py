"""Remove passages that occur more than once in a collection.

A passage of ``window`` words that occurs twice contains, in either place, one whole block
of about half its length that starts at a multiple of the block length.  So the blocks of
all documents are indexed, every position of every document is looked up in the index, and
only around the hits are whole windows compared, by 128 bits made from digests of their words.
Touching repeated windows make up the longest exact repeats.

Positions travel between tasks as packed arrays, a few bytes for each word.  A passage that
repeats among the texts at hand is settled there, and only one sign of it travels, so one that
occurs in every document reaches no task as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import broadcast_if_small, free_name, in_small_batches, kept

WORDS_A_PART = 1 << 26  # words whose lookups meet in one part at most; a part holds only the marks among them
PIECE_WORDS = 1 << 16  # words of a document that are hashed at once
FLUSH_WORDS = 1 << 18  # words whose lookups are packed together
REMEMBERED = 1 << 15  # words whose digest a Python worker keeps
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PACKED = "part int, probe boolean, unit long, hashes binary, twice binary, docs binary, counts binary, places binary"
_FOUND = "unit long, docs binary, counts binary, places binary"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}


def repeated_runs(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where the repeated passages are: ``doc_id`` and ``runs``, for documents that have any.

    ``runs`` holds pairs of 64-bit integers: the first word and the word after the last of
    each longest stretch covered by windows of ``window`` words that also start elsewhere.
    Words are separated by ASCII white space; null texts have none.
    """
    docs = in_small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    words = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // 6
    parts = max(int(words // WORDS_A_PART) + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    block = (window + 1) // 2

    def blocks(text: str, _) -> Iterator[tuple]:
        for first, hashes in window_hashes(text, block, window):
            at = np.arange(first, first + len(hashes))
            yield hashes[:, :1], at, at % block == 0

    def candidates(text: str, hits: bytes) -> Iterator[tuple]:
        near = np.unpackbits(np.frombuffer(hits, np.uint8)).astype(bool)
        for first, hashes in window_hashes(text, window, window):
            at = np.arange(first, first + len(hashes))
            use = _any_within(near, at, at + window - block + 1)
            yield hashes[use], at[use], np.ones(use.sum(), bool)

    hits = kept(_found_elsewhere(docs.withColumn("hits", F.lit(b"")), blocks, parts, 4))
    near = docs.join(broadcast_if_small(_by_document(hits, _bitmap), F.length("hits")), "doc_id")
    again = _found_elsewhere(near, candidates, parts, 16)
    return _by_document(again, lambda at: covered(at, window).tobytes()).withColumnRenamed("hits", "runs")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` without the words covered by windows of ``window`` words that also occur elsewhere.

    All occurrences are removed, judged on the texts as they came in.  White space between
    words that stay next to each other is kept, and a text without repeats is unchanged.
    Adds ``n_words`` and ``n_removed`` (replacing columns of these names).  Documents with a
    null id are left alone; so are null texts, which have no words.  Rows that share an id
    are read as separate documents but lose the same words, so ids should be unique.
    """
    runs = kept(repeated_runs(docs, window))
    name = free_name(docs, "_runs")
    runs = broadcast_if_small(runs, F.length("runs")).withColumnRenamed("runs", name)
    joined = docs.drop("n_words", "n_removed").join(runs, "doc_id", "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, r) for t, r in zip(texts, runs)], columns=["text", "n_words", "n_removed"])

    done = free_name(docs, "_cut")
    kept_columns = [F.col(f"{done}.text").alias("text") if c == "text" else c for c in joined.columns if c != name]
    return joined.withColumn(done, cut("text", name)).select(*kept_columns, f"{done}.n_words", f"{done}.n_removed")


def _cut(text: str | None, runs: bytes | None) -> tuple[str | None, int, int]:
    data = (text or "").encode()
    words = data.split()
    if not runs:
        return text, len(words), 0
    pieces, at, word, removed = [], 0, 0, 0
    ends = _word_ends(data)
    for first, after in np.frombuffer(runs, np.int64).reshape(-1, 2).tolist():
        after = min(after, len(words))
        if word < first:
            pieces.append(data[at : ends[first - 1]])
        removed += max(0, after - first)
        at, word = ends[after - 1], after
    pieces.append(data[at:])
    return b"".join(pieces).strip().decode(), len(words), removed


def _word_ends(data: bytes) -> np.ndarray:
    letters = np.frombuffer(data + b" ", np.uint8)
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def covered(starts: np.ndarray, window: int) -> np.ndarray:
    """The stretches of words that windows beginning at ``starts`` cover, as rows of (first, after)."""
    starts = np.unique(starts)
    new = np.flatnonzero(np.diff(starts) > window)
    return np.stack([starts[np.append(0, new + 1)], starts[np.append(new, len(starts) - 1)] + window], axis=1)


def _any_within(bits: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether any of ``bits`` from ``start`` to before ``end`` is set."""
    total = np.concatenate([[0], np.cumsum(bits)])
    return total[np.minimum(end, len(bits))] > total[np.minimum(start, len(bits))]


def _bitmap(at: np.ndarray) -> bytes:
    bits = np.zeros(at.max() + 1, np.uint8)
    bits[at] = 1
    return np.packbits(bits).tobytes()


def window_hashes(text: str | None, length: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Two 64-bit hashes of every ``length`` consecutive words, in pieces with the position of the first.

    They are sums of the words' digests, weighted by position.  Texts of fewer than ``least``
    words have none.
    """
    words = (text or "").encode().split()
    if len(words) < least:
        return
    for first in range(0, len(words) - length + 1, PIECE_WORDS):
        some = words[first : first + PIECE_WORDS + length - 1]
        digests = np.frombuffer(b"".join(map(_digests.__getitem__, some)), np.uint64).reshape(-1, 2)
        up, down = (p[: len(some), None] for p in _powers(len(some)))
        sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(digests * up, axis=0, dtype=np.uint64)])
        hashes = (sums[length:] - sums[:-length]) * down[: len(some) - length + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        yield first, hashes ^ (hashes >> np.uint64(32))


class _Digests(dict):
    """128-bit digests of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> bytes:
        digest = blake2b(word, digest_size=16).digest()
        if len(word) < 64 and len(self) < REMEMBERED:
            self[word] = digest
        return digest


_digests = _Digests()
_known: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, ``n`` at least."""
    if len(_known[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 17), base, np.uint64)
            steps[0] = 1
            _known[i] = np.cumprod(steps, dtype=np.uint64)
    return _known


def _found_elsewhere(docs: DataFrame, hashes_of: Callable, parts: int, hash_bytes: int) -> DataFrame:
    """The positions whose hash is also marked at another position.

    ``hashes_of(text, hits)`` yields hashes (one or two columns), their positions and which of them are marked.
    Marks and lookups of equal hashes meet in one of ``parts`` parts; there the marks come
    first and are held as a set, and the lookups pass by in batches.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for doc, text, hits in zip(*batch.columns):  # one text at a time is taken out of the batch
                for hashes, at, marked in hashes_of(text.as_py(), hits.as_py()):
                    held.append((np.full(len(at), doc.as_py(), np.int64), hashes, at, marked))
                    n += len(at)
                    if n >= FLUSH_WORDS:
                        yield _rows(held, parts, hash_bytes)
                        held, n = [], 0
        if n:
            yield _rows(held, parts, hash_bytes)

    packed = docs.select("doc_id", "text", "hits").mapInArrow(pack, _PACKED)
    dealt = packed.repartition(parts, "part").sortWithinPartitions("part", "probe")
    return dealt.mapInArrow(_look_up(hash_bytes), _FOUND)


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _rows(held: list[tuple], parts: int, hash_bytes: int) -> pa.RecordBatch:
    doc, hashes, at, marked = map(np.concatenate, zip(*held))
    unit = int(hashes[0, 0].astype(np.int64)) ^ int(doc[0]) ^ int(at[0])
    part = ((hashes[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    keys = hashes[:, 0].astype("<u4") if hash_bytes == 4 else np.ascontiguousarray(hashes).view(_kind(hash_bytes)).ravel()
    # Marks that repeat among these texts settle all that look them up here.
    marks, times = np.unique(keys[marked], return_counts=True)
    settled = _among(keys, marks[times > 1])
    rows = []
    if settled.any():
        rows.append((unit % parts, True, unit, b"", b"", *_pack_places(doc[settled], at[settled])))
    # Of each settled hash one marked position goes on, for the texts elsewhere.
    first = np.zeros(len(keys), bool)
    signs = np.flatnonzero(settled & marked)
    first[signs[np.unique(keys[signs], return_index=True)[1]]] = True
    sent = np.flatnonzero(~settled | first)
    order = sent[np.argsort(part[sent], kind="stable")]
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in range(parts):
        mine = order[cuts[p] : cuts[p + 1]]
        if len(mine):
            short = keys[mine]
            marks, times = np.unique(short[marked[mine]], return_counts=True)
            times = np.where(_among(marks, short[first[mine]]), 2, times)
            mine = mine[~settled[mine]]
            short = keys[mine]
            if len(marks):
                rows.append((p, False, unit, marks.tobytes(), np.packbits(times > 1).tobytes(), b"", b"", b""))
            # The lowest bit of a position tells whether it is marked itself.
            if len(mine):
                place = at[mine] * 2 + marked[mine]
                rows.append((p, True, unit, short.tobytes(), b"", *_pack_places(doc[mine], place)))
    return _batch(rows, _PACKED)


def _kind(hash_bytes: int) -> str:
    """The array type of hashes as they travel: whole numbers, or strings of bytes beyond 8."""
    return f"<u{hash_bytes}" if hash_bytes <= 8 else f"S{hash_bytes}"


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the ``known`` ones."""
    if not len(known):
        return np.zeros(len(keys), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _pack_places(doc: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Documents with their number of positions, and the positions with like bytes together."""
    if not len(doc):
        return b"", b"", b""
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(doc)) + 1, [len(doc)]])
    planes = place.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return doc[cuts[:-1]].tobytes(), np.diff(cuts).astype(np.int32).tobytes(), np.ascontiguousarray(planes).tobytes()


def _places(docs: bytes, counts: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray]:
    at = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)
    return np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(counts, np.int32)), at


def _look_up(hash_bytes: int) -> Callable:
    kind = _kind(hash_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, new, marks, twice = None, [], np.zeros(0, kind), np.zeros(0, bool)
        for batch in batches:
            found = []
            for own, probe, unit, hashes, flags, *places in zip(*batch.columns):
                if own.as_py() != part:
                    part, new, marks, twice = own.as_py(), [], np.zeros(0, kind), np.zeros(0, bool)
                hashes = np.frombuffer(hashes.as_py(), kind)
                if probe.as_py() and not len(hashes):  # settled before
                    found.append((unit.as_py(), *(p.as_py() for p in places)))
                    continue
                if not probe.as_py():
                    new.append((hashes, np.unpackbits(np.frombuffer(flags.as_py(), np.uint8), count=len(hashes)).astype(bool)))
                    if sum(len(h) for h, _ in new) > len(marks) + FLUSH_WORDS:
                        marks, twice, new = *_merged(marks, twice, new), []
                    continue
                if new:
                    marks, twice, new = *_merged(marks, twice, new), []
                if len(marks):
                    i = np.minimum(np.searchsorted(marks, hashes), len(marks) - 1)
                    hit = np.flatnonzero(marks[i] == hashes)
                    if len(hit):
                        doc, at = _places(*(p.as_py() for p in places))
                        hit = hit[(at[hit] % 2 == 0) | twice[i[hit]]]
                        found.append((unit.as_py(), *_pack_places(doc[hit], at[hit] // 2)))
            yield _batch([f for f in found if f[1]], _FOUND)

    return run


def _merged(marks: np.ndarray, twice: np.ndarray, new: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.concatenate([marks, *(h for h, _ in new)])
    flags = np.concatenate([twice, *(t for _, t in new)])
    order = np.argsort(hashes, kind="stable")
    hashes, flags = hashes[order], flags[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    if not len(starts):
        return hashes, flags
    return hashes[starts], np.logical_or.reduceat(flags, starts) | (np.diff(np.append(starts, len(hashes))) > 1)


def _by_document(found: DataFrame, encode: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``doc_id`` and ``hits``: the positions found in each document, encoded."""

    def gather(pieces: pd.DataFrame) -> pd.DataFrame:
        docs, places = zip(*(_places(r.docs, r.counts, r.places) for r in pieces.itertuples()))
        doc, at = np.concatenate(docs), np.concatenate(places)
        order = np.argsort(doc, kind="stable")
        doc, at = doc[order], at[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(doc)) + 1, [len(doc)]])
        rows = [(doc[a], np.sort(at[a:b]).astype(np.int64).tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame(rows, columns=["doc_id", "at"])

    @F.pandas_udf("binary")
    def joined(lists: pd.Series) -> pd.Series:
        return pd.Series([encode(np.frombuffer(b"".join(parts), np.int64)) for parts in lists], dtype=object)

    by_unit = found.groupBy("unit").applyInPandas(gather, "doc_id long, at binary")
    return by_unit.groupBy("doc_id").agg(F.collect_list("at").alias("at")).select("doc_id", joined("at").alias("hits"))

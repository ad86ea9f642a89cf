"""Fingerprints that stay alike when a text is edited.

A random walk reads a text: at every step it writes down the current character and either
stays on it or moves to the next, as a shared table of random bits says for that step and
character.  Two texts with few edits soon walk in step again, so their written sequences
differ in few places.  The fingerprint holds one bit for each of a fixed number of places,
spread over the whole walk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import in_small_batches, kept
from salescope.llm.components import connected_components

BITS = 256
KINDS = 32  # kinds of characters the walk tells apart
STEPS = 256  # steps after which the table of random bits begins again; they fit a byte
PIECE = 1 << 20  # characters walked at once


@cache
def _walk() -> list[list]:
    """For each step, where a character of each kind sends the walk, and the step's number."""
    rng = np.random.default_rng(11)
    moves = rng.integers(0, 2, (2 * STEPS, KINDS), dtype=np.int8)
    moves[STEPS:] = moves[:STEPS]
    after = np.zeros((STEPS, KINDS), np.int64)
    for kind in range(KINDS):
        stops = np.flatnonzero(moves[:, kind])
        after[:, kind] = stops[np.searchsorted(stops, np.arange(STEPS))] + 1
    states: list[list] = [[] for _ in range(STEPS)]
    for step, state in enumerate(states):
        state += [states[s % STEPS] for s in after[step]]
        state.append(step)
    return states


@cache
def _places() -> np.ndarray:
    """For each bit, the rising places it moves through as walks get longer.

    A walk of n steps uses the last place before n.  That place is spread evenly over the
    walk, and a slightly longer walk mostly keeps it.
    """
    rng = np.random.default_rng(13)
    places = np.zeros((BITS, 64), np.int64)
    for i in range(1, 64):
        last = places[:, i - 1]
        places[:, i] = np.minimum((last + 1) / rng.random(BITS), 1 << 60).astype(np.int64).clip(last + 1)
    return places


_HASH = np.random.default_rng(17).integers(1, 1 << 62, BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def walk(points: np.ndarray, step: int = 0) -> np.ndarray:
    """The step, counted from the last beginning of the table, at which each character is left."""
    kinds = ((points * np.uint32(0x9E3779B1)) >> np.uint32(27)).astype(np.uint8)
    state, steps = _walk()[step], []
    for i in range(0, len(kinds), PIECE):
        steps.append(bytes([(state := state[kind])[KINDS] for kind in kinds[i : i + PIECE].tobytes()]))
    return np.frombuffer(b"".join(steps), np.uint8)


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), "<u4")


def bits_of(points: np.ndarray, steps: np.ndarray) -> bytes:
    """The fingerprint of a text's code points and their walk; all zero if there are none."""
    if not len(points):
        return bytes(BITS // 8)
    left_at = np.cumsum((np.diff(steps.astype(np.int64), prepend=0) - 1) % STEPS + 1)
    places = _places()
    used = places[np.arange(BITS), (places < left_at[-1]).sum(1) - 1]
    seen = points[np.searchsorted(left_at, used, side="right")].astype(np.uint64)
    return np.packbits((((seen + np.uint64(1)) * _HASH) >> np.uint64(40)) & np.uint64(1)).tobytes()


def fingerprint(text: str | None) -> bytes:
    """``BITS`` bits for a whole text; null and empty texts have all bits zero."""
    points = code_points(text)
    return bits_of(points, walk(points))


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of the walk that two texts have in common, from 0 to 1."""
    differ = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, 1 - 2 * differ / BITS)


def edit_fingerprints(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the whole text, in hexadecimal digits, in ``column``."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t).hex() for t in texts], dtype=object)

    return in_small_batches(docs).withColumn(column, of("text"))


def similar_documents(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose fingerprints are alike, directly or through others.

    ``prints`` has ``doc_id`` and ``fingerprint``.  Each fingerprint is cut into bands, every
    band a random choice of its bits, and all fingerprints that agree on a band are compared
    with each other; those of likeness ``least`` or more are linked.  Bands are as wide as the
    number of fingerprints asks for, so that few unlike ones meet, and as many as it takes to
    miss at most one in a thousand pairs of likeness ``least``.  Returns ``doc_id`` and
    ``group_id``, the smallest document id of the group.  Rows with a null id are left out.
    """
    prints = prints.where("doc_id is not null").select("doc_id", "fingerprint")
    nodes = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    most = int((1 - least) * BITS / 2 + 1e-9)  # bits in which a linked pair may differ
    bands = choose_bands(nodes.count(), most)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                some = batch[i : i + 1024]
                bits = np.unpackbits(_packed(some.fingerprint), axis=1)
                for band, places in enumerate(bands):
                    value = np.zeros((len(some), 8), np.uint8)
                    packed = np.packbits(bits[:, places], axis=1)
                    value[:, : packed.shape[1]] = packed
                    yield pd.DataFrame({"band": band, "value": value.view(np.int64).ravel(), "node": some.node, "fingerprint": some.fingerprint})

    dealt = nodes.mapInPandas(cut, "band int, value long, node long, fingerprint string").repartition("band", "value")
    links = dealt.sortWithinPartitions("band", "value").mapInPandas(_linker(most), "a long, b long")
    groups = connected_components(links)
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "group_id")


def choose_bands(n: int, most: int, missed: float = 1e-3) -> np.ndarray:
    """The bits of each band, for ``n`` fingerprints and pairs that differ in up to ``most`` bits."""
    width = int(np.clip(np.ceil(np.log2(max(n, 2))), 8, 62))
    free = np.arange(width)
    agree = np.prod(np.maximum(BITS - most - free, 0) / (BITS - free))  # chance that such a pair agrees on a band
    count = int(np.ceil(np.log(missed) / np.log1p(-min(agree, 0.999)))) if agree else 1
    rng = np.random.default_rng(19)
    return np.array([rng.permutation(BITS)[:width] for _ in range(count)])


def _packed(fingerprints: pd.Series) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(-1, BITS // 8)


def _linker(most: int):
    """Links that connect all fingerprints within ``most`` bits in each run of equal ``band`` and ``value``."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            band, value = rows.band.to_numpy(), rows.value.to_numpy()
            cuts = np.flatnonzero((band[1:] != band[:-1]) | (value[1:] != value[:-1])) + 1
            last = cuts[-1] if len(cuts) else 0  # the last run may go on
            yield _links(rows[:last], cuts[:-1], most)
            rest = rows[last:]
        if rest is not None:
            yield _links(rest, np.zeros(0, np.int64), most)

    return link


def _links(rows: pd.DataFrame, cuts: np.ndarray, most: int) -> pd.DataFrame:
    found = [np.zeros((2, 0), np.int64)]
    starts = np.append(0, cuts)
    lengths = np.diff(np.append(starts, len(rows)))
    nodes = rows.node.to_numpy(np.int64)
    prints = _packed(rows.fingerprint).view(np.uint64) if len(rows) else None
    for i in np.flatnonzero(lengths > 1):
        run = slice(starts[i], starts[i] + lengths[i])
        found.append(spanning_links(nodes[run], prints[run], most))
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"])


def spanning_links(nodes: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """One link for each fingerprint but the first of each connected set, found by a search."""
    left, found = np.arange(len(nodes)), [np.zeros((2, 0), np.int64)]
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[x]).sum(1) <= most
            if near.any():
                new, left = left[near], left[~near]
                found.append(np.stack([np.full(len(new), nodes[x]), nodes[new]]))
                reached.extend(new)
    return np.concatenate(found, axis=1)


def in_order(docs: DataFrame, range_characters: int = 1 << 23) -> DataFrame:
    """Deal documents out by ranges of ``doc_id`` so that each is followed by the next one.

    Returns ``doc_id``, ``text`` and ``own``, sorted in each partition.  A partition ends with
    a row whose ``own`` is false: the first document of the next range, or of all after the
    last.  Ranges hold about ``range_characters`` characters.  Rows with a null id are left out,
    null texts are empty, and rows of equal id are ordered by their texts.
    """
    docs = in_small_batches(docs).where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // range_characters) + 1
    cuts = np.unique(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []).astype(np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.int64), side="right"))

    # Two numbers for each range.
    firsts = docs.groupBy(range_of("doc_id").alias("r")).agg(F.min("doc_id").alias("id")).orderBy("r").collect()
    ids = np.array([f.id for f in firsts], np.int64)
    before = np.roll([f.r for f in firsts], 1)

    @F.pandas_udf("array<int>")
    def ranges_of(some: pd.Series) -> pd.Series:
        """The range of each document and, if it is the first there, the range before."""
        some = some.to_numpy(np.int64)
        own, at = np.searchsorted(cuts, some, side="right"), np.minimum(np.searchsorted(ids, some), len(ids) - 1)
        return pd.Series([[r, before[i]] if ids[i] == x else [r] for r, i, x in zip(own, at, some)], dtype=object)

    placed = docs.select("*", F.posexplode(ranges_of("doc_id")).alias("place", "range"))
    dealt = placed.repartitionById(len(cuts) + 1, "range").sortWithinPartitions("place", "doc_id", "text")
    return dealt.select("doc_id", "text", (F.col("place") == 0).alias("own"))


def edit_survival(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit, measured on every document.

    Each text is edited: its last quarter makes way for as many characters from the beginning
    of the next document by ``doc_id``.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``).  See ``in_order`` for
    null ids, null texts and equal ids.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, ended = None, False
        for batch in batches:
            rows = []
            for doc, text, own in zip(batch.doc_id, batch.text, batch.own):
                if ended:
                    break
                points = code_points(text)
                steps = walk(points)
                now = doc, text, points, steps, bits_of(points, steps)
                if last:
                    rows.append(_survived(last, now))
                last, ended = now, not own
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    columns = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return in_order(docs).mapInPandas(measure, columns)


def _survived(this: tuple, after: tuple) -> tuple:
    doc, text, points, steps, bits = this
    _, next_text, next_points, _, next_bits = after
    kept_length, quarter = len(points) - len(points) // 4, len(points) // 4
    edited = np.concatenate([points[:kept_length], next_points[:quarter]])
    # The walk over the part that stays is the same.
    rest = walk(edited[kept_length:], int(steps[kept_length - 1]) if kept_length else 0)
    edited_bits = bits_of(edited, np.concatenate([steps[:kept_length], rest]))
    digest = sha256((text[:kept_length] + next_text[:quarter]).encode()).hexdigest()
    return doc, len(points), digest, bits.hex(), edited_bits.hex(), likeness(bits, edited_bits), likeness(bits, next_bits)

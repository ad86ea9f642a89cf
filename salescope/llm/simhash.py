"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Two fingerprints that differ in at most ``max_bits`` bits are found by splitting the 64
bits into parts and giving each part a threshold.  If the thresholds add up to
``max_bits - parts + 1``, at least one part of every such pair differs by no more than
that part's threshold; so looking up each part's near values finds every pair, and
counting the differing bits of the whole fingerprints settles it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import free_name, in_small_batches, kept
from salescope.llm.components import connected_components

# Shingles whose bits are counted at once; bounds the memory a long document takes.
BLOCK = 1 << 16
# Cost of sending one lookup row, in comparisons of two fingerprints.
LOOKUP_COST = 50
# Fingerprints sharing one looked-up value that are compared in pairs; larger groups
# are linked by a search that emits one link for each member.
PAIRED = 48
# Fingerprints sharing one looked-up value from which the value is split by further bits.
# Their number is estimated from one fingerprint in ``SAMPLED``; links do not depend on it.
HOT = 20_000
SAMPLED = 64
MOST_HOT = 100_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a whole text; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n], ends[min(shingle_words, len(words)) - 1 :] - 1
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        spans = zip(starts[i : i + BLOCK].tolist(), ends[i : i + BLOCK].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text) and ``fp``, the SimHash of every whole text as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("digest"), of("text").alias("fp"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest document id of the group.  Letters A to
    Z count as lower case and words are separated by ASCII white space.  Null and empty
    texts have fingerprint zero and are linked like any other; rows with a null id get
    a fingerprint and the id of their group.  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``fingerprints`` with their ``component``, a fingerprint of it, and ``component_id``."""
    prints = kept(fingerprints(docs, shingle_words))
    # Nodes are fingerprints: documents that share an id by mistake do not link their groups.
    nodes = kept(prints.groupBy("fp").agg(F.min("doc_id").alias("least")))
    groups = connected_components(close_pairs(nodes.select("fp"), max_bits).toDF("a", "b")).withColumnRenamed("node", "fp")
    nodes = nodes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    ids = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(nodes.drop("least").join(ids, "component"), "fp")


def near_distinct(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one of smallest id.

    Of rows that repeat an id and its text, one stays.  Rows with a null id are kept.
    """
    digest = free_name(docs, "_digest")
    stays = (
        _grouped(docs, shingle_words, max_bits)
        .where("doc_id is not null")
        .groupBy("component")
        .agg(F.min(F.struct("doc_id", "digest")).alias("one"))
        .select("one.doc_id", F.col("one.digest").alias(digest))
    )
    one_each = docs.withColumn(digest, F.xxhash64("text")).join(stays, ["doc_id", digest], "left_semi").dropDuplicates(["doc_id", digest])
    return one_each.select(*docs.columns).union(docs.where("doc_id is null"))


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``x``, ``y`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row per fingerprint in ``fp``.  Not every close pair is
    returned: any two are connected by a chain of returned links.
    """
    n, together = bit_statistics(distinct)
    plan = plan_parts(n, together, max_bits)
    # Both sides of a pair are looked up within half the part's threshold, so they meet.
    lookups = F.array(
        *(
            F.struct(F.lit(i).alias("part"), F.lit(_signed(mask)).alias("mask"), F.lit(_signed(v)).alias("flip"))
            for i, (mask, threshold) in enumerate(plan)
            for v in _variants(mask, threshold // 2)
        )
    )

    def look_up(prints: DataFrame) -> DataFrame:
        found = prints.select("fp", F.explode(lookups).alias("p"))
        return found.select("p.part", F.expr("(fp & p.mask) ^ p.flip").alias("value"), "fp")

    # A value counts as hot from a share of all fingerprints at least, so there are few hot ones.
    limit = max(HOT, n // MOST_HOT) // SAMPLED
    some = look_up(distinct.where(F.pmod(F.xxhash64("fp"), F.lit(SAMPLED)) == 0))
    hot = kept(some.groupBy("part", "value").count().where(F.col("count") > limit).select("part", "value"))
    looked_up = look_up(distinct)
    if not hot.isEmpty():
        looked_up = _split_values(looked_up, hot, [mask for mask, _ in plan], max_bits)
    dealt = looked_up.repartition("part", "value").sortWithinPartitions("part", "value")
    return dealt.mapInPandas(_linker(max_bits), "x long, y long").distinct()


def _split_values(looked_up: DataFrame, hot: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """``looked_up`` with each ``hot`` value split by the bits outside its part.

    These bits are dealt into ``max_bits + 1`` sets, at least one of which is the same in both
    fingerprints of a close pair.  So each fingerprint goes to as many finer values, and meets
    there all that are close to it.
    """
    finer = F.lit(None)
    for part, mask in enumerate(masks):
        others = [b for b in range(64) if not mask >> b & 1]
        sets = [sum(1 << b for b in others[i :: max_bits + 1]) for i in range(max_bits + 1)]
        values = [
            F.struct(F.lit(len(masks) + i).alias("part"), F.xxhash64("part", "value", F.col("fp").bitwiseAND(F.lit(_signed(s)))).alias("value"))
            for i, s in enumerate(sets)
        ]
        finer = F.when(F.col("part") == part, F.array(*values)).otherwise(finer)
    alone = F.array(F.struct("part", "value"))
    marked = looked_up.join(F.broadcast(hot.withColumn("hot", F.lit(True))), ["part", "value"], "left")
    return marked.select("fp", F.explode(F.when(F.col("hot"), finer).otherwise(alone)).alias("p")).select("p.part", "p.value", "fp")


def _signed(v: int) -> int:
    return v - (1 << 64) if v >> 63 else v


def _variants(mask: int, radius: int) -> Iterator[int]:
    """Every set of at most ``radius`` bits of ``mask``, as a number."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    for r in range(radius + 1):
        for some in combinations(bits, r):
            yield sum(some)


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how often each pair of bits is set together, over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch.fp.to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            both += bits.T.astype(np.float32) @ bits.astype(np.float32)
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(4097), "n": np.append(both.ravel(), n).astype(np.int64)})

    cells = distinct.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(4097)
    for r in cells:  # 4097 numbers whatever the input
        table[r.cell] = r.n
    return int(table[4096]), table[:4096].reshape(64, 64)


def plan_parts(n: int, together: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Choose the parts (bit masks) and their thresholds with the least estimated work."""
    share = together / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p))) + 1e-9
    linked = np.abs(share - np.outer(p, p)) / spread
    plans = [allot(n, p, group_bits(linked, k), max_bits) for k in range(2, max(2, max_bits + 1) + 1)]
    return min(plans)[1]


def group_bits(linked: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` sets of near equal size, correlated bits together."""
    left, groups = set(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (linked[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(group)
    return groups


def allot(n: int, p: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[tuple[int, int]]]:
    """Thresholds for the parts, by dynamic programming on the estimated cost of each.

    A part with threshold -1 is not looked up.  The thresholds of all parts add up to
    at least ``max_bits - len(groups) + 1``.  Even ones are used because a lookup
    within r bits on both sides finds differences of up to 2r bits.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        near = _near_chance(p[group])
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in (-1, *range(0, max_bits + 2, 2)):
                lookups = sum(comb(len(group), r) for r in range(t // 2 + 1))
                work = cost + n * lookups * LOOKUP_COST + (n * float(n) * near[min(t, len(group))] if t >= 0 else 0.0)
                if used + t not in step or work < step[used + t][0]:
                    step[used + t] = (work, [*chosen, t])
        best = step
    cost, chosen = min(plan for total, plan in best.items() if total >= max_bits - len(groups) + 1)
    return cost, [(sum(1 << b for b in g), t) for g, t in zip(groups, chosen) if t >= 0]


def _near_chance(p: np.ndarray) -> np.ndarray:
    """Chance that two fingerprints differ in at most t of the given bits, for each t."""
    differ = 2 * p * (1 - p)
    chance = np.array([1.0])
    for d in differ:
        chance = np.convolve(chance, [1 - d, d])
    return np.cumsum(chance)


def _linker(max_bits: int):
    """Links within each run of equal ``part`` and ``value`` of sorted rows."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.part.to_numpy(np.int64), batch.value.to_numpy(np.int64), batch.fp.to_numpy(np.int64)])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            cut = len(rows[0]) - _run_lengths(rows)[1][-1] if len(rows[0]) else 0  # the last run may go on
            rest = rows[:, cut:]
            if cut:
                yield _links(rows[:, :cut], max_bits)
        if rest is not None and len(rest[0]):
            yield _links(rest, max_bits)

    return link


def _run_lengths(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.flatnonzero((rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])) + 1
    starts = np.concatenate([[0], new])
    return starts, np.diff(np.append(starts, len(rows[0])))


def _links(rows: np.ndarray, max_bits: int) -> pd.DataFrame:
    starts, lengths = _run_lengths(rows)
    fps, found = rows[2], []
    run = np.repeat(np.arange(len(starts)), lengths)
    small = np.flatnonzero((lengths > 1)[run] & (lengths <= PAIRED)[run])
    ids, of = fps[small], run[small]
    for gap in range(1, PAIRED):
        same = np.flatnonzero(of[gap:] == of[:-gap]) if len(of) > gap else []
        if not len(same):
            break
        x, y = ids[same], ids[same + gap]
        near = _distance(x, y) <= max_bits
        found.append(np.stack([x[near], y[near]]))
    for i in np.flatnonzero(lengths > PAIRED):
        found.append(spanning_links(fps[starts[i] : starts[i] + lengths[i]], max_bits))
    x, y = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"x": np.minimum(x, y), "y": np.maximum(x, y)})


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count((x ^ y).view(np.uint64))


def spanning_links(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """One link for each fingerprint but the first of each connected set, found by a search."""
    left, found = np.unique(fps), []
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for x in reached.pop():
                near = _distance(left, np.full_like(left, x)) <= max_bits
                if near.any():
                    new, left = left[near], left[~near]
                    found.append(np.stack([np.full_like(new, x), new]))
                    reached.append(new)
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)

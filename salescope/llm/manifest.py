"""A Merkle tree over the rows of a table, with a proof and a check for every row.

Each row is a leaf, the SHA-256 of its values.  Leaves are ordered within their part of the
table (for example a source), and every three neighbours are hashed into a parent until one
node is left, the part's root; the parts' roots are joined in the same way.  Digests are hashed
as hexadecimal text.

To check a row, its leaf is folded up to the root.  A parent keeps a copy of its hash state as
it was before each child, so folding takes up the state before the row's place, adds the new
child and only the siblings to its right.

The trees are built in runs of neighbours, each handled by one task: run roots of one pass are
the nodes of the next, up to the root of the table.  The way back hands every run the
siblings above it, and the last step checks all leaves of a run with the states it has built.
No part is ever held by one task, however large, and small parts share tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.common import broadcast_if_small, kept

FANOUT = 3

# Levels of a tree that are built at once: a run has up to 3 ** 7 = 2,187 neighbours.
LEVELS = 7

# Runs that a task handles at a time, small ones included.
GROUP_RUNS = 4

# Rows of one partition are numbered by the low bits of ``monotonically_increasing_id``.
ROW_BITS = 33

NODE = "tree bigint, at bigint, n bigint, digest string"
ABOVE = "tree bigint, at bigint, part_root string, left array<string>, right array<string>"
PROOF = "key string, leaf string, subroot string, proof_sha256 string, folded_root string"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, ``:`` and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    coded = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*coded), 256)


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows``, stored, with consecutive numbers from 0 in the order of the columns ``order`` (nulls first)."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = kept(ranges.withColumn("_place", F.monotonically_increasing_id()))
    split = F.shiftright("_place", ROW_BITS)
    # One row for each partition.
    counts = ranges.groupBy(split.alias("_split")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_split")) - F.col("_n")
    starts = kept(counts.select("_split", before.alias("_before")))
    within = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    numbers = ranges.withColumn("_split", split).join(F.broadcast(starts), "_split")
    return numbers.select(*rows.columns, (F.col("_before") + within).alias(name))


def _hash(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree_levels(digests: list[str], height: int | None) -> list[list[str]]:
    """The nodes of each level from ``digests`` upwards: ``height`` levels more, or up to a single node."""
    levels = [digests]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([_hash(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _runs(nodes: pd.DataFrame, height: int):
    """Each run of neighbours in one tree: tree, number of the run, its nodes in order and their levels."""
    nodes, size = nodes.sort_values(["tree", "at"], kind="stable"), FANOUT**height
    for (tree, run), part in nodes.groupby([nodes["tree"], nodes["at"] // size], sort=False):
        yield tree, run, part, tree_levels(part["digest"].tolist(), None if part["n"].iloc[0] <= size else height)


def _grouped(nodes: DataFrame, run: Column, groups: int):
    return nodes.groupBy(F.pmod(F.xxhash64("tree", run), F.lit(groups)).alias("_group"))


def _run_roots(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    size = FANOUT**height
    rows = [(tree, run, -(-part["n"].iloc[0] // size), levels[-1][0]) for tree, run, part, levels in _runs(nodes, height)]
    return pd.DataFrame(rows, columns=["tree", "at", "n", "digest"])


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """For each level of a run, the siblings to the left and to the right of the way up from ``place``."""
    left, right = [], []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        left.append("".join(nodes[first:place]))
        right.append("".join(nodes[place + 1 : first + FANOUT]))
        place //= FANOUT
    return left, right


def _above(nodes: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """The siblings on the way from each node to the table's root."""
    known = {(a.tree, a.at): a for a in above.itertuples(index=False)}
    rows = []
    for tree, run, part, levels in _runs(nodes, height):
        up = known[tree, run]
        for place, at in enumerate(part["at"]):
            left, right = _siblings(levels, place)
            rows.append((tree, at, up.part_root, left + list(up.left), right + list(up.right)))
    return pd.DataFrame(rows, columns=["tree", "at", "part_root", "left", "right"])


def _proofs(leaves: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """Every leaf's siblings as a digest, and the root folded from the leaf as it is now."""
    known = {(a.tree, a.at): a for a in above.itertuples(index=False)}
    rows = []
    for tree, run, part, levels in _runs(leaves, height):
        up = known[tree, run]
        # The states before each child: of the run's own parents, then of the nodes above the run.
        states = [_states(nodes) for nodes in levels[:-1]]
        higher = [(hashlib.sha256(le.encode()), ri.encode()) for le, ri in zip(up.left, up.right)]
        rest = "".join(le + ri for le, ri in zip(up.left, up.right))
        for place, (key, leaf, now) in enumerate(zip(part["key"], part["digest"], part["now"])):
            left, right = _siblings(levels, place)
            folded, at = now, place
            for state, siblings in zip(states, right):
                folded = _resumed(state[at], folded, siblings.encode())
                at //= FANOUT
            for state, siblings in higher:
                folded = _resumed(state, folded, siblings)
            proof = "".join(le + ri for le, ri in zip(left, right)) + rest
            rows.append((key, leaf, up.part_root, hashlib.sha256(proof.encode()).hexdigest(), folded))
    return pd.DataFrame(rows, columns=["key", "leaf", "subroot", "proof_sha256", "folded_root"])


def _states(nodes: list[str]) -> list:
    """For each node the hash state of its parent just before it."""
    states = []
    for place, node in enumerate(nodes):
        if place % FANOUT == 0:
            state = hashlib.sha256()
        states.append(state.copy())
        state.update(node.encode())
    return states


def _resumed(state, child: str, siblings: bytes) -> str:
    state = state.copy()
    state.update(child.encode())
    state.update(siblings)
    return state.hexdigest()


def merkle_manifest(rows: DataFrame, height: int = LEVELS) -> DataFrame:
    """Digests and check of ``rows``: ``key``, ``part``, ``leaf`` and ``now``.

    ``leaf`` is a row's digest as recorded, ``now`` that of the same row as found now, both as
    hexadecimal text.  Leaves are ordered by ``key``, rows of equal key by ``leaf``; parts by
    ``part``; null comes first in both.

    Returns one row for each row: ``key``, ``leaf``, ``subroot`` (its part's root), ``root``,
    ``proof_sha256`` (the digest of all siblings from the leaf to the root), ``folded_root``
    (the root as it follows from ``now``) and ``verified`` (whether it equals ``root``).  A part
    of one row has its leaf as root.  An empty table gives no rows.  ``height`` is the number of
    levels built at once; it changes no result.
    """
    key_type, size = rows.schema["key"].dataType, FANOUT**height
    leaves = kept(rows.select("key", "part", "leaf", "now").withColumn("_row", F.monotonically_increasing_id()))
    # The row number tells equal rows apart, so that copies of one row spread over ranges.
    leaves = numbered(leaves, ["part", "key", "leaf", "_row"], "_number")
    spans = kept(leaves.groupBy("part").agg(F.min("_number").alias("tree"), F.count("*").alias("n")))
    parts = kept(numbered(spans.select("tree", "n"), ["tree"], "place"))
    total, most = parts.agg(F.sum("n"), F.max("n")).first()
    if not total:
        found = leaves.select("key", "leaf", *[F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")])
        return found.withColumn("verified", F.lit(True))
    named = broadcast_if_small(spans.withColumnRenamed("part", "_part"), F.coalesce(F.octet_length("_part"), F.lit(0)) + 64)
    nodes = leaves.join(named, F.col("part").eqNullSafe(F.col("_part"))).select(
        "tree", (F.col("_number") - F.col("tree")).alias("at"), "n", F.col("leaf").alias("digest"),
        F.col("key").cast("string").alias("key"), "now",
    )

    def up(nodes: DataFrame, rows_: int, largest: int) -> list[tuple[DataFrame, int]]:
        """The nodes of each pass with their groups; the last has one node for each tree."""
        passes = []
        while True:
            groups = -(-rows_ // (GROUP_RUNS * size))
            passes.append((nodes, groups))
            if passes[1:] and largest == 1:
                return passes
            base = nodes.select("tree", "at", "n", "digest")
            nodes = kept(_grouped(base, F.floor(F.col("at") / size), groups).applyInPandas(lambda run: _run_roots(run, height), NODE))
            largest, rows_ = -(-largest // size), nodes.count()

    nodes = kept(nodes)
    own = up(nodes, total, most)
    roots = own[-1][0].join(parts.select("tree", "place"), "tree")
    n_parts = parts.count()
    shared = roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("place").alias("at"), F.lit(n_parts).cast("bigint").alias("n"), "digest")
    top = up(kept(shared), n_parts, n_parts)
    root = top[-1][0].first()["digest"]

    def down(nodes: DataFrame, above: DataFrame, groups: int, step, schema: str) -> DataFrame:
        """Hand each run of ``nodes`` what lies above it, and take ``step``."""
        runs = _grouped(nodes, F.floor(F.col("at") / size), groups)
        return runs.cogroup(_grouped(above, F.col("at"), groups)).applyInPandas(lambda a, b: step(a, b, height), schema)

    none = F.array().cast("array<string>")
    above = top[-1][0].select("tree", "at", F.lit("").alias("part_root"), none.alias("left"), none.alias("right"))
    for level, groups in reversed(top[:-1]):
        above = down(level, above, groups, _above, ABOVE)
    above = roots.join(above.drop("tree"), F.col("place") == above["at"]).select(
        "tree", F.lit(0).cast("bigint").alias("at"), F.col("digest").alias("part_root"), "left", "right"
    )
    for level, groups in reversed(own[1:-1]):
        above = down(level, above, groups, _above, ABOVE)
    found = down(own[0][0], above, own[0][1], _proofs, PROOF)
    return found.select(
        F.col("key").cast(key_type).alias("key"),
        "leaf",
        "subroot",
        F.lit(root).alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )

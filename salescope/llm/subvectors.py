"""Exact k-means on whole-number vectors that are stored through dictionaries.

Vectors are cut into blocks of neighbouring dimensions.  Every stored chunk of vectors keeps
each block's distinct subvectors once, in a dictionary, and the vectors as codes into it;
nothing is lost.  A round works out the squared distance of every dictionary entry to every
centroid's block once, and a vector's distance is the sum of the entries its codes name.
Sums for the next centroids count codes in the same way.  All arithmetic is on whole numbers,
so the result does not depend on how the vectors are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import in_small_batches, kept

# Blocks are as wide as possible while a dictionary holds at most this share of a chunk's vectors.
WIDTHS = (8, 4, 2, 1)
WORTHWHILE = 0.25

# Larger components could take a squared distance out of the range of a long.
LARGEST = 1 << 27

# Distances are added up as two numbers of at most so many low bits, so that no sum overflows.
HALF = 31

CHUNK = "ids array<string>, width int, sizes array<int>, entries binary, codes binary"
SUMS = "cluster int, part int, total bigint"


class Chunk(NamedTuple):
    """Vectors as codes (one row each, one column a block) into the entries of each block."""

    ids: list
    width: int
    entries: list[np.ndarray]
    codes: np.ndarray


def whole_vectors(vectors: DataFrame, dims: int, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: floor(``scale`` * x) of each component of ``embedding``.

    Left out are vectors that are null, have another number of components than ``dims``, or
    hold a null, a non-finite number or one beyond ``LARGEST`` after scaling.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("bigint"))
    fits = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == dims) & fits).select("vec_id", x.alias("vector"))


def encode(ids: list, x: np.ndarray) -> Chunk:
    """Vectors ``x`` (one a row) by the widest blocks whose dictionaries are worthwhile."""
    n, dims = x.shape
    width, entries, codes = 1, [], []
    for width in [w for w in WIDTHS if dims % w == 0]:
        entries, codes = [], []
        for at in range(0, dims, width):
            distinct, code = np.unique(x[:, at : at + width], axis=0, return_inverse=True)
            if width > 1 and len(distinct) > max(1, WORTHWHILE * n):
                break
            entries.append(distinct)
            codes.append(code.reshape(-1))
        else:
            break
    return Chunk(ids, width, entries, np.stack(codes, axis=1).astype(np.int32))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        c = encode(batch["vec_id"].tolist(), np.stack(batch["vector"].to_numpy()).astype(np.int64))
        sizes = [len(e) for e in c.entries]
        stored = (c.ids, c.width, sizes, np.concatenate(c.entries).tobytes(), c.codes.tobytes())
        yield pd.DataFrame([stored], columns=["ids", "width", "sizes", "entries", "codes"])


def _stored(row) -> Chunk:
    entries = np.frombuffer(row.entries, np.int64).reshape(-1, row.width)
    parts = np.split(entries, np.cumsum(row.sizes)[:-1])
    return Chunk(row.ids, row.width, parts, np.frombuffer(row.codes, np.int32).reshape(-1, len(parts)))


def assign(chunk: Chunk, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equals) and its squared distance."""
    total = np.zeros((len(chunk.codes), len(centroids)), np.int64)
    for block, entries in enumerate(chunk.entries):
        ours = centroids[:, block * chunk.width : (block + 1) * chunk.width]
        distances = ((entries[:, None, :] - ours[None, :, :]) ** 2).sum(axis=2)
        total += distances[chunk.codes[:, block]]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def _summed(centroids: np.ndarray):
    """For each chunk and cluster: each component's sum, then the count and the distance in two halves."""
    k, dims = centroids.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                chunk = _stored(row)
                cluster, distance = assign(chunk, centroids)
                sums = np.zeros((k, dims + 3), np.int64)
                for block, entries in enumerate(chunk.entries):
                    at = cluster * len(entries) + chunk.codes[:, block]
                    often = np.bincount(at, minlength=k * len(entries)).reshape(k, -1)
                    sums[:, block * chunk.width : (block + 1) * chunk.width] = often @ entries
                sums[:, dims] = np.bincount(cluster, minlength=k)
                np.add.at(sums[:, dims + 1], cluster, distance >> HALF)
                np.add.at(sums[:, dims + 2], cluster, distance & ((1 << HALF) - 1))
                c, part = np.nonzero(sums)
                yield pd.DataFrame({"cluster": c, "part": part, "total": sums[c, part]})

    return run


def cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """For each centroid the sums of its vectors' components, their count and their distances.

    Partial sums are added up by Spark; only one number for each centroid and component returns.
    """
    k, dims = centroids.shape
    parts = chunks.mapInPandas(_summed(centroids), SUMS)
    totals = parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = [[0] * (dims + 3) for _ in range(k)]
    for r in totals.collect():
        out[r.cluster][r.part] = int(r.total)
    return [[*sums, (high << HALF) + low] for *sums, high, low in out]


def cluster(vectors: DataFrame, k: int = 8, dims: int = 64, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    The first centroids are the vectors whose id has the smallest SHA-256 after the text
    ``seed:``.  A round moves every centroid to the rounded-down mean of the vectors nearest to
    it; one without vectors stays.  Ties go to the centroid with the smaller number.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances added up over the cluster and over all) and ``centroid_sha256``.  Each row counts,
    repeated ones too.  With fewer than ``k`` vectors there are fewer centroids, and without any
    the result is empty.  ``whole_vectors`` says which vectors take part.
    """
    whole = whole_vectors(vectors, dims)
    # Equal ids are told apart by their components.
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r.vector for r in whole.orderBy(order, "vector").limit(k).collect()]
    schema = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return whole.sparkSession.createDataFrame([], schema)
    chunks = kept(in_small_batches(whole).withColumn("vec_id", F.col("vec_id").cast("string")).mapInPandas(_chunks, CHUNK))
    centroids = np.array(first, np.int64)
    for _ in range(rounds):
        for i, (*sums, count, _distance) in enumerate(cluster_sums(chunks, centroids)):
            if count:
                centroids[i] = [s // count for s in sums]
    inertia = [sums[-1] for sums in cluster_sums(chunks, centroids)]
    if sum(inertia) >= 1 << 63:
        raise OverflowError("the distances add up to more than a long holds; scale the vectors down")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                nearest, distance = assign(_stored(row), centroids)
                yield pd.DataFrame(
                    {
                        "vec_id": row.ids,
                        "cluster": nearest,
                        "distance": distance,
                        "cluster_inertia": [inertia[c] for c in nearest],
                        "inertia": sum(inertia),
                        "centroid_sha256": [digests[c] for c in nearest],
                    }
                )

    found = chunks.mapInPandas(labelled, schema.replace("vec_id bigint", "vec_id string"))
    return found.withColumn("vec_id", F.col("vec_id").cast("bigint"))

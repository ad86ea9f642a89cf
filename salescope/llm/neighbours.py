"""Approximate nearest neighbours by cosine, from a navigable small-world graph per shard.

Equal vectors are indexed once.  The distinct ones are dealt into shards by their hash; each
shard gets a graph in layers, every layer a random sixteenth of the one below, kept as flat
arrays of neighbour numbers.  Blocks of queries visit every shard: a search walks from the
top layer down towards the query, and the best finds of all shards are merged.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.common import kept

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
NEAREST = 48  # nearest vectors considered as neighbours when a graph is built
LINKS = 16  # neighbours chosen from them; links back can double the number
BEAM = 160  # finds a search keeps; more of them find more true neighbours
AT_ONCE = 4  # finds whose neighbours are looked at in one step


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by largest cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the rows to search for.
    All other rows are candidates, a query's own row is not.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller
    id.  Vectors that are null, empty, zero or hold null or non-finite components take no part,
    and only vectors of the same length are compared.
    """
    usable = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")
    ).where("vec_id is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    # Of equal vectors only the k + 1 of smallest id can be in a result.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = kept(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = distinct.count() // SHARD_VECTORS + 1
    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    index = kept(
        distinct.select(F.size("embedding").alias("length"), shard.alias("shard"), "embedding", "ids")
        .groupBy("length", "shard")
        .applyInPandas(_index_shard, "length int, shard int, graph binary")
    )
    queries = usable.where("is_query")
    blocks = queries.count() // QUERY_BLOCK + 1
    packed = (
        queries.select(
            F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "embedding"
        )
        .groupBy("length", "block")
        .applyInPandas(_pack_queries, "length int, queries binary")
    )
    visits = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # Every block occurs once for each shard, which Spark's estimate of its size leaves out: broadcast, the copies
    # would all pass through the driver.
    visits = visits.hint("merge").join(index, ["length", "shard"])

    def search(batches):
        for batch in batches:
            for graph, block in zip(batch.graph, batch.queries):
                yield _search_shard(pickle.loads(graph), *pickle.loads(block), k)

    found = visits.select("graph", "queries").mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    block = pickle.dumps((rows.vec_id.to_numpy(), np.stack(rows.embedding)))
    return pd.DataFrame({"length": rows.length[:1], "queries": [block]})


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.assign(first=[i[0] for i in rows.ids]).sort_values("first")  # the same graph every time
    vectors = np.stack(rows.embedding)
    counts = rows.ids.map(len).to_numpy()
    graph = pickle.dumps((vectors, np.concatenate(rows.ids.tolist()), counts, build_layers(unit(vectors))))
    return pd.DataFrame({"length": rows.length[:1], "shard": rows.shard[:1], "graph": [graph]})


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in single precision, which guide the search."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_layers(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the bottom up: the numbers of their vectors, and each one's neighbours.

    Neighbours are numbers of vectors, -1 where there are fewer.
    """
    members, layers = np.arange(len(vectors)), []
    rng = np.random.default_rng(len(vectors))
    while True:
        links = np.full((len(vectors), 2 * LINKS), -1, np.int32)
        links[members] = _linked(vectors, members)
        layers.append((members, links))
        if len(members) <= 64:
            return layers
        members = np.sort(rng.choice(members, len(members) // 16, replace=False))


def _linked(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    own = vectors[members]
    n, near = len(members), min(NEAREST, len(members) - 1)
    if not near:
        return np.full((n, 2 * LINKS), -1)
    start, end, close = [], [], []
    for a in range(0, n, 512):
        some = own[a : a + 512]
        alike = some @ own.T
        alike[np.arange(len(some)), np.arange(a, a + len(some))] = -np.inf
        top = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(alike, top, 1), axis=1, kind="stable"), 1)
        to_self = np.take_along_axis(alike, top, 1)
        between = np.einsum("ijd,ikd->ijk", own[top], own[top], optimize=True)
        # A vector is chosen unless one chosen before is closer to it than the node is.
        chosen = np.zeros(top.shape, bool)
        for j in range(near):
            hidden = (np.where(chosen, between[:, j], -np.inf) > to_self[:, j, None]).any(1)
            chosen[:, j] = ~hidden & (chosen.sum(1) < LINKS)
        i, j = np.nonzero(chosen)
        start.append(i + a)
        end.append(top[i, j])
        close.append(to_self[i, j])
    start, end, close = map(np.concatenate, (start, end, close))
    # Links lead both ways; each vector keeps its own choice first, then the closest links back.
    both = np.concatenate([start, end]), np.concatenate([end, start]), np.repeat([0, 1], len(start)), -np.tile(close, 2)
    order = np.lexsort((both[1], both[3], both[2], both[0]))
    a, b = both[0][order], both[1][order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, 2 * LINKS), -1)
    use = place < 2 * LINKS
    links[a[use], place[use]] = members[b[use]]
    return links


def walk_to(queries: np.ndarray, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], beam: int) -> np.ndarray:
    """Numbers of the ``beam`` nearest vectors found for each query; -1 where there are fewer."""
    top = layers[-1][0]
    found = top[np.argsort(-(queries @ vectors[top].T), axis=1)[:, :8]]
    for depth in range(len(layers) - (2 if len(layers) > 1 else 1), -1, -1):
        found = _walk(queries, vectors, layers[depth][1], found, beam if depth == 0 else 16)
    return found


def _walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, found: np.ndarray, beam: int) -> np.ndarray:
    row = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last stands for "none"
    seen[:, -1] = True
    seen[row, found] = True
    close = np.einsum("qd,qjd->qj", queries, vectors[found])
    done = np.zeros(found.shape, bool)
    while True:
        next_ = np.argsort(np.where(done, np.inf, -close), axis=1, kind="stable")[:, :AT_ONCE]
        fresh = ~np.take_along_axis(done, next_, 1)
        if not fresh.any():
            return found
        np.put_along_axis(done, next_, True, 1)
        near = np.where(fresh[:, :, None], links[np.take_along_axis(found, next_, 1)], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[row, near]] = -1
        seen[row, near] = True
        how = np.where(near >= 0, np.einsum("qd,qjd->qj", queries, vectors[near]), -np.inf)
        found, close = np.concatenate([found, near], 1), np.concatenate([close, how], 1)
        done = np.concatenate([done, near < 0], 1)
        best = np.argsort(-close, axis=1, kind="stable")[:, :beam]
        found, close, done = (np.take_along_axis(x, best, 1) for x in (found, close, done))


def _search_shard(index: tuple, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The best finds of one shard, with their exact cosines."""
    vectors, ids, counts, layers = index
    found = walk_to(unit(queries), unit(vectors), layers, BEAM)
    a, b = queries / np.abs(queries).max(1, keepdims=True), vectors / np.abs(vectors).max(1, keepdims=True)
    a, b = a / np.sqrt((a * a).sum(1, keepdims=True)), b / np.sqrt((b * b).sum(1, keepdims=True))
    scores = np.where(found >= 0, np.einsum("qd,qjd->qj", a, b[found]), -np.inf)
    starts = np.cumsum(counts) - counts
    q, j = np.nonzero(found >= 0)
    hit = found[q, j]
    rows = pd.DataFrame({"q": np.repeat(q, counts[hit]), "score": np.repeat(scores[q, j], counts[hit])})
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts[hit]) - counts[hit], counts[hit])
    rows["query_id"], rows["vec_id"] = query_ids[rows.q], ids[np.repeat(starts[hit], counts[hit]) + within]
    rows = rows[rows.query_id != rows.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return rows.groupby("query_id").head(k)[["query_id", "vec_id", "score"]]

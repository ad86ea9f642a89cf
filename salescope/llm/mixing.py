"""Mix documents so that each source reaches its target share.

Every document is repeated a Poisson-distributed number of times, whose mean is the
repetition rate its source needs.  The number comes from a hash of the document, so it
does not depend on partitioning and a repeated run gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import broadcast_if_small, free_name, kept

# Largest mean drawn at once; higher rates are sums of independent draws.
STEP = 16.0


def temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """A weight for each ``source``: its number of documents to the power ``exponent``.

    1 keeps the sources' own shares, 0 makes them equal; values between raise small
    sources without letting them dominate.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat and shuffle ``docs`` so that expected document counts follow ``weights``.

    ``weights`` has ``source`` and ``weight``, one row per source.  The mixture has
    ``size`` times as many documents as ``docs`` on average.  A source that is missing
    from ``weights``, or has a null, zero or negative weight, is left out; a null source
    is a source like any other.  Weights of sources without documents are ignored.
    Returns the columns of ``docs`` in a random order over all partitions, with copies of
    a document as equal rows.  Rows that are equal in ``doc_id`` and ``text`` are repeated
    equally often.
    """
    key, cdf, steps, n = (free_name(docs, c) for c in ("_source", "_cdf", "_steps", "_copy"))
    rates = kept(repetition_rates(docs, weights, size)).select(
        F.col("source").alias(key),
        F.ceil(F.col("rate") / STEP).cast("int").alias(steps),
        _poisson_cdf(F.col("rate") / F.ceil(F.col("rate") / STEP)).alias(cdf),
    )
    rates = broadcast_if_small(rates, F.lit(2048))
    identity = [F.col("doc_id"), F.col("text")]

    def draw(total: Column, step: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), step, *identity), 11) / F.lit(float(1 << 53))
        return total + F.size(F.filter(cdf, lambda below: below <= chance))

    copies = F.aggregate(F.sequence(F.lit(1), F.col(steps)), F.lit(0), draw)
    place = F.xxhash64(F.lit(seed), F.lit("order"), F.col(n), *identity)
    return (
        docs.join(rates, docs["source"].eqNullSafe(rates[key]))
        .withColumn(n, copies)
        .where(F.col(n) > 0)
        .withColumn(n, F.explode(F.sequence(F.lit(1), F.col(n))))
        .withColumn(n, place)
        .select(*docs.columns, n)
        .repartition(n)
        .sortWithinPartitions(n)
        .drop(n)
    )


def repetition_rates(docs: DataFrame, weights: DataFrame, size: float = 1.0) -> DataFrame:
    """``source`` and ``rate``: how often each of its documents has to be repeated on average."""
    counts = docs.groupBy(F.col("source").alias("_s")).agg(F.count("*").alias("_n"))
    present = counts.join(weights.where("weight > 0"), F.col("_s").eqNullSafe(F.col("source")))
    totals = present.agg(F.sum("weight").alias("_weight"))
    return (
        present.crossJoin(F.broadcast(totals))  # one row
        .crossJoin(F.broadcast(counts.agg(F.sum("_n").alias("_docs"))))
        .select("source", (F.col("weight") / F.col("_weight") * F.col("_docs") * size / F.col("_n")).alias("rate"))
        .where("rate > 0")
    )


def _poisson_cdf(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ..., for a mean of at most ``STEP``."""

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = F.element_at(state["cdf"], -1) + p
        return F.struct(p.alias("p"), F.concat(state["cdf"], F.array(total)).alias("cdf"))

    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("cdf"))
    ks = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 15).cast("int"))
    return F.aggregate(ks, start, add, lambda state: state["cdf"])

"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import work_dir

# Largest table, in bytes, that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
DEFAULT_BATCH = "67108864b"  # what Spark reports when no size is set


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, so they neither repeat the work nor depend on
    the executors that did it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting the batches in which its session sends rows to Python to ``BATCH_BYTES``.

    Each task holds a few batches in several forms, so texts would fill an executor's memory
    at Spark's default size.  A session that sets a size of its own keeps it.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key) == DEFAULT_BATCH:
        conf.set(key, str(BATCH_BYTES))
    return df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark a stored table for broadcast if its measured size is within ``BROADCAST_BYTES``.

    A larger table is returned as it is and joined by a shuffle.
    """
    size = df.agg(F.sum(row_bytes + F.lit(32))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df

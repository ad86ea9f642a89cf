"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> list[tuple[str, int]]:
    """Texts and labels (0 or 1) of up to ``rows`` documents.

    Texts of over ``longest`` characters, null texts and null labels are passed over.  The
    documents with the smallest hash of their id are taken, so the sample is the same
    every time.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    ids = docs.where(F.length("text") <= longest).select("doc_id").join(known, "doc_id")
    picked = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    rows_ = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").collect()
    return [(r.text, r.label) for r in rows_]

"""Prepare a document collection for training a language model.

Low-quality documents go, one document of each near-duplicate group stays, passages that
repeat across the rest are cut out, the sources are mixed to even shares, and the result is
encoded into token ids.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import mixing, pieces, quality, repeats, simhash
from salescope.session import work_dir
from salescope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it is fitted to the stored labels."""
    model = quality.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group of near duplicates."""
    return simhash.near_distinct(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out windows of 35 words that occur elsewhere; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs, window=35).where("n_removed < n_words or n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_evenly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources' shares are evened out by a square root, and shuffle them."""
    return mixing.mix_sources(docs, mixing.temperature_weights(docs, exponent=0.5))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids and check that they decode to it."""
    return pieces.encode_checked(docs, pieces.default_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_evenly),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the stored documents through all stages, each written below the shared work folder."""
    out = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

"""Training-data operators applied to the stored tables of a folder.

Each function takes a session and the folder that holds ``documents``, ``labels``, ``pages``
and ``embeddings``, and returns a result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import edit_prints, html_text, mixing, neighbours, pieces, quality, repeats, simhash, subvectors, toxicity
from salescope.sources.tables import read_table


def _set_aside(groups: int, group: int) -> Column:
    """Whether a document is kept out of training to measure a classifier on it."""
    return F.crc32(F.col("doc_id").cast("string")) % groups == group


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document over four-word shingles, and its group at up to four differing bits."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is good, by a model that never saw a third of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = _set_aside(3, 1)
    model = quality.train(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many documents as there are, with the sources' shares evened out by a square root."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mix_sources(docs, mixing.temperature_weights(docs, exponent=0.5))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is toxic and the sentences to blame, by a model that never saw a quarter of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = _set_aside(4, 2)
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "toxic_sentences")


def edit_fingerprint_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's edit fingerprint, and how like it stays when a quarter of the text is replaced."""
    return edit_prints.edit_survival(read_table(spark, base_dir, "documents"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with a check that they decode to its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pieces.encode_checked(docs, pieces.default_model())


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without windows of 35 words that occur elsewhere, as a digest."""
    docs = repeats.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), window=35)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of the stored vectors after ten rounds, with each vector's distance to its centroid."""
    return subvectors.cluster(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"), k=8, dims=64, rounds=10)

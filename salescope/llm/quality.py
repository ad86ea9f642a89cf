"""Judge the quality of documents with a small convolutional network over their bytes.

A text is cut into overlapping chunks that cover all of it.  Learned filters slide over
each chunk, the strongest answer of each filter goes through one hidden layer to a score
for the chunk, and the document's probability comes from the mean of its chunks' scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import free_name, in_small_batches
from salescope.llm.sampling import labelled_sample

KINDS = 32  # kinds of bytes the filters tell apart
WIDTH = 6  # bytes a filter sees at once
FILTERS = 16
HIDDEN = 16
CHUNK = 512
STEP = CHUNK - WIDTH + 1
BLOCK = 64  # chunks whose filter answers are held at once


def _byte_kinds() -> np.ndarray:
    """1-26: letters a-z, 27: A-Z, 28: digits, 29: space and control bytes, 30: other ASCII, 31: the rest; 0 is padding."""
    kinds = np.full(256, 29, np.int32)
    kinds[33:127], kinds[128:] = 30, 31
    kinds[48:58], kinds[65:91], kinds[97:123] = 28, 27, np.arange(1, 27)
    return kinds


BYTE_KINDS = _byte_kinds()


@dataclass
class QualityModel:
    filters: np.ndarray  # WIDTH x KINDS x FILTERS
    hidden: np.ndarray  # FILTERS + 2 (length, constant) x HIDDEN
    out: np.ndarray  # HIDDEN + 1

    def probability(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each whole text is good; an empty text is one empty chunk."""
        halves, sums, counts = tables(self.filters), np.zeros(len(texts)), np.zeros(len(texts))
        for kinds, lengths, of in _blocks((t or "").encode() for t in texts):
            pooled = with_length(_strongest(answers_of(halves, kinds)), lengths)
            scores = np.tanh(pooled @ self.hidden) @ self.out[:-1] + self.out[-1]
            sums += np.bincount(of, scores, len(texts))
            counts += np.bincount(of, minlength=len(texts))
        return 1 / (1 + np.exp(-sums / np.maximum(counts, 1)))


def tables(filters: np.ndarray) -> list[np.ndarray]:
    """Answers to every three kinds of bytes in a row, for each half of the filters' width.

    A filter that would reach into the padding has no answer.
    """
    halves = [(f[0][:, None, None] + f[1][None, :, None] + f[2][None, None, :]) for f in (filters[:3], filters[3:])]
    halves[1][:, :, 0] = -np.inf
    return [h.reshape(-1, FILTERS) for h in halves]


def answers_of(halves: list[np.ndarray], kinds: np.ndarray) -> np.ndarray:
    """The filters' answers at each position of each chunk: chunks x positions x filters."""
    triples = (kinds[:, :-2] * KINDS + kinds[:, 1:-1]) * KINDS + kinds[:, 2:]
    answers = halves[0].take(triples[:, :-3], axis=0)
    answers += halves[1].take(triples[:, 3:], axis=0)
    return answers


def _strongest(answers: np.ndarray) -> np.ndarray:
    """Maximum over the positions, taken by halves, which keeps the rows long."""
    while answers.shape[1] > 1:
        half = answers.shape[1] // 2
        top = np.maximum(answers[:, :half], answers[:, half : 2 * half])
        if answers.shape[1] % 2:
            top[:, 0] = np.maximum(top[:, 0], answers[:, -1])
        answers = top
    return answers[:, 0]


def with_length(strongest: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.maximum(strongest, 0), np.log1p(lengths) / 3 - 1, np.ones(len(lengths))]).astype(np.float32)


def chunk_starts(length: int) -> range:
    """Where the chunks of a text of this many bytes start; neighbours share ``WIDTH - 1`` bytes."""
    return range(0, max(length - WIDTH + 1, 1), STEP)


def padded_kinds(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of bytes, one row for each chunk, with padding, and the chunks' lengths."""
    lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
    kinds = BYTE_KINDS[np.frombuffer(b"".join(c.ljust(CHUNK) for c in chunks), np.uint8).reshape(-1, CHUNK)]
    for i in np.flatnonzero(lengths < CHUNK):
        kinds[i, lengths[i] :] = 0
    return kinds, lengths


def _blocks(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """All chunks of all texts, a block at a time, with the number of the text each belongs to."""
    chunks, of = [], []
    for i, text in enumerate(texts):
        for a in chunk_starts(len(text)):
            chunks.append(text[a : a + CHUNK])
            of.append(i)
            if len(chunks) == BLOCK:
                yield *padded_kinds(chunks), of
                chunks, of = [], []
    if chunks:
        yield *padded_kinds(chunks), of


def fit(sample: list[tuple[str, int]], steps: int = 800, chunks: int = 3, seed: int = 0) -> QualityModel:
    """Fit the network to texts and their labels (1: good) by stochastic gradient descent.

    Each step shows up to ``chunks`` random chunks of 64 texts.  Without any labelled text
    the model answers about one half throughout.
    """
    rng = np.random.default_rng(seed)
    shapes = (WIDTH, KINDS, FILTERS), (FILTERS + 2, HIDDEN), (HIDDEN + 1,)
    weights = [rng.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.3, 0.3, 0.1), shapes)]
    texts = [t.encode() for t, _ in sample]
    labels = np.array([y for _, y in sample], np.float32)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if sample else 1):
        some = rng.integers(0, len(sample), 64)
        drawn = [(i, texts[k][a : a + CHUNK]) for i, k in enumerate(some) for a in _drawn(len(texts[k]), chunks, rng)]
        slopes = _slopes(weights, *padded_kinds([c for _, c in drawn]), np.array([i for i, _ in drawn]), labels[some])
        rate = 0.01 * (1 - step / steps) + 0.0005
        for w, g, m, v in zip(weights, slopes, first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(*weights)


def _drawn(length: int, chunks: int, rng: np.random.Generator) -> np.ndarray:
    starts = np.array(chunk_starts(length))
    return starts if len(starts) <= chunks else rng.choice(starts, chunks, replace=False)


def _slopes(weights: list[np.ndarray], kinds: np.ndarray, lengths: np.ndarray, of: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss of one batch."""
    filters, hidden, out = weights
    answers = answers_of(tables(filters), kinds)
    best = _strongest(answers)
    chunk, place, by = np.unravel_index(np.flatnonzero(answers == best[:, None]), answers.shape)
    at = np.zeros(best.shape, np.int64)
    at[chunk, by] = place  # where each filter answered most strongly
    pooled = with_length(best, lengths)
    inner = np.tanh(pooled @ hidden)
    counts = np.bincount(of, minlength=len(labels))
    scores = np.bincount(of, inner @ out[:-1] + out[-1], len(labels)) / counts
    slope = ((1 / (1 + np.exp(-scores)) - labels) / counts / len(labels))[of].astype(np.float32)
    to_inner = slope[:, None] * out[:-1] * (1 - inner**2)
    to_pooled = (to_inner @ hidden.T)[:, :FILTERS] * (best > 0)
    to_filters = np.zeros_like(filters)
    for j in range(WIDTH):
        np.add.at(to_filters[j], (np.take_along_axis(kinds, at + j, 1), np.arange(FILTERS)[None, :]), to_pooled)
    return [to_filters, pooled.T @ to_inner, np.append(inner.T @ slope, slope.sum()).astype(np.float32)]


def train(docs: DataFrame, labels: DataFrame, rows: int = 5000, longest: int = 50_000) -> QualityModel:
    """A model fitted to a bounded sample of ``labels`` (``doc_id``, ``quality``); see ``labelled_sample``."""
    return fit(labelled_sample(docs, labels, "quality", rows, longest))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is good, from 0 to 1, in ``column``.

    Only the text is looked at.  Null texts count as empty.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(texts.tolist()), dtype=float)

    return in_small_batches(docs).withColumn(column, score("text"))


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score is below ``least``."""
    column = free_name(docs, "_score")
    return score_quality(docs, model, column).where(F.col(column) >= least).select(*docs.columns)

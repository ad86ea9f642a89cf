"""Find toxic documents, and the sentences that make them so, from labels of whole documents.

Each sentence gets a probability from its words and the beginnings of its words.  A document
is toxic if at least one of its sentences is, so its probability is one minus the product of
the sentences' chances of being harmless.  A sentence counts only as far as it exceeds a faint
suspicion, so a text does not become toxic by its length.  Only the combined probability is
fitted to the labels; which sentences are to blame is learned on the way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import free_name, in_small_batches
from salescope.llm.sampling import labelled_sample

ENDS = "。！？｡"  # full stops and marks of other scripts
SENTENCE_END = re.compile(rf"[.!?\n{ENDS}]")
FOREIGN_END = re.compile("|".join(ENDS).encode())
# Other marks beyond ASCII, in UTF-8: Latin-1 signs, general punctuation with all kinds of quotes, CJK and full-width marks.
FOREIGN_MARK = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]|\xef\xbc[\x80-\x8f\x9a-\xa0]|\xef\xbb\xbf")
# Turns what ends a sentence into a full stop and other ASCII characters outside words into spaces.
PLAIN = bytes(46 if b in b".!?\n" else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
STARTS = (4, 5, 6)  # lengths of the word beginnings that are looked at
REMEMBERED = 1 << 19  # words whose weight a task keeps
BASE = -10.0  # log-odds of a sentence without telling words
FAINT = -5.0  # log-odds up to which a sentence adds nothing to its text's probability
SPARSITY = 1.0  # evidence, in documents, that a sign must exceed to count


def harm(odds: np.ndarray) -> np.ndarray:
    """What sentences of these log-odds add to minus the logarithm of a text's chance of being harmless."""
    return np.maximum(np.logaddexp(0, odds) - np.logaddexp(0, FAINT), 0)


def tokens(text: str) -> list[bytes]:
    """Lower-case words, and a full stop where a sentence ends."""
    data = text.lower().encode()
    if not data.isascii():
        data = FOREIGN_MARK.sub(b" ", FOREIGN_END.sub(b".", data))
    return data.translate(PLAIN).replace(b".", b" . ").split()


def signs(token: bytes) -> list[str]:
    """The word itself and its beginnings, marked by a dash."""
    word = token.decode()
    return [word, *(word[:n] + "-" for n in STARTS if len(word) > n)]


class _WordWeights(dict):
    """Weights of words, worked out from their signs when first asked for; NaN ends a sentence."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__({b".": np.nan})
        self.signs = weights
        self.starts = {s.encode()[:4] for s in weights}

    def __missing__(self, word: bytes) -> float:
        weight = sum(self.signs.get(s, 0.0) for s in signs(word)) if word[:4] in self.starts else 0.0
        if len(self) < REMEMBERED:
            self[word] = weight
        return weight


@dataclass
class ToxicityModel:
    weights: dict[str, float]

    def judge(self, texts: Iterator[str | None], least: float) -> Iterator[tuple[float, list[str]]]:
        """For each text, its probability and its sentences of probability ``least`` or more."""
        words = _WordWeights(self.weights)
        bar = np.log(least / (1 - least))
        for text in texts:
            found = np.fromiter(map(words.__getitem__, tokens(text or "")), float)
            ends = np.isnan(found)
            of, found = np.cumsum(ends)[~ends], found[~ends]
            odds = np.where(np.bincount(of) > 0, BASE + np.bincount(of, found), -np.inf)
            blamed = np.flatnonzero(odds >= bar)
            parts = SENTENCE_END.split(text) if len(blamed) else []
            yield float(-np.expm1(-harm(odds).sum())), [parts[i].strip() for i in blamed]


def fit(sample: list[tuple[str, int]], rounds: int = 120) -> ToxicityModel:
    """Fit the word weights to texts and their labels (1: toxic).

    Without toxic texts no word counts against a text.
    """
    vocabulary: dict[bytes, int] = {}
    doc, sentence, word, sentences = [], [], [], 0
    for d, (text, _) in enumerate(sample):
        for part in SENTENCE_END.split(text):
            if own := tokens(part):
                word += [vocabulary.setdefault(w, len(vocabulary)) for w in own]
                sentence += [sentences] * len(own)
                doc.append(d)
                sentences += 1
    numbers: dict[str, int] = {}
    pairs = np.array([(i, numbers.setdefault(s, len(numbers))) for w, i in vocabulary.items() for s in signs(w)]).reshape(-1, 2).T
    doc, sentence, word = (np.array(x, np.int64) for x in (doc, sentence, word))
    toxic = np.array([y for _, y in sample], bool)
    weights, speed = np.zeros(len(numbers)), np.full(len(numbers), 1e-2)
    for _ in range(rounds if toxic.any() else 0):
        by_word = np.bincount(pairs[0], weights[pairs[1]], len(vocabulary))
        odds = BASE + np.bincount(sentence, by_word[word], sentences)
        harmless = np.clip(np.bincount(doc, harm(odds), len(sample)), 1e-9, 50)  # minus its logarithm
        # A toxic text's sentences share the blame by their chances, equally before any word is telling.
        chances = np.maximum(np.bincount(doc, np.logaddexp(0, odds), len(sample)), 1e-9)
        blame = np.where(toxic, -harmless / np.expm1(harmless) / chances, 1.0)
        slope = blame[doc] / (1 + np.exp(-np.maximum(odds, -50)))
        change = np.bincount(pairs[1], np.bincount(word, slope[sentence], len(vocabulary))[pairs[0]], len(numbers))
        speed += change**2
        step = 0.7 / np.sqrt(speed)
        moved = weights - step * change
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * SPARSITY, 0)
    return ToxicityModel({s: float(weights[i]) for s, i in numbers.items() if weights[i]})


def train(docs: DataFrame, labels: DataFrame, rows: int = 6000, longest: int = 20_000) -> ToxicityModel:
    """A model fitted to a bounded sample of ``labels`` (``doc_id``, ``toxic``); see ``labelled_sample``."""
    return fit(labelled_sample(docs, labels, "toxic", rows, longest))


def score_toxicity(docs: DataFrame, model: ToxicityModel, sentence_least: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, the chance that the whole text is toxic, and ``toxic_sentences``.

    The latter are the sentences whose own probability is ``sentence_least`` or more, in
    order.  Only the text is looked at; null and empty texts have score 0.  Columns of these
    names are replaced.
    """
    name = free_name(docs, "_judged")

    @F.pandas_udf("score double, toxic_sentences array<string>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.judge(texts, sentence_least), columns=["score", "toxic_sentences"])

    judged = in_small_batches(docs).drop("score", "toxic_sentences").withColumn(name, judge("text"))
    return judged.select("*", f"{name}.score", f"{name}.toxic_sentences").drop(name)

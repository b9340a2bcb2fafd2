"""Toxic documents and the sentences that make them so, learnt from document labels alone.

A document is a bag of sentences, and it is toxic when at least one of them is. A sentence's
probability is a logistic function of the terms in it; those of a document's sentences are
combined by noisy-or, 1 - (1 - p1)(1 - p2)..., and the weights are fitted so that this meets
the labels of documents. The same weights then tell which sentences offend.

Length alone makes no text toxic. A sentence without terms adds nothing: the chance that a text
is toxic without any sign of it counts once for the whole text. Weak signs turn up in clean texts
too, so they count only beyond what clean text of the same length holds.

Terms are words, and the beginnings of words to catch their inflected forms. The labelled
sample first picks the terms that tell the classes apart.
"""

from __future__ import annotations

import re
from collections import Counter
from math import exp, expm1, log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import body, labelled_sample, lower_in_place

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (5, 7)
SAMPLE_DOCUMENTS = 20_000
SIGNIFICANT = 2.0
OFFENDS = 0.5
SURE = 0.9


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, which are marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def sentences(text: str) -> list[tuple[int, int]]:
    """(start, end) of every sentence; a text without any is one sentence."""
    return [m.span() for m in SENTENCE.finditer(text)] or [(0, len(text))]


def _term_counts(batches):
    """Documents of each class that hold a term."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label else clean).update({t for w in set(WORD.findall(lower_in_place(text))) for t in terms(w)})
    keys = list(toxic | clean)
    yield pd.DataFrame({"term": keys, "toxic": [toxic[k] for k in keys], "clean": [clean[k] for k in keys]}, dtype=object)


def _bag(text: str, index: dict[str, int]) -> tuple[int, list[list[int]]]:
    """The number of sentences, and the known terms of each that has any."""
    low, spans = lower_in_place(text), sentences(text)
    found = [sorted({index[t] for w in WORD.findall(low, a, b) for t in terms(w) if t in index}) for a, b in spans]
    return len(spans), [f for f in found if f]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_noisy_or(bags: list[list[list[int]]], labels: np.ndarray, width: int, steps: int = 400,
                 penalty: float = 2e-4) -> np.ndarray:
    """Term weights, and the bias last, under which noisy-or over the sentences with terms and one
    background chance for each document fits ``labels``."""
    # The background is a sentence without terms, one in each document.
    doc = np.concatenate([np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.arange(len(bags))])
    rows = [s for b in bags for s in b]
    at = np.repeat(np.arange(len(rows)), [len(s) for s in rows])
    term = np.array([t for s in rows for t in s], int)
    weights, first, second = np.append(np.zeros(width), -4.0), np.zeros(width + 1), np.zeros(width + 1)
    positive = labels.sum()
    share = np.where(labels == 1, 0.5 / max(1, positive), 0.5 / max(1, len(labels) - positive))
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(at, weights[term], len(doc)) + weights[-1])
        none = np.exp(np.bincount(doc, np.log1p(-p), len(bags)))
        pull = np.where(labels == 1, -none / np.maximum(1 - none, 1e-9), 1.0) * share
        slope = pull[doc] * p
        gradient = np.append(np.bincount(term, slope[at], width), slope.sum()) + penalty * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def weak_signs(bags: list[tuple[int, list[list[int]]]], weights: np.ndarray) -> tuple[float, float]:
    """Mean and variance, over all sentences of clean documents, of what those that aren't surely
    toxic add to a document."""
    sums = np.array([weights[s].sum() + weights[-1] for _, b in bags for s in b], float)
    signs = np.maximum(0, np.log1p(-_sigmoid(weights[-1])) - np.log1p(-_sigmoid(sums)))[_sigmoid(sums) < SURE]
    n = max(1, sum(size for size, _ in bags))
    mean = signs.sum() / n
    return float(mean), float((signs**2).sum() / n - mean**2)


class Model:
    """Weights of terms, with the score of a text and its offending sentences. ``chance`` and
    ``spread`` are mean and variance of the weak signs in a clean sentence."""

    def __init__(self, weights: dict[str, float], bias: float, chance: float = 0.0, spread: float = 0.0):
        self.weights, self.bias, self.chance, self.spread, self.known = weights, bias, chance, spread, {}

    def word(self, word: str) -> tuple[tuple[str, float], ...]:
        """The weighted terms of a word, remembered for the next time."""
        if len(self.known) > 200_000:
            self.known.clear()
        own = self.known[word] = tuple((t, self.weights[t]) for t in terms(word) if t in self.weights)
        return own

    def score(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        low, spans, offending = lower_in_place(text), sentences(text), []
        # Logs of the chance that nothing offends: of the background, and of what sentences add.
        background = -log1p(exp(self.bias))
        sure = weak = 0.0
        for start, end in spans:
            found: dict[str, float] = {}
            for w in WORD.findall(low, start, end):
                own = self.known.get(w)
                found.update(self.word(w) if own is None else own)
            if found:
                p = 1 / (1 + exp(-max(-30.0, min(30.0, self.bias + sum(found.values())))))
                sign = max(0.0, background - log1p(-p))
                if p >= SURE:
                    sure += sign
                else:
                    weak += sign
                if p >= OFFENDS:
                    offending.append((start, end))
        usual = self.chance * len(spans) + 2 * sqrt(self.spread * len(spans))
        return -expm1(background - sure - max(0.0, weak - usual)), offending


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE_DOCUMENTS,
        id_col: str = "doc_id", text_col: str = "text") -> Model:
    """The model of a sample of at most about ``most`` labelled documents. Without documents
    of both classes every text scores the share of the only class."""
    sample = labelled_sample(docs, labels, label, most, id_col, text_col).select("text", "label").persist()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return Model({}, 30.0 if 1 in sizes else -30.0)
    counts = (sample.mapInPandas(_term_counts, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # How far the share of toxic documents with the term stands above that of clean ones, in
    # standard errors.
    p, q = (F.col("toxic") + 0.5) / (sizes[1] + 1), (F.col("clean") + 0.5) / (sizes[0] + 1)
    error = F.sqrt(p * (1 - p) / sizes[1] + q * (1 - q) / sizes[0])
    best = counts.where("toxic >= 3").where((p - q) / error >= SIGNIFICANT).orderBy("term").collect()
    index = {r["term"]: k for k, r in enumerate(best)}

    def bags(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_bag(t, index) for t in texts], columns=["size", "bag"])

    bags.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    drawn = F.pandas_udf(bags, "size int, bag array<array<int>>")("text")
    rows = sample.select("label", drawn.alias("drawn")).select("label", "drawn.*").collect()
    sample.unpersist()
    weights = fit_noisy_or([r["bag"] for r in rows], np.array([r["label"] for r in rows]), len(index))
    clean = [(r["size"], r["bag"]) for r in rows if not r["label"]]
    return Model({t: float(weights[k]) for t, k in index.items()}, float(weights[-1]), *weak_signs(clean, weights))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, offending): the probability that each document is toxic and the
    sentences, as (start, end) in code points, that are more likely toxic than not.

    Only the text counts. A missing or empty text is one sentence without terms. Repeated rows
    come back as often as they occur; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.score(t) for t in texts], columns=["score", "offending"], dtype=object)

    rate.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    rated = F.pandas_udf(rate, "score double, offending array<struct<start:int,end:int>>")
    return docs.select(F.col(id_col).alias("doc_id"), rated(body(text_col)).alias("rated")).select("doc_id", "rated.*")

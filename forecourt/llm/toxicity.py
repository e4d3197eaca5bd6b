"""Severity of toxic wording, by cumulative-link ordinal regression.

Severity is an ordered grade: 0 clean, 1 mild, 2 severe.  The model keeps one
weight per hashed text feature and one cut point per grade boundary,
``P(grade <= k) = sigmoid(cut_k - w.x)``, so every boundary shares the weights
and the grades stay ordered.  A feature is a word or the first letters of a
word (which catches inflected forms); its value is the number of distinct
words of the text that carry it.  Only features that toxic documents hold more
often than chance explains are fitted, and their weights are held at zero or
above under an L1 penalty: wording can speak for a higher grade or not at all,
so a long harmless text neither adds up to a high score nor hides an insult.

The model is fitted on a bounded sample of labelled documents
(``max_labelled``) and then applied to every document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
#: Texts scored at a time.
ROWS = 500
PREFIXES = (4, 5)
WORD = re.compile(r"\w+")
SCHEMA = "doc_id long, expected_severity double, toxic_probability double, grade int, toxic boolean"


@dataclass(frozen=True)
class SeverityModel:
    """Non-zero weights by feature bucket, the ascending cut points, and the score above which a text is toxic."""

    weights: dict[int, float]
    cuts: tuple[float, ...]
    limit: float


def word_features(word: str) -> list[int]:
    """Buckets of a word: the word itself and its first letters."""
    buckets = [crc32(word.encode("utf-8", "replace")) % BUCKETS]
    for n in PREFIXES:
        if len(word) >= n:
            buckets.append(crc32(b"-", crc32(word[:n].encode("utf-8", "replace"))) % BUCKETS)
    return buckets


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def severity_grades(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for clean documents; toxic ones are split at their median amount of toxic wording.

    The amount is the number of :func:`telling` features.  ``doc`` and
    ``feature`` are the (document, feature) pairs of the sample.
    """
    marker = telling(doc, feature, toxic > 0)
    amount = np.bincount(doc, weights=marker[feature], minlength=len(toxic))
    middle = np.median(amount[toxic > 0]) if toxic.any() else 0.0
    return np.where(toxic > 0, 1 + (amount > middle), 0)


def telling(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each feature, whether toxic documents hold it more often than chance explains.

    That is at least three documents, most of them toxic, and four standard
    deviations above the count expected at the sample's share of toxic ones.
    """
    seen = np.bincount(feature, minlength=BUCKETS)
    bad = np.bincount(feature, weights=toxic[doc], minlength=BUCKETS)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    return (seen >= 3) & (bad > 0.5 * seen) & (bad - seen * share > 4 * np.sqrt(seen * share * (1 - share)))


def verdict_limit(score: np.ndarray, toxic: np.ndarray, clean_cost: float = 3.0) -> float:
    """The score limit with the least cost on the sample; calling a clean text toxic costs ``clean_cost`` misses.

    Of equally good limits, the middle of the widest gap between scores.
    """
    order = np.argsort(score, kind="stable")
    score, toxic = score[order], toxic[order]
    missed = np.cumsum(toxic)
    wrong = np.sum(~toxic) - np.cumsum(~toxic)
    gap = np.diff(np.append(score, score[-1] + 2))
    cost = np.where(gap > 0, missed + clean_cost * wrong, np.inf)
    best = np.lexsort((-gap, cost))[0]
    return float(score[best] + gap[best] / 2)


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray,
                l1: float = 1e-5, rounds: int = 400, rate: float = 0.5) -> SeverityModel:
    """Cumulative-link regression by proximal AdaGrad over the whole sample.

    ``grade`` holds the grade of each document; grades run from 0 to the
    largest one seen (at least 2, so that an all-clean sample also fits).
    """
    keep = telling(doc, feature, grade > 0)[feature]
    doc, feature = doc[keep], feature[keep]
    kinds, column = np.unique(feature, return_inverse=True)
    top, n = max(2, int(grade.max(initial=0))), max(len(grade), 1)
    share = np.array([(np.sum(grade <= k) + 0.5) / (n + 1) for k in range(top)])
    cuts = np.log(share / (1 - share))
    weights, squares, cut_squares = np.zeros(len(kinds)), np.full(len(kinds), 1e-8), np.full(top, 1e-8)
    rows = np.arange(len(grade))
    for _ in range(rounds if len(kinds) else 0):
        score = np.bincount(doc, weights=weights[column], minlength=len(grade))
        below = np.zeros((len(grade), top + 2))
        below[:, 1:-1] = sigmoid(cuts[None, :] - score[:, None])
        below[:, -1] = 1.0
        upper, lower = below[rows, grade + 1], below[rows, grade]
        likely = np.maximum(upper - lower, 1e-9)
        pull = (1 - upper - lower) / n
        slope = np.bincount(column, weights=pull[doc], minlength=len(kinds))
        cut_slope = np.array([
            (np.sum((lower * (1 - lower) / likely)[grade == k + 1])
             - np.sum((upper * (1 - upper) / likely)[grade == k])) / n for k in range(top)])
        squares += slope ** 2
        cut_squares += cut_slope ** 2
        step = rate / np.sqrt(squares)
        weights -= step * slope
        weights = np.maximum(weights - step * l1, 0)
        cuts = np.maximum.accumulate(cuts - rate * cut_slope / np.sqrt(cut_squares) + 1e-6 * np.arange(top))
    score = np.bincount(doc, weights=weights[column], minlength=len(grade))
    used = np.flatnonzero(weights)
    return SeverityModel({int(kinds[i]): float(weights[i]) for i in used}, tuple(map(float, cuts)),
                         verdict_limit(score, grade > 0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000) -> SeverityModel:
    """Fit on at most ``max_labelled`` labelled documents, picked by a hash of their id.

    ``labels`` needs ``doc_id`` and ``toxic`` (0/1).  Only the sample's
    feature numbers reach the driver.  Without usable labels the model calls
    nothing toxic.
    """
    picked = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "_toxic")

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[b for w in sorted(distinct_words(t)) for b in word_features(w)]
                     for t in batch["text"]]
            yield pd.DataFrame({"features": found, "toxic": batch["_toxic"]})

    got = sample.mapInPandas(featurise, "features array<int>, toxic int").toArrow().combine_chunks()
    toxic = got["toxic"].to_numpy()
    if not toxic.any():
        return SeverityModel({}, (20.0, 21.0), 20.0)
    doc = np.repeat(np.arange(len(toxic), dtype=np.int32), pc.list_value_length(got["features"]).to_numpy())
    feature = pc.list_flatten(got["features"]).to_numpy()
    grade = severity_grades(doc, feature, toxic)
    return fit_ordinal(doc, feature, grade)


class WordWeights(dict):
    """Weight of each word under a model, worked out once for the first ``remembered`` words."""

    def __init__(self, weights: dict[int, float], remembered: int = 200_000) -> None:
        super().__init__()
        self.weights, self.remembered = weights, remembered

    def __missing__(self, word: str) -> float:
        weight = 0.0
        for bucket in word_features(word):
            if bucket in self.weights:
                weight += self.weights[bucket]
        if len(self) < self.remembered:
            self[word] = weight
        return weight


class Scorer:
    """Linear scores of texts."""

    def __init__(self, model: SeverityModel) -> None:
        self.cuts, self.limit = np.asarray(model.cuts), model.limit
        self.known = WordWeights(model.weights)

    def scores(self, texts: pd.Series) -> np.ndarray:
        return np.array([math.fsum(map(self.known.__getitem__, distinct_words(t))) for t in texts], dtype=float)


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity, probability of any toxic grade, likeliest grade and verdict per document.

    One row per input row, repeated ones included.  Null and empty texts have
    no features and get the score of wording that says nothing.  ``toxic``
    is true above the model's limit, which weighs misses against clean texts
    on the labelled sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            total = scorer.scores(batch["text"])
            above = 1 - sigmoid(scorer.cuts[None, :] - total[:, None])
            edge = np.ones((len(total), 1))
            shares = -np.diff(np.hstack([edge, above, 0 * edge]), axis=1)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "expected_severity": above.sum(axis=1),
                "toxic_probability": above[:, 0], "grade": shares.argmax(axis=1),
                "toxic": total > scorer.limit})

    return docs.select("doc_id", "text").mapInPandas(score, SCHEMA)


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without the documents that :func:`score_toxicity` calls toxic, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Whole rows go through, so that none has to wait beside the Python worker.
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield part.filter(pa.array(scorer.scores(part.column("text").to_pylist()) <= scorer.limit))

    return docs.mapInArrow(clean, docs.schema)

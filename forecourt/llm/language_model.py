"""Log probability of texts under a hashed maximum-entropy language model.

A token's probability is factored by its class: ``P(class | words before)``
times ``P(token | class)``.  Classes are hashed word endings, which tell much
of a word's grammar and language; short words are their own ending.  The class
is predicted by a softmax over two hashed features of the context, the class of
the word before (an n-gram feature) and that of the one before it (a skip
feature).  Within a class the maximum-entropy solution without context features
is the smoothed relative frequency, which is read off the corpus counts.

Everything is learned from all training documents.  One pass counts the tokens
and, for the softmax, how often each context and each feature with each class
occur.  Those counts stay in Spark as a fixed number of blocks, however large
the corpus.  In every training round the tasks compare the observed with the
expected counts of their blocks, which is the gradient of the likelihood, and
return scaled steps for their own weights.

With two features, the softmax's normalisers for all contexts are one matrix
product, so scoring a token takes three look-ups.  The most frequent tokens
(``FREQUENT``) are sent to every task; the others, whose number grows with the
corpus, are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.lineage import stored

FREQUENT = 200_000
CLASSES = 1024
BLOCKS = 8
ROUNDS = 5
#: Added to observed and expected counts, so that rare ones move a weight little.
PRIOR = 2.0
#: Stands for the end of a text, and for what is before its start; no word can hold white space.
END = b"\n"
TEXT_SCORES = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
               "log_classes double, rare array<long>")


def token_key(token: bytes) -> int:
    value = xxh64_intdigest(token)
    return value - (1 << 64) if value >> 63 else value


def token_class(token: bytes) -> int:
    """Bucket of a word's last letters; the end of a text has its own."""
    return CLASSES - 1 if token == END else crc32(token[-3:]) % (CLASSES - 1)


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def contexts(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the word before each token and of the one before that; ``starts`` are the texts' first tokens."""
    before, skipped = np.roll(classes, 1), np.roll(classes, 2)
    before[starts] = skipped[starts] = CLASSES - 1
    second = starts + 1
    skipped[second[second < len(classes)]] = CLASSES - 1
    return before, skipped


class Seen(dict):
    """Numbers tokens as they are met, with their classes and counts, and counts contexts."""

    def __init__(self) -> None:
        super().__init__()
        self.classes: list[int] = []
        self.cells = np.zeros(3 * CLASSES * CLASSES, np.int64)
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.classes.clear()
        self.times = np.zeros(0, np.int64)

    def __missing__(self, token: bytes) -> int:
        number = self[token] = len(self.classes)
        self.classes.append(token_class(token))
        return number

    def add(self, texts: list[bytes | None]) -> None:
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in map(tokens, texts)]
        if not numbers:
            return
        number = np.concatenate(numbers)
        times = np.bincount(number, minlength=len(self.classes))
        times[:len(self.times)] += self.times
        self.times = times
        starts = np.cumsum([0, *map(len, numbers[:-1])])
        own = np.array(self.classes)[number]
        before, skipped = contexts(own, starts)
        cell = np.concatenate([before * CLASSES + skipped, (CLASSES + before) * CLASSES + own,
                               (2 * CLASSES + skipped) * CLASSES + own])
        self.cells += np.bincount(cell, minlength=len(self.cells))

    def counted(self) -> pa.RecordBatch:
        return counts_batch(map(token_key, self), self.classes, self.times)


def counts_batch(keys, classes, times) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(classes, pa.int32()), pa.array(times, pa.int64())],
                           ["token", "class", "n"])


def count_corpus(docs: DataFrame, flush_at: int = 400_000) -> tuple[DataFrame, DataFrame]:
    """Counts of tokens (``token``, ``class``, ``n``), and of contexts and features (``cell``, ``n``).

    A cell number is ``(kind * CLASSES + a) * CLASSES + b``: kind 0 counts
    contexts (word before, word before that), kind 1 the word before with the
    token's class, and kind 2 the skipped word with the token's class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Seen()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                seen.add(batch.column(0).slice(at, 1000).to_pylist())
                if len(seen) > flush_at:
                    yield seen.counted()
                    seen.restart()
        yield seen.counted()
        used = np.flatnonzero(seen.cells)
        yield counts_batch(used, np.full(len(used), -1, np.int32), seen.cells[used])

    both = stored(docs.select(F.col("text").cast("binary")).mapInArrow(count, "token long, class int, n long")
                  .groupBy("class", "token").agg(F.sum("n").alias("n")))
    return both.where("class >= 0"), both.where("class < 0").select(F.col("token").alias("cell"), "n")


def context_blocks(cells: DataFrame) -> DataFrame:
    """The cells dealt to ``BLOCKS`` rows: contexts by either word, and the two features, as dense matrices."""
    width = CLASSES // BLOCKS
    kind, a, b = (F.floor(F.col("cell") / CLASSES ** 2), F.floor(F.col("cell") / CLASSES) % CLASSES,
                  F.col("cell") % CLASSES)
    parts = cells.select(kind.alias("kind"), a.alias("a"), b.alias("b"), "n")
    parts = parts.union(parts.where("kind = 0").select(F.lit(3), "b", "a", "n"))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["a"].iloc[0]) // width
        dense = np.zeros((4, width, CLASSES), np.float32)
        dense[rows["kind"], rows["a"] - block * width, rows["b"]] = rows["n"]
        return pd.DataFrame({"block": [block], "counts": [dense.tobytes()]})

    return parts.groupBy(F.floor(F.col("a") / width)).applyInPandas(gather, "block int, counts binary")


@dataclass
class ClassModel:
    """Bias by class, and weights by feature value and class."""

    bias: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def log_norms(self) -> np.ndarray:
        """Log of the softmax's normaliser for every context."""
        return np.log(np.exp(self.near + self.bias) @ np.exp(self.far).T)


def weight_steps(model: ClassModel, block: int, counts: bytes) -> np.ndarray:
    """Steps for the weights of one block: half the log ratio of observed to expected feature counts."""
    width = CLASSES // BLOCKS
    own = slice(block * width, (block + 1) * width)
    by_near, near_seen, far_seen, by_far = np.frombuffer(counts, np.float32).reshape(4, width, CLASSES)
    near, far = np.exp(model.near + model.bias), np.exp(model.far)
    near_expected = near[own] * ((by_near / (near[own] @ far.T)) @ far)
    far_expected = far[own] * ((by_far / (far[own] @ near.T)) @ near)
    return 0.5 * np.log(np.stack([(near_seen + PRIOR) / (near_expected + PRIOR), (far_seen + PRIOR) / (far_expected + PRIOR)]))


def train_classes(blocks: DataFrame, bias: np.ndarray) -> ClassModel:
    """``ROUNDS`` rounds of steps, each computed by the tasks that hold the blocks."""
    model = ClassModel(bias, *np.zeros((2, CLASSES, CLASSES), np.float32))
    width = CLASSES // BLOCKS
    for _ in range(ROUNDS):
        shared = blocks.sparkSession.sparkContext.broadcast(model)

        def steps(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"block": batch["block"], "step": [
                    weight_steps(shared.value, b, c).astype(np.float32).tobytes()
                    for b, c in zip(batch["block"], batch["counts"], strict=True)]})

        near, far = model.near.copy(), model.far.copy()
        for block, step in blocks.mapInPandas(steps, "block int, step binary").collect():
            own = slice(block * width, (block + 1) * width)
            for weights, change in zip((near, far), np.frombuffer(step, np.float32).reshape(2, width, CLASSES), strict=True):
                weights[own] += change
        model = ClassModel(bias, near, far)
        shared.unpersist()
    return model


@dataclass
class LanguageModel:
    """Frequent tokens by key, their classes and log counts, class sizes, and the class model."""

    keys: np.ndarray
    frequent_classes: np.ndarray
    log_counts: np.ndarray
    log_class_sizes: np.ndarray
    classes: ClassModel
    total: int
    distinct: int


def fit_language_model(counts: DataFrame, cells: DataFrame) -> LanguageModel:
    """Model from the corpus counts; at most ``FREQUENT`` + ``CLASSES`` rows and the weights reach the driver."""
    size, distinct = np.zeros((2, CLASSES))
    for c, n, kinds in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        size[c], distinct[c] = n, kinds
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    bias = np.log((size + 1) / (size + 1).sum()).astype(np.float32)
    return LanguageModel(
        keys=top["token"].to_numpy(), frequent_classes=top["class"].to_numpy(),
        log_counts=np.log10(top["n"].to_numpy() + 0.5), log_class_sizes=np.log10(size + 0.5 * (distinct + 1)),
        classes=train_classes(stored(context_blocks(cells)), bias), total=int(size.sum()), distinct=int(distinct.sum()))


class Slots(dict):
    """A token's place among the frequent ones, or their number plus its class; remembers the first tokens met."""

    def __init__(self, keys: np.ndarray, remembered: int = 500_000) -> None:
        super().__init__()
        self.places = {k: i for i, k in enumerate(keys.tolist())}
        self.remembered = remembered

    def __missing__(self, token: bytes) -> int:
        slot = self.places.get(token_key(token), len(self.places) + token_class(token))
        if len(self) < self.remembered:
            self[token] = slot
        return slot


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per text: sums over frequent tokens and classes, and the keys of the tokens that are still to be looked up."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        slots, norms = Slots(known.keys), known.classes.log_norms()
        frequent, weights = len(known.keys), known.classes
        class_of = np.concatenate([known.frequent_classes, np.arange(CLASSES)])
        log_counts = np.concatenate([known.log_counts, np.zeros(CLASSES)])
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                words = tokens(text)
                slot = np.fromiter(map(slots.__getitem__, words), np.int64, len(words))
                own = class_of[slot]
                before, skipped = contexts(own, np.zeros(1, np.int64))
                log_share = (weights.near[before, own] + weights.far[skipped, own] + weights.bias[own]
                             - norms[before, skipped]).sum(dtype=float) / np.log(10)
                rare = np.flatnonzero(slot >= frequent).tolist()
                rows.append((number, len(words), len(words) - len(rare), log_counts[slot].sum(),
                             log_share - known.log_class_sizes[own].sum(), [token_key(words[i]) for i in rare]))
                number += 1
            row, n, seen, counts, classes, rare = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.record_batch(
                [pa.array(row, pa.int64()), batch.column(0), batch.column(1), pa.array(n, pa.int64()),
                 pa.array(seen, pa.int64()), pa.array(counts, pa.float64()), pa.array(classes, pa.float64()),
                 pa.array(rare, pa.list_(pa.int64()))], [c.split()[0] for c in TEXT_SCORES.split(", ")])

    return docs.mapInArrow(score, TEXT_SCORES)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row of ``docs``, by a model of the rows where ``held_out`` is false.

    ``base_score`` is the log10 probability under smoothed token frequencies,
    ``score`` that under the model; both count one end token per text.
    ``n_known`` tokens occur in the training texts, which have ``train_tokens``
    tokens.  Null text counts as empty.  Rows for which ``held_out`` is null
    are not learned from.  With no training rows every token is unknown.
    """
    read = docs.select("doc_id", held_out.alias("held_out"), "text")
    training = read.where(~F.col("held_out")).select("doc_id", "text")
    counts, cells = count_corpus(training)
    model = fit_language_model(counts, cells)
    scored = stored(score_texts(read.select(
        "doc_id", F.coalesce("held_out", F.lit(False)), F.col("text").cast("binary")), model))
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log_counts"),
                                F.count("n").alias("rare_known")))
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    base_size = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * base_size).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"))

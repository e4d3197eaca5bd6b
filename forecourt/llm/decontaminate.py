"""Documents that hold passages of a benchmark, also slightly edited ones.

A passage is found in windows of an item's own length, compared by words.  The
comparison uses the CGK embedding: a random walk copies the current word to the
output and steps on or stays, by a random bit that depends on the step and the
word.  Two word sequences a few edits apart soon walk in step again, so their
outputs differ in few places: edit distance becomes Hamming distance.  Repeated
bit-sampling LSH then asks whether some small random sample of places agrees
completely.  The number of samples follows from the recall that is asked for.
Windows that pass are verified by their exact edit distance.

Windows are opened only in documents that share enough runs of three words with
an item, at the starts that line those runs up.  An edit breaks at most three
runs, so a copy within the edit bound always keeps enough of them.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = 3
#: Shorter items would match ordinary text.
MIN_WORDS = 6
#: Edits allowed per word of an item.
EDIT_SHARE = 0.15
FOUND = "doc_id long, item_id long, start_word long, n_words long, edits long"
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
#: A UTF-8 character of a script that puts no spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}")
#: Punctuation of these scripts.
WIDE_MARKS = re.compile(rb"\xe3\x80[\x80-\x84\x88-\x9f]|\xef\xbc[\x81-\x8f\x9a-\xa0]|\xef\xbd[\x9b-\xa5]")


class Match(NamedTuple):
    item_id: int
    start: int
    length: int
    edits: int


def text_words(text: bytes | None) -> list[bytes]:
    """Words without case and punctuation; in scripts without spaces every character is one."""
    plain = (text or b"").translate(PLAIN)
    if not plain.isascii():
        plain = UNSPACED.sub(rb" \g<0> ", WIDE_MARKS.sub(b" ", plain))
    return plain.split()


def codes(words: list[bytes]) -> np.ndarray:
    value = np.fromiter(map(crc32, words), np.uint64, len(words)) * MIX
    return value ^ value >> np.uint64(31)


def run_keys(code: np.ndarray) -> np.ndarray:
    """A key for every run of ``RUN`` words."""
    if len(code) < RUN:
        return np.zeros(0, np.uint64)
    key = np.zeros(len(code) - RUN + 1, np.uint64)
    for i in range(RUN):
        key = (key + code[i:i + len(key)]) * np.uint64(0xD1342543DE82EF95)
        key ^= key >> np.uint64(29)
    return key


def embed(code: np.ndarray, starts: np.ndarray, length: int, steps: np.ndarray) -> np.ndarray:
    """CGK embeddings of the windows ``code[start:start + length]``, one row each.

    ``steps`` holds an odd random number per step of the walk.  A walk that
    has passed the window's end gives zeros, as does text beyond the document.
    """
    padded = np.concatenate([code, np.zeros(length + 1, np.uint64)])
    at, out = np.zeros(len(starts), np.int64), np.zeros((len(starts), len(steps)), np.uint64)
    for t, odd in enumerate(steps):
        place = starts + at
        value = np.where((at < length) & (place >= 0), padded[np.clip(place, 0, len(padded) - 1)], 0)
        out[:, t] = value
        at += (value * odd >> np.uint64(63)).astype(np.int64) | (value == 0)
    return out


def best_alignment(item: list[bytes], text: list[bytes]) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any part of ``text``, with that part's start and end."""
    row = [(0, j) for j in range(len(text) + 1)]
    for i, word in enumerate(item, 1):
        last, row = row, [(i, 0)]
        for j, other in enumerate(text, 1):
            cost, start = last[j - 1]
            row.append(min((cost + (word != other), start), (last[j][0] + 1, last[j][1]), (row[j - 1][0] + 1, row[j - 1][1])))
    edits, end = min((cell[0], j) for j, cell in enumerate(row))
    return edits, row[end][1], end


def samples_needed(agreeing: float, places: int, recall: float) -> int:
    """Samples of ``places`` places until one agrees with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log1p(-agreeing ** places))


class PassageFinder:
    """Finds copies of ``items`` (id, text) in texts."""

    def __init__(self, items: list[tuple[int, bytes | None]], recall: float = 0.99, walks: int = 4,
                 places: int = 3, agreeing: float = 0.4, seed: int = 7) -> None:
        chance = random.Random(seed)
        self.items = [(i, words) for i, text in items if len(words := text_words(text)) >= MIN_WORDS]
        longest = max((len(w) for _, w in self.items), default=0)
        self.steps = [np.array([chance.getrandbits(64) | 1 for _ in range(3 * longest)], np.uint64)
                      for _ in range(walks)]
        per_walk = math.ceil(samples_needed(agreeing, places, recall) / walks)
        self.sampled = np.array([[chance.random() for _ in range(places)] for _ in range(per_walk)])
        keys, where = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
        self.walked: list[list[np.ndarray]] = []
        for number, (_, words) in enumerate(self.items):
            code = codes(words)
            keys.append(run_keys(code))
            where.append(np.stack([np.full(len(keys[-1]), number), np.arange(len(keys[-1]))], axis=1))
            self.walked.append([self.sample(code, np.zeros(1, np.int64), len(words), w)[0] for w in range(walks)])
        key = np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        self.keys, self.where = key[order], np.concatenate(where)[order]
        sizes = np.array([len(words) for _, words in self.items], np.int64)
        runs = np.array([len(np.unique(run_keys(codes(words)))) for _, words in self.items], np.int64)
        self.needed = np.maximum(1, runs - RUN * (EDIT_SHARE * sizes).astype(np.int64))
        self.common = np.zeros(1 << 22, bool)
        self.common[self.keys >> np.uint64(42)] = True

    def sample(self, code: np.ndarray, starts: np.ndarray, length: int, walk: int) -> np.ndarray:
        """The sampled places of each window's walk: windows x samples x places."""
        places = (self.sampled * 2 * length).astype(np.int64)
        return embed(code, starts, length, self.steps[walk][:2 * length])[:, places]

    def windows(self, code: np.ndarray) -> dict[int, set[int]]:
        """Window starts by item, for items that share as many runs of words as a copy must."""
        key = run_keys(code)
        at = np.flatnonzero(self.common[key >> np.uint64(42)])
        if len(at) < self.needed.min():
            return {}
        low, high = (np.searchsorted(self.keys, key[at], side) for side in ("left", "right"))
        times = high - low
        if times.sum() < self.needed.min():
            return {}
        hits = self.where[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
        start = np.repeat(at, times) - hits[:, 1]
        width = np.int64(self.where[:, 1].max() + 1)
        shared = np.bincount(np.unique(hits @ np.array([width, 1])) // width, minlength=len(self.items))
        return {int(n): set(start[hits[:, 0] == n].tolist())
                for n in np.flatnonzero((shared >= self.needed) & (shared > 0))}

    def find(self, text: bytes | None) -> Iterator[Match]:
        """The closest copy of each item that ``text`` holds, the first of equally close ones."""
        words = text_words(text)
        if len(words) < RUN or not self.items:
            return
        code = codes(words)
        for number, starts in sorted(self.windows(code).items()):
            item_id, item = self.items[number]
            size, allowed = len(item), int(EDIT_SHARE * len(item))
            start, best = np.array(sorted(starts)), None
            for walk, own in enumerate(self.walked[number]):
                close = (self.sample(code, start, size, walk) == own).all(axis=2).any(axis=1)
                for s in start[close].tolist():
                    low = max(0, s - allowed)
                    if words[max(s, 0):s + size] == item:
                        edits, a, b = 0, s - low, s - low + size
                    else:
                        edits, a, b = best_alignment(item, words[low:max(0, s + size + allowed)])
                    if edits <= allowed and (best is None or edits < best.edits):
                        best = Match(item_id, low + a, b - a, edits)
                    if edits == 0:
                        break
                if best:
                    yield best
                    break


def finders(benchmark: DataFrame, recall: float, block: int = 20_000) -> Iterator[PassageFinder]:
    """Finders for at most ``block`` items each, so that what is sent to the tasks stays bounded.

    Items without an id or with fewer than ``MIN_WORDS`` words are left out.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary")).distinct()
    blocks = max(1, math.ceil(items.count() / (0.8 * block)))
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number) if blocks > 1 else items
        yield PassageFinder([tuple(r) for r in own.orderBy("item_id", "text").collect()], recall)


def find_passages(docs: DataFrame, benchmark: DataFrame, recall: float = 0.99) -> DataFrame:
    """One row per document and benchmark item that it holds: where the closest copy lies, and its edits.

    Positions and edits are in words, without regard to case and punctuation; a character of a
    script without spaces, such as Chinese, counts as a word.
    A copy may have up to ``EDIT_SHARE`` edits per word of the item.  Documents
    without a match have no row; null and empty texts never match.
    """
    found = []
    for finder in finders(benchmark, recall):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                        for match in shared.value.find(text)]
                columns = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                      [c.split()[0] for c in FOUND.split(", ")])

        found.append(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(search, FOUND))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, recall: float = 0.99) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept."""
    for finder in finders(benchmark, recall):
        docs = docs.where(~holds_passage(docs.sparkSession.sparkContext.broadcast(finder))(F.col("text").cast("binary")))
    return docs


def holds_passage(finder: Broadcast):
    """A column function that tells whether a text holds one of the finder's items."""

    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([next(finder.value.find(t), None) is not None for t in texts], dtype=bool)

    return holds

"""Stretches of a text that repeat the same words over and over.

A run is a longest stretch whose words recur at a fixed distance, its period.
Every run contains a Lyndon word as long as its period, and that word is the longest
one starting at its place, in one of two orders of the words: the usual or the reverse one.
So each place of the text gives two candidates, which are extended to both sides as
far as the period holds.

An extension is the longest common extension (LCE) of two places.  It is the depth
of their lowest common ancestor in the suffix tree of the text, or of the
reversed text for the left side.  The trees are built by Ukkonen's algorithm, and ancestors are
looked up as range minima over an Euler tour, in constant time each.  The order
of the tree's leaves also gives the Lyndon words.

In a long enough run every few words in a row occur again nearby.  Trees
are therefore built only over the stretches of a text in which all such groups
of words occur more than once; no run reaches outside of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start: long, length: long, period: long>"
WINDOW = 32
#: Texts read at a time.
ROWS = 200
MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Suffix tree of ``values`` (whole numbers from 1 on), with common extensions of any two places."""

    def __init__(self, values: list[int]):
        self.values = [*values, 0]
        self.start, self.stop, self.children = [0], [0], [{}]
        self._build()
        self.order = self._walk(tour=True)

    def _node(self, start: int, stop: int) -> int:
        self.start.append(start)
        self.stop.append(stop)
        self.children.append({})
        return len(self.start) - 1

    def _build(self) -> None:
        values, start, stop, children = self.values, self.start, self.stop, self.children
        link = {0: 0}
        node = edge = length = waiting = 0
        for at, value in enumerate(values):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                below = children[node].get(values[edge])
                if below is None:
                    children[node][values[edge]] = self._node(at, len(values))
                    reached = node
                else:
                    span = min(stop[below], at + 1) - start[below]
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    middle = start[below] + length
                    if values[middle] == value:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    reached = self._node(start[below], middle)
                    children[node][values[edge]] = reached
                    children[reached] = {value: self._node(at, len(values)), values[middle]: below}
                    start[below] = middle
                if unlinked:
                    link[unlinked] = reached
                unlinked = reached
                waiting -= 1
                if node:
                    node = link.get(node, 0)
                elif length:
                    length -= 1
                    edge = at - waiting + 1

    def _walk(self, tour: bool = False, backwards: bool = False) -> np.ndarray:
        """Rank of each suffix among all, with words in the usual or reverse order; a prefix always comes first."""
        size = len(self.values)
        ranks, depths, seen = [0] * size, [], [0] * size
        count, todo = 0, [(0, 0)]
        while todo:
            node, depth = todo.pop()
            depths.append(depth)
            if node < 0:
                continue
            below = self.children[node]
            if not below and node:
                ranks[size - depth], seen[size - depth] = count, len(depths) - 1
                count += 1
                continue
            # The last one is visited first; between two children the tour is back at the node.
            for value in sorted(below, key=(lambda v: -v if v else float("-inf")) if backwards else None, reverse=True):
                child = below[value]
                todo.append((-1, depth))
                todo.append((child, depth + self.stop[child] - self.start[child]))
        if tour:
            self._prepare(np.array(depths, np.int32), np.array(seen, np.int64))
        return np.array(ranks[:-1], np.int64)

    def _prepare(self, depths: np.ndarray, seen: np.ndarray) -> None:
        rows = -(-len(depths) // WINDOW)
        padded = np.full(rows * WINDOW, np.iinfo(np.int32).max, np.int32)
        padded[:len(depths)] = depths
        blocks = padded.reshape(rows, WINDOW)
        self.depths, self.seen = padded, seen
        self.from_left = np.minimum.accumulate(blocks, axis=1).ravel()
        self.from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self.least = [blocks.min(axis=1)]
        while 2 << len(self.least) - 1 <= rows:
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words in a row are equal from places ``a`` and ``b`` on, where ``a`` and ``b`` differ."""
        a, b = self.seen[a], self.seen[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        first, last = low // WINDOW, high // WINDOW
        result = np.minimum(self.from_right[low], self.from_left[high])
        between = np.flatnonzero(last - first > 1)
        width = last[between] - first[between] - 1
        level = np.frexp(width)[1] - 1
        for step in np.unique(level):
            at = between[level == step]
            table = self.least[step]
            result[at] = np.minimum(result[at], np.minimum(table[first[at] + 1], table[last[at] - (1 << int(step))]))
        inside = np.flatnonzero(first == last)
        result[inside] = self.depths[low[inside]]
        for step in range(1, WINDOW):
            inside = inside[low[inside] + step <= high[inside]]
            result[inside] = np.minimum(result[inside], self.depths[low[inside] + step])
        return result.astype(np.int64)


def lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    rank = ranks.tolist()
    ends = [0] * len(rank)
    for at in range(len(rank) - 1, -1, -1):
        end = at + 1
        while end < len(rank) and rank[end] > rank[at]:
            end = ends[end]
        ends[at] = end
    return np.array(ends, np.int64)


def tree_runs(values: list[int], least: int, times: int) -> np.ndarray:
    """``(start, length, period)`` of the runs of ``values`` with ``least`` words and ``times`` periods or more."""
    size = len(values)
    tree, reverse = SuffixTree(values), SuffixTree(values[::-1])
    found = []
    for ranks in (tree.order, tree._walk(backwards=True)):
        place = np.arange(size)
        end = lyndon_ends(ranks)
        period = end - place
        right, left = np.zeros(size, np.int64), np.zeros(size, np.int64)
        more = np.flatnonzero(end < size)
        right[more] = tree.common(place[more], end[more])
        more = place[1:]
        left[more] = reverse.common(size - more, size - end[more])
        runs = np.stack([place - left, left + period + right, period], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(least, times * period)])
    return np.unique(np.concatenate(found), axis=0)


def stretches(values: np.ndarray, group: int) -> list[tuple[int, int]]:
    """The longest stretches whose groups of ``group`` words in a row all occur more than once in ``values``."""
    grams = np.zeros(max(0, len(values) - group + 1), np.uint64)
    for i in range(group):
        grams = (grams + values[i:i + len(grams)]) * MIX
        grams ^= grams >> np.uint64(31)
    order = np.argsort(grams)
    equal = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(equal):
        return []
    edges = np.zeros(len(values) + 1, np.int64)
    again = np.union1d(order[equal], order[equal + 1])
    edges[again] += 1
    edges[again + group] -= 1
    inside = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    return list(zip(np.flatnonzero(inside > 0).tolist(), np.flatnonzero(inside < 0).tolist(), strict=True))


def word_runs(words: list[bytes], least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, by start, then period.

    A run has at least ``least`` words and ``times`` periods (two or more).
    """
    if len(words) < least:
        return []
    number: dict[bytes, int] = {}
    values = [number.setdefault(w, len(number) + 1) for w in words]
    if len(number) == len(words):
        return []
    group = min(max(least, times * period) - period for period in range(1, least + 1))
    return [(start + at, length, period) for start, stop in stretches(np.array(values, np.uint64), group)
            if stop - start >= least for at, length, period in tree_runs(values[start:stop], least, times).tolist()]


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` of every row: its words with each run cut down to one period.

    Words are parted by ASCII white space and count from 0.  ``runs`` is sorted by start, then
    period.  ``text`` has the words that are left, joined by one space.  A null text counts as empty: it has no runs and
    comes out empty.  Very long texts are read whole; time and memory grow with
    their length.  Rows without or with equal ``doc_id`` stay apart; other columns are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts, runs = [], []
                for text in part.column("text").to_pylist():
                    words = (text or b"").split()
                    found = word_runs(words, least, times)
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    for start, length, period in found:
                        words[start + period:start + length] = [None] * (length - period)
                    texts.append(b" ".join(filter(None, words) if found else words))
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.record_batch([part.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.binary())],
                                      ["doc_id", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return (rows.mapInArrow(read, f"doc_id long, runs array<{RUN}>, text binary")
            .withColumn("text", F.col("text").cast("string")))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """For each row of :func:`collapse_runs`: the number of runs, the longest one, and digests of runs and text.

    Of equally long runs the one that starts first counts, then the one with the smaller
    period; without runs its columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    length, start, period = best["length"], -best["col2"], -best["col3"]
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))

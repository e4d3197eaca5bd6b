"""A random forest that is grown and applied by the cluster, whatever the number of rows.

Features are cut into bins first, so a row is one integer.  Each tree draws its own bootstrap sample.
While a node has more than ``GROUP_ROWS`` rows, it is split on counts that all partitions
add up.  The rows of each smaller node then meet in one task, which grows the tree on from there.
The trees are a table.  To score rows, their distinct binned values are paired with
the trees block by block, so neither the driver nor a task holds the whole forest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import new_run_id, shared_path

#: Bins per feature, in bits; rows of a block, of a node that one task takes over; nodes split, and rows looked at, at a time.
BITS, BLOCK, GROUP_ROWS, LOT = 5, 1 << 17, 1 << 22, 1 << 14
BINS = 1 << BITS
#: A binned row has its label and its number of draws above the bins; leaf shares are whole numbers of this size.
LABEL_BIT, DRAW_BIT, UNIT = 55, 56, 1 << 31
#: Draws of a row for each 16-bit random number, Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int64)
TREE = "tree int, nodes binary, shares binary, importance array<double>"


def coarse(x: np.ndarray) -> np.ndarray:
    """``x`` to eleven significant bits, which keeps the order."""
    with np.errstate(over="ignore"):
        return (np.asarray(x, np.float32).view(np.uint32) & np.uint32(0xFFFFE000)).view(np.float32).astype(float) + 0.0


def cut_points(rows: DataFrame, size: int) -> list[list[float]]:
    """Per feature the values that end its bins: all but the largest if they are few, else at equal shares of the rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while held := list(islice(batches, 32)):
            for i in range(size):
                column = np.concatenate([batch.column(i).to_numpy(zero_copy_only=False) for batch in held])
                value, n = np.unique(coarse(column), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(value), i, np.int32)), pa.array(value), pa.array(n)], ["i", "value", "n"])

    counts = (rows.select(*[F.col("features")[i].alias(f"_{i}") for i in range(size)])
              .mapInArrow(count, "i int, value double, n long").groupBy("i", "value").agg(F.sum("n").alias("n")).toPandas())
    cuts = []
    for i in range(size):
        found = counts[counts["i"] == i].sort_values("value")
        value, upto = found["value"].to_numpy(), found["n"].cumsum().to_numpy()
        if len(value) > BINS:
            value = value[np.unique(np.append(np.searchsorted(upto, upto[-1] * np.arange(1, BINS) / BINS), len(value) - 1))]
        cuts.append(value[:-1].tolist())
    return cuts


def binned(columns: list[np.ndarray], cuts: list[list[float]]) -> np.ndarray:
    """One integer per row: ``BITS`` bits for the bin of each feature."""
    return sum(np.searchsorted(c, coarse(x)).astype(np.int64) << (BITS * i) for i, (x, c) in enumerate(zip(columns, cuts, strict=True)))


def leaf(at: np.ndarray) -> np.ndarray:
    """Nodes that lead to themselves.  A node is its left child's place, the last bin that goes there, and the feature's bits."""
    return at << 16 | (BINS - 1) << 8


def descend(nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The leaf that each binned row reaches."""
    leaves, rows, at, level = np.zeros(len(codes), np.int64), np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
    while len(rows):
        node = nodes[at]
        below = (node >> 16) + ((codes >> (node & (BINS - 1)) & (BINS - 1)) > (node >> 8 & 255))
        level += 1
        # From time to time, the rows that are in their leaf are left behind.
        if level == 1 or level > 4 and level % 3 == 2:
            leaves[rows] = below
            moved = np.flatnonzero(below != at)
            rows, codes, below = rows[moved], codes[moved], below[moved]
        at = below
    return leaves


def bins_of(codes: np.ndarray, node: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Each row's node and its bin of the feature that its node looks at, as one number."""
    bins = codes >> shift[node]
    bins &= BINS - 1
    bins += node << BITS
    return bins


def count_bins(node: np.ndarray, codes: np.ndarray, values: Sequence[np.ndarray | None], tried: np.ndarray) -> np.ndarray:
    """For each of the ``values`` its sum per node, tried feature and bin; the number of rows for None."""
    n = len(tried)
    sums = np.empty((len(values), *tried.shape, BINS))
    key = np.empty(len(node), np.int64)
    for i in range(tried.shape[1]):
        for low in range(0, len(node), LOT):
            key[low:low + LOT] = bins_of(codes[low:low + LOT], node[low:low + LOT], BITS * tried[:, i])
        for value, total in zip(values, sums, strict=True):
            total[:, i] = np.bincount(key, value, n << BITS).reshape(n, BINS)
    return sums


def best_splits(weight: np.ndarray, fraud: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the tried feature and last left bin of the purest split by Gini, and how much impurity it takes away."""
    left, bad = weight.cumsum(2), fraud.cumsum(2)
    total, all_bad = left[:, :1, -1:], bad[:, :1, -1:]
    left, bad = left[:, :, :-1], bad[:, :, :-1]
    right, rest = total - left, all_bad - bad
    with np.errstate(divide="ignore", invalid="ignore"):
        impurity = bad * (left - bad) / left + rest * (right - rest) / right
        before = (all_bad * (total - all_bad) / total)[:, 0, 0]
    impurity[(left <= 1e-9 * total) | (right <= 1e-9 * total)] = np.inf
    flat = impurity.reshape(len(impurity), -1)
    best = flat.argmin(1)
    gain = before - flat[np.arange(len(flat)), best]
    return best // (BINS - 1), best % (BINS - 1), np.where(gain > 1e-9 * before, gain, 0.0)


def move_down(rows: list[np.ndarray], shift: np.ndarray, below: np.ndarray) -> list[np.ndarray]:
    """The codes, weights and nodes of ``rows`` that go on, with the new node; ``below`` has it per node and bin, or -1."""
    end = 0
    for low in range(0, len(rows[0]), LOT):
        codes, weight, node = (a[low:low + LOT] for a in rows)
        node = below[bins_of(codes, node, shift)]
        keep = np.flatnonzero(node >= 0)
        for whole, part in zip(rows, (codes, weight, node), strict=True):
            whole[end:end + len(keep)] = part[keep]
        end += len(keep)
    return [a[:end] for a in rows]


def grow(codes: np.ndarray, weight: np.ndarray, depth: int, size: int, tries: int,
         rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree of these rows, level by level: its nodes, the share of frauds in each, and what each feature gained."""
    fraud = (codes >> LABEL_BIT & 1).astype(bool)
    # Legitimate rows and frauds are kept apart, each with the node they are in among those still to be split.
    sides = [[codes[side], weight[side], np.zeros(np.count_nonzero(side), np.int64)] for side in (~fraud, fraud)]
    sums, first = np.array([[side[1].sum()] for side in sides]), 0
    nodes, shares, gains = [], [], np.zeros(size)
    while n := sums.shape[1]:
        shares.append(sums[1] / sums.sum(0))
        level = leaf(first + np.arange(n))
        nodes.append(level)
        open_ = np.flatnonzero(sums.all(0)) if depth else np.empty(0, np.int64)
        if not len(open_):
            break
        many = len(open_) > LOT
        if many:
            sides = [[a[order] for a in side] for side in sides for order in [np.argsort(side[2], kind="stable")]]
        tried = np.argsort(rng.random((len(open_), size)), axis=1)[:, :tries]
        found = []
        for low in range(0, len(open_), LOT):
            t, counts = tried[low:low + LOT], []
            for c, w, node in sides:
                part = slice(*np.searchsorted(node, [low, low + LOT])) if many else slice(None)
                counts.append(count_bins(node[part] - low, c[part], [w[part]], t)[0])
            which, cut, gain = best_splits(counts[0] + counts[1], counts[1])
            left = np.arange(BINS) <= cut[:, None]
            below = [np.where(side, c[np.arange(len(t)), which], 0).sum(1) for c in counts for side in (left, ~left)]
            found.append((which, cut, gain, *below))
        which, cut, gain, *below = (np.concatenate(c) for c in zip(*found, strict=True))
        feature, split = tried[np.arange(len(open_)), which], gain > 0
        gains += np.bincount(feature, gain, size)
        first, place, depth = first + n, 2 * (np.cumsum(split) - 1), depth - 1
        level[open_[split]] = ((first + place) << 16 | cut << 8 | BITS * feature)[split]
        sums = np.reshape(below, (2, 2, -1))[:, :, split].transpose(0, 2, 1).reshape(2, -1)
        if depth:
            mixed = sums.all(0)
            rank = np.where(mixed, np.cumsum(mixed) - 1, -1).reshape(-1, 2)
            to = np.full((len(open_), BINS), -1)
            to[split] = np.where(np.arange(BINS) <= cut[split, None], rank[:, :1], rank[:, 1:])
            sides = [move_down(side, BITS * feature, to.ravel()) for side in sides]
    return np.concatenate(nodes), np.concatenate(shares), gains


@dataclass
class Top:
    """The first levels of a tree, whose nodes have too many rows for one task."""

    nodes: np.ndarray = field(default_factory=lambda: leaf(np.zeros(1, np.int64)))
    depth: list[int] = field(default_factory=lambda: [0])
    #: Leaves that are still to be split here, and the share of frauds in those that stay leaves.
    large: list[int] = field(default_factory=list)
    shares: dict[int, float] = field(default_factory=dict)
    gains: np.ndarray | None = None


def sampled(block: int, codes: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """The tree's draws of each row of a block."""
    return DRAWS[np.random.default_rng([seed, 0, tree, block]).integers(0, 1 << 16, len(codes), np.uint16)]


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    for batch in batches:
        for block, codes, weight in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield block, np.frombuffer(codes, np.int64), None if weight is None else np.frombuffer(weight)


def binned_blocks(train: DataFrame, cuts: list[list[float]], label: str, weight_col: str | None) -> DataFrame:
    """The rows as blocks of binned values with their label, and of weights if there are any."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows = TaskContext.get().partitionId() << 24, [], 0

        def block() -> pa.RecordBatch:
            codes, weight = (np.concatenate(c) for c in zip(*held, strict=True))
            return pa.record_batch([pa.array([number]), pa.array([codes.tobytes()], pa.binary()),
                                    pa.array([weight.tobytes() if weight_col else None], pa.binary())], ["block", "codes", "weight"])

        for batch in batches:
            *columns, fraud, weight = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append((binned(columns, cuts) | fraud.astype(np.int64) << LABEL_BIT, weight))
            rows += len(fraud)
            if rows >= BLOCK:
                yield block()
                number, held, rows = number + 1, [], 0
        if rows:
            yield block()

    return train.select(*[F.col("features")[i].alias(f"_{i}") for i in range(len(cuts))], F.col(label).cast("int").alias("_label"),
                        (F.col(weight_col) if weight_col else F.lit(1.0)).cast("double").alias("_weight")) \
                .mapInArrow(read, "block long, codes binary, weight binary").checkpoint()


def split_large(blocks: DataFrame, tops: list[Top], size: int, tries: int, seed: int, max_depth: int) -> None:
    """Split the large leaves of all trees once, on counts that the partitions add up."""
    tried = [np.array([np.random.default_rng([seed, 1, tree, at]).permutation(size)[:tries] for at in top.large])
             for tree, top in enumerate(tops)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, codes, weight in blocks_of(batches):
            for tree, top in enumerate(tops):
                if top.large:
                    rank = np.full(len(top.nodes), -1)
                    rank[top.large] = np.arange(len(top.large))
                    draws, node = sampled(block, codes, seed, tree), rank[descend(top.nodes, codes)]
                    keep = (draws > 0) & (node >= 0)
                    c, node, w = codes[keep], node[keep], (draws if weight is None else draws * weight)[keep]
                    fraud = c >> LABEL_BIT & 1
                    sums = count_bins(node, c, [w, w * fraud, None], tried[tree])
                    yield pa.record_batch([pa.array([tree], pa.int32()), pa.array([block]), pa.array([sums.tobytes()], pa.binary())],
                                          ["tree", "block", "sums"])

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        sums = np.zeros((3, *tried[tree].shape, BINS))
        for part in pdf.sort_values("block")["sums"]:
            sums += np.frombuffer(part).reshape(sums.shape)
        weight, fraud, rows = sums
        which, cut, gain = best_splits(weight, fraud)
        at = np.arange(len(which))
        left = rows.cumsum(2)[at, which, cut]
        return pd.DataFrame({"tree": tree, "at": tops[tree].large, "feature": tried[tree][at, which], "cut": cut, "gain": gain,
                             "left": left, "right": rows[:, 0].sum(1) - left, "share": fraud[:, 0].sum(1) / weight[:, 0].sum(1)})

    found = (blocks.mapInArrow(count, "tree int, block long, sums binary").groupBy("tree").applyInPandas(
        choose, "tree int, at int, feature int, cut int, gain double, left double, right double, share double").toPandas())
    for tree, rows in found.sort_values(["tree", "at"]).groupby("tree"):
        top, top.large = tops[tree], []
        for r in rows.itertuples():
            if not r.gain:
                top.shares[r.at] = r.share
                continue
            child, depth = len(top.nodes), top.depth[r.at] + 1
            top.nodes = np.append(top.nodes, leaf(np.arange(child, child + 2)))
            top.nodes[r.at] = child << 16 | r.cut << 8 | BITS * r.feature
            top.depth += [depth, depth]
            top.gains[r.feature] += r.gain
            top.large += [child + i for i, n in enumerate((r.left, r.right)) if n > GROUP_ROWS and depth < max_depth]


def grow_trees(blocks: DataFrame, rows: int, trees: int, size: int, tries: int, seed: int, max_depth: int) -> DataFrame:
    """One row per tree, as ``TREE``."""
    tops = [Top(gains=np.zeros(size), large=[0] if rows > GROUP_ROWS else []) for _ in range(trees)]
    while any(top.large for top in tops):
        split_large(blocks, tops, size, tries, seed, max_depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, codes, weight in blocks_of(batches):
            for tree, top in enumerate(tops):
                draws = sampled(block, codes, seed, tree)
                drawn = np.flatnonzero(draws)
                at = descend(top.nodes, codes[drawn])
                for node in np.flatnonzero(np.bincount(at)):
                    if node not in top.shares:
                        mine = drawn[at == node]
                        yield pa.record_batch(
                            [pa.array([tree], pa.int32()), pa.array([node], pa.int32()), pa.array([block]),
                             pa.array([(codes[mine] | draws[mine] << DRAW_BIT).tobytes()], pa.binary()),
                             pa.array([None if weight is None else weight[mine].tobytes()], pa.binary())],
                            ["tree", "node", "block", "codes", "weight"])

    def grow_on(pdf: pd.DataFrame) -> pd.DataFrame:
        tree, node = int(pdf["tree"].iloc[0]), int(pdf["node"].iloc[0])
        pdf = pdf.sort_values("block")
        codes = np.frombuffer(b"".join(pdf["codes"]), np.int64)
        weight = (codes >> DRAW_BIT).astype(float)
        if pdf["weight"].iloc[0] is not None:
            weight *= np.frombuffer(b"".join(pdf["weight"]))
        nodes, shares, gains = grow(codes, weight, max_depth - tops[tree].depth[node], size, tries,
                                    np.random.default_rng([seed, 2, tree, node]))
        return pd.DataFrame({"tree": [tree], "node": [node], "nodes": [nodes.tobytes()], "shares": [shares.tobytes()], "gains": [gains]})

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        """The tree's first levels with the grown parts in place of their leaves."""
        tree = int(pdf["tree"].iloc[0])
        top = tops[tree]
        nodes, gains = [top.nodes.copy()], top.gains.copy()
        shares = [np.array([top.shares.get(i, 0.0) for i in range(len(top.nodes))])]
        end = len(top.nodes)
        for part in pdf.sort_values("node").itertuples():
            below = np.frombuffer(part.nodes, np.int64) + (end << 16)
            # The leaf leads on to the part's first node, or takes its place if that is split.
            nodes[0][part.node], shares[0][part.node] = below[0], np.frombuffer(part.shares)[0]
            nodes.append(below)
            shares.append(np.frombuffer(part.shares))
            gains += part.gains
            end += len(below)
        whole = np.rint(np.concatenate(shares) * UNIT).astype(np.uint32)
        return pd.DataFrame({"tree": [tree], "nodes": [np.concatenate(nodes).tobytes()], "shares": [whole.tobytes()],
                             "importance": [gains / (gains.sum() or 1.0)]})

    parts = sum(len(top.nodes) // 2 + 1 for top in tops)
    return (blocks.mapInArrow(deal, "tree int, node int, block long, codes binary, weight binary")
            .repartition(min(parts, 2_000), "tree", "node").groupBy("tree", "node")
            .applyInPandas(grow_on, "tree int, node int, nodes binary, shares binary, gains array<double>")
            .groupBy("tree").applyInPandas(join, TREE))


@dataclass
class ForestModel:
    """A fitted forest: where each feature's bins end, and the table of its trees."""

    cuts: list[list[float]]
    trees: DataFrame

    def importance(self) -> list[float]:
        """Share of each feature in what the splits gained, as the mean over the trees."""
        found = np.array([r["importance"] for r in self.trees.select("tree", "importance").orderBy("tree").collect()]).sum(0)
        return (found / (found.sum() or 1.0)).tolist()

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``_fraud``, the mean over the trees of the share of frauds in the row's leaf."""
        cuts = self.cuts

        @F.pandas_udf("long")
        def code(*columns: pd.Series) -> pd.Series:
            return pd.Series(binned([c.to_numpy(float) for c in columns], cuts))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for batch in batches:
                held.append(batch.column(0).to_numpy())
                rows += batch.num_rows
                if rows >= BLOCK:
                    yield pa.record_batch([pa.array([np.concatenate(held).tobytes()], pa.binary())], ["codes"])
                    held, rows = [], 0
            if rows:
                yield pa.record_batch([pa.array([np.concatenate(held).tobytes()], pa.binary())], ["codes"])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, total, trees = None, None, 0
            for batch in batches:
                for codes, nodes, shares in zip(*batch.columns, strict=True):
                    block = codes.as_buffer()
                    if last is None or not block.equals(last):
                        if last is not None:
                            yield sums(last, total, trees)
                        last, trees = pa.py_buffer(block.to_pybytes()), 0
                        total = np.zeros(len(block) // 8, np.int64)
                    tree, share = np.frombuffer(nodes.as_buffer(), np.int64), np.frombuffer(shares.as_buffer(), np.uint32)
                    values = np.frombuffer(last, np.int64)
                    for low in range(0, len(values), LOT):
                        total[low:low + LOT] += share[descend(tree, values[low:low + LOT])]
                    trees += 1
            if last is not None:
                yield sums(last, total, trees)

        def sums(block: pa.Buffer, total: np.ndarray, trees: int) -> pa.RecordBatch:
            return pa.record_batch([pa.array(np.frombuffer(block, np.int64)), pa.array(total), pa.array(np.full(len(total), trees))],
                                   ["_code", "_total", "_trees"])

        coded = rows.withColumn("_code", code(*[F.col("features")[i] for i in range(len(cuts))]))
        blocks = coded.select("_code").distinct().mapInArrow(pack, "codes binary")
        scores = (blocks.crossJoin(self.trees.select("nodes", "shares").hint("shuffle_replicate_nl"))
                  .mapInArrow(add_up, "_code long, _total long, _trees long").groupBy("_code")
                  .agg((F.sum("_total") / F.sum("_trees") / F.lit(float(UNIT))).alias("_fraud")))
        return coded.join(scores, "_code").drop("_code")

    def save(self, path: str) -> None:
        """Write the forest to the new folder ``path``."""
        self.trees.write.parquet(f"{path}/trees")
        spark = self.trees.sparkSession
        spark.createDataFrame(list(enumerate(self.cuts)), "feature int, cuts array<double>").coalesce(1).write.parquet(f"{path}/cuts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        cuts = [r["cuts"] for r in spark.read.parquet(f"{path}/cuts").orderBy("feature").collect()]
        return cls(cuts, spark.read.schema(TREE).parquet(f"{path}/trees"))


def fit(train: DataFrame, label: str, trees: int, seed: int, max_depth: int, tries: int, size: int,
        weight_col: str | None = None) -> ForestModel:
    """Fit ``trees`` trees on the ``size`` features of ``train``, trying ``tries`` of them per split."""
    spark = train.sparkSession
    path = shared_path(spark, "forests", new_run_id())
    cuts = cut_points(train, size)
    blocks = binned_blocks(train, cuts, label, weight_col)
    rows = blocks.agg(F.coalesce(F.sum(F.length("codes")), F.lit(0))).first()[0] // 8
    grow_trees(blocks, rows, trees, size, tries, seed, max_depth).write.parquet(path)
    return ForestModel(cuts, spark.read.schema(TREE).parquet(path))

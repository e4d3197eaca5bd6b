"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of
the text's word shingles have it set, so texts that share most shingles differ
in few bits.  Documents within ``radius`` bits are linked, and linked documents
form groups.

Links are found in BK-trees: each node's children are keyed by their Hamming
distance to it, and a search follows only the edges within the radius of the
distance just measured.  One tree over everything would make each search touch
a fixed share of the corpus, so the fingerprints are sharded first.  Two of
them within ``radius`` bits agree on one of ``radius + 1`` blocks of bits, and
in the other bits on one of ``radius + 1`` blocks again; every such pair of
blocks is a shard key.  Close fingerprints therefore always meet in a shard,
and shards stay small.  A shard's tree reports a spanning set of its links,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.components import connected_components
from forecourt.llm.lineage import stored

BITS = 64


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of UTF-8 text: lower-cased A-Z, ASCII white space between words, XXH64 with seed 42.

    A text shorter than a shingle counts as one shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` with the 64 bits as a signed long; null text counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(read, "doc_id long, fingerprint long")


def shard_keys(values: np.ndarray, radius: int) -> np.ndarray:
    """A row of shard keys per fingerprint; fingerprints within ``radius`` bits share at least one."""
    edges = np.linspace(0, BITS, radius + 2).astype(int)
    keys = []
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        width = int(high - low)
        block = values >> np.uint64(low) & np.uint64((1 << width) - 1)
        above = values >> np.uint64(high) if high < BITS else np.zeros_like(values)
        rest = above << np.uint64(low) | values & np.uint64((1 << int(low)) - 1)
        inner = np.linspace(0, BITS - width, radius + 2).astype(int)
        for j, (a, b) in enumerate(zip(inner[:-1], inner[1:], strict=True)):
            part = rest >> np.uint64(a) & np.uint64((1 << int(b - a)) - 1)
            number = np.uint64(i * (radius + 1) + j)
            keys.append((number << np.uint64(56)) ^ (part << np.uint64(width)) ^ block)
    return np.stack(keys, axis=1)


def tree_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Index pairs that join ``values`` within ``radius`` bits into their groups, from one BK-tree."""
    children: list[dict[int, int]] = [{}]
    group = list(range(len(values)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in range(1, len(values)):
        value, todo = values[i], [0]
        while todo:
            at = todo.pop()
            apart = (value ^ values[at]).bit_count()
            if apart <= radius and (a := top(at)) != (b := top(i)):
                group[max(a, b)] = min(a, b)
                yield at, i
            below = children[at]
            if len(below) <= 2 * radius:
                todo.extend(c for d, c in below.items() if abs(d - apart) <= radius)
            else:
                todo.extend(below[d] for d in range(apart - radius, apart + radius + 1) if d in below)
        at = 0
        while (apart := (value ^ values[at]).bit_count()) in children[at]:
            at = children[at][apart]
        children[at][apart] = i
        children.append({})


def links(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect ``nodes`` (``node``, ``fingerprint``, fingerprints distinct) into groups."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = shard_keys(batch["fingerprint"].to_numpy(np.int64).view(np.uint64), radius)
            yield pd.DataFrame({"shard": keys.view(np.int64).ravel(),
                                "fingerprint": np.repeat(batch["fingerprint"].to_numpy(), keys.shape[1]),
                                "node": np.repeat(batch["node"].to_numpy(), keys.shape[1])})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            shard = held["shard"].to_numpy()
            if not len(shard) or shard[0] == shard[-1]:
                continue
            last = int(np.argmax(shard == shard[-1]))
            yield from found(held.iloc[:last])
            held = held.iloc[last:]
        if held is not None and len(held):
            yield from found(held)

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        shard = rows["shard"].to_numpy()
        values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        node = rows["node"].to_numpy()
        cuts = np.flatnonzero(np.diff(shard)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(shard))
        many = ends - starts > 1
        pairs = [(node[s + i], node[s + j]) for s, e in zip(starts[many], ends[many], strict=True)
                 for i, j in tree_links(values[s:e].tolist(), radius)]
        if pairs:
            yield pd.DataFrame(pairs, columns=["a", "b"])

    dealt = nodes.select("node", "fingerprint").mapInPandas(deal, "shard long, fingerprint long, node long")
    return (dealt.repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInPandas(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``radius`` differing bits, the document itself included.  Equal
    fingerprints are always linked, those of empty texts too.  A row without a
    ``doc_id`` gets the group of its fingerprint, or null where no row of the
    group has an id.  Repeated rows come out as often as they went in.
    """
    prints = stored(fingerprints(docs, shingle))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    groups = connected_components(links(nodes, radius))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group.

    Rows without a ``doc_id`` stay, and so do repeated rows of a kept document.
    """
    gone = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)

"""Documents whose sets of word n-grams are alike (Jaccard similarity), by prefix filtering.

Every document's n-grams are put in one order for the whole corpus, rare ones
first.  Two sets that are alike enough share at least one n-gram among their
first few, so only those are joined.  Further filters leave out pairs that
cannot reach the similarity:

* length: the smaller set has at least ``percent`` % of the larger one's n-grams;
* position: the n-grams left after the shared one must suffice for the overlap;
* suffix: n-grams are counted in ranges of their hash; where two sets differ in
  these counts, they differ in at least as many n-grams.  First comes a fixed number of
  ranges, then one that grows with the set.

What is left is verified once per pair on the whole sets.

Rarity comes from counts of all documents' n-grams, summed in ``2 ** BUCKET_BITS`` buckets
by hash: a table of fixed size, whatever the corpus.  Any order gives the same
links; the counts only keep frequent n-grams out of the join.

A group of thousands of near copies would make millions of pairs.  So each
n-gram first links its documents to one of them, the one with the fewest rarer
n-grams, which is mostly the original.  Only documents that are still apart
after that are compared with each other, in blocks of bounded size.  No
link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.components import connected_components
from forecourt.llm.lineage import written
from forecourt.operators.joins import broadcast_checked

BUCKET_BITS = 17
#: Ranges of hashes for the suffix filter, and documents compared with each other in one block.
RANGES, BLOCK = 64, 500
#: Texts read at a time.
ROWS = 200
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams, A-Z in lower case; fewer words count as one n-gram."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    value = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    grams = np.full(max(1, len(words) - n + 1), min(n, len(words)), np.uint64)
    for i in range(min(n, len(words))):
        grams = grams * MIX + value[i:i + len(grams)]
        grams ^= grams >> np.uint64(29)
    return np.unique(grams * MIX)


def many_ranges(grams: np.ndarray) -> bytes:
    """Counts of n-grams in ranges that hold two to four of them on average."""
    bits = max(1, len(grams) // 4).bit_length()
    return np.bincount(grams >> np.uint64(64 - bits), minlength=1 << bits).astype("<u2").tobytes()


def may_be_alike(a: bytes, b: bytes, percent: int) -> bool:
    """The suffix filter on :func:`many_ranges` of two sets."""
    few, many = sorted((np.frombuffer(x, "<u2").astype(np.int64) for x in (a, b)), key=len)
    apart = np.abs(few - many.reshape(len(few), -1).sum(axis=1)).sum()
    return bool(apart * (100 + percent) <= (few.sum() + many.sum()) * (100 - percent))


def _addressed(docs: DataFrame) -> DataFrame:
    """Each text with a hash of it, by which it can be found again."""
    return docs.select(F.xxhash64("text").alias("address"), F.col("text").cast("binary").alias("text"))


def measured_sets(docs: DataFrame, n: int) -> DataFrame:
    """Per row of ``docs`` its set's size, hash and counts in few and in many ranges; and n-gram counts per bucket.

    Rows with a ``bucket`` hold the number of n-grams that a task found in it,
    the other rows stand for one document each.
    """

    names = ["doc_id", "address", "size", "node", "ranges", "many_ranges", "bucket"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                sets = [ngram_set(t, n) for t in part.column("text").to_pylist()]
                totals += np.bincount(np.concatenate(sets) >> np.uint64(64 - BUCKET_BITS), minlength=len(totals))
                ranges = [np.bincount(s & np.uint64(RANGES - 1), minlength=RANGES).clip(max=65535).astype("<u2").tobytes()
                          for s in sets]
                yield pa.record_batch([
                    part.column("doc_id"), part.column("address"), pa.array(map(len, sets), pa.int64()),
                    pa.array([xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                    pa.array(ranges, pa.binary()), pa.array(map(many_ranges, sets), pa.binary()), pa.nulls(len(sets), pa.int32())],
                    names)
        found = np.flatnonzero(totals)
        none, empty = pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.binary())
        yield pa.record_batch([none, none, pa.array(totals[found]), none, empty, empty, pa.array(found.astype(np.int32))],
                              names)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("address"), F.col("text").cast("binary"))
    return written(rows.mapInArrow(
        read, "doc_id long, address long, size long, node long, ranges binary, many_ranges binary, bucket int"))


def bucket_ranks(measured: DataFrame) -> np.ndarray:
    """The rank of each bucket of n-grams, from the rarest to the most frequent."""
    totals = np.zeros(1 << BUCKET_BITS, np.int64)
    for row in measured.where("bucket is not null").groupBy("bucket").agg(F.sum("size").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    ranks = np.empty(len(totals), np.int32)
    ranks[np.argsort(totals, kind="stable")] = np.arange(len(totals), dtype=np.int32)
    return ranks


def prefixes(docs: DataFrame, n: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """``(key, node, size, place)``: the rarest n-grams of each set, as many as the similarity calls for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                keys, nodes, sizes = [], [], []
                for text in batch.column(0).slice(at, ROWS).to_pylist():
                    grams = ngram_set(text, n)
                    node = xxh64_intdigest(grams.tobytes()) - (1 << 63)
                    if not len(grams) or node in seen:
                        continue
                    seen.add(node)
                    order = np.lexsort((grams, ranks[grams >> np.uint64(64 - BUCKET_BITS)]))
                    keys.append(grams[order[:len(grams) + 1 - -(-percent * len(grams) // 100)]])
                    nodes.append(node)
                    sizes.append(len(grams))
                if keys:
                    many = [len(k) for k in keys]
                    yield pa.record_batch([
                        pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), many)),
                        pa.array(np.repeat(np.array(sizes, np.int32), many)),
                        pa.array(np.concatenate([np.arange(m, dtype=np.int32) for m in many]))],
                        ["key", "node", "size", "place"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(read, "key long, node long, size int, place int")


def may_link(size: Column, place: Column, other_size: Column, other_place: Column, percent: int) -> Column:
    """The length filter, and the position filter for the first n-gram that both sets have."""
    fits = F.least(size, other_size) * 100 >= F.greatest(size, other_size) * percent
    most = F.least(size - place, other_size - other_place)
    return fits & (most * (100 + percent) >= (size + other_size) * percent)


def _differ_little(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The suffix filter: rows of ``a`` and ``b`` (counts in ranges) that allow for the similarity.

    ``sizes`` are both sets' sizes together; alike sets differ in at most
    ``(100 - percent) / (100 + percent)`` of that.
    """
    apart = np.abs(a.astype(np.int32) - b).sum(axis=1, dtype=np.int64)
    return apart * (100 + percent) <= sizes * (100 - percent)


def _counts(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u2").reshape(-1, RANGES)


def verified_links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose whole sets are alike enough."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([may_be_alike(x, y, percent) for x, y in zip(a, b, strict=True)], dtype=bool)

    counts = nodes.select("node", "many_ranges")
    pairs = written(pairs.join(counts.toDF("a", "ranges"), "a").join(counts.toDF("b", "other"), "b")
                    .where(alike("ranges", "other")).select("a", "b"))
    wanted = nodes.join(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "node").select(
        "address", "node")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                sets = [ngram_set(t, n).view(np.int64) for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "grams"])

    texts = _addressed(docs).join(broadcast_checked(wanted, 1_000_000), "address")
    sets = written(texts.select("node", "text").dropDuplicates(["node"]).mapInArrow(read, "node long, grams array<long>"))
    shared = F.size(F.array_intersect("grams", "other"))
    others = sets.join(pairs.select(F.col("b").alias("node")).distinct(), "node", "left_semi").toDF("b", "other")
    return written(pairs.join(sets.withColumnRenamed("node", "a"), "a").join(others, "b")
                   .where(shared * (100 + percent) >= (F.size("grams") + F.size("other")) * percent).select("a", "b"))


def links_to_firsts(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with the first one of its n-grams, as far as the filters allow."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series(_differ_little(_counts(a), _counts(b), sizes.to_numpy(np.int64), percent))

    first = F.col("first")
    firsts = shared.groupBy("key").agg(F.min(F.struct("place", "size", "node")).alias("first"))
    pairs = (shared.join(firsts, "key").where(F.col("node") != first.node)
             .where(may_link(F.col("size"), F.col("place"), first.size, first.place, percent))
             .select(F.col("node").alias("a"), first.node.alias("b"), (F.col("size") + first.size).alias("sizes")).distinct())
    counts = nodes.select("node", "ranges")
    return (pairs.join(counts.toDF("a", "ranges"), "a").join(counts.toDF("b", "other"), "b")
            .where(alike("ranges", "other", "sizes")).select("a", "b"))


def links_in_blocks(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that share an n-gram of ``apart``, as far as the filters allow.

    ``apart`` has ``key``, ``many`` (documents of the key), ``node``, ``size``,
    ``place``, ``ranges`` and ``group``.  The documents of a frequent key are dealt over blocks,
    and each pair of blocks is compared on its own.
    """
    blocks = F.ceil(F.col("many") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    dealt = (apart.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                     "node", "size", "place", "ranges", "group"))

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        key, low, high, own, node, size, place, group = (
            rows[c].to_numpy() for c in ("key", "low", "high", "own", "node", "size", "place", "group"))
        counts = _counts(rows["ranges"])
        left = np.arange(len(rows) - 1)
        step = 0
        while len(left):
            step += 1
            left = left[left + step < len(rows)]
            right = left + step
            same = (key[left] == key[right]) & (low[left] == low[right]) & (high[left] == high[right])
            # Rows are sorted by block, so a row that has left its block stays outside.
            left, right = left[same], right[same]
            size_l, size_r = size[left].astype(np.int64), size[right].astype(np.int64)
            most = np.minimum(size_l - place[left], size_r - place[right])
            may = ((group[left] != group[right]) & ((low[left] == high[left]) | (own[left] != own[right]))
                   & (np.minimum(size_l, size_r) * 100 >= np.maximum(size_l, size_r) * percent)
                   & (most * (100 + percent) >= (size_l + size_r) * percent))
            i, j = left[may], right[may]
            near = _differ_little(counts[i], counts[j], (size_l + size_r)[may], percent)
            if near.any():
                a, b = node[i[near]], node[j[near]]
                yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(held):
                continue
            block = held[["key", "low", "high"]].to_numpy()
            cut = int(np.argmax((block == block[-1]).all(axis=1)))
            if cut:
                yield from compare(held.iloc[:cut])
                held = held.iloc[cut:].reset_index(drop=True)
        if held is not None and len(held):
            yield from compare(held)

    return (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInPandas(search, "a long, b long").distinct())


def similar_documents(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when the n-grams they share are at least ``percent`` % of
    those that either has.  ``component_id`` is the smallest ``doc_id`` that can
    be reached over links, the document itself included.

    A text with fewer than ``n`` words has them all as its one n-gram.  A null
    or empty text has no n-grams and is linked with nothing.  Repeated rows
    come out as often as they went in.  A row without a ``doc_id`` links others all the same;
    its ``component_id`` is null if no row of its group has an id.  Very long
    texts are read whole.  An empty table gives an empty result; other columns are not read.
    """
    measured = measured_sets(docs, n)
    sets = measured.where("bucket is null")
    nodes = written(sets.where("node is not null").groupBy("node").agg(
        F.min("address").alias("address"), F.first("ranges").alias("ranges"), F.first("many_ranges").alias("many_ranges")))
    keys = written(prefixes(docs, n, percent, bucket_ranks(measured)))
    # Most keys occur once; bare keys are enough to find that out.  Copies read by different tasks give equal rows.
    repeated = keys.groupBy("key").count().where("count > 1").select("key")
    shared = written(keys.join(repeated.hint("merge"), "key", "left_semi").distinct())

    links = verified_links(docs, nodes, links_to_firsts(shared, nodes, percent), n, percent)
    groups = written(connected_components(links))
    grouped = (shared.join(groups, "node", "left")
               .withColumn("group", F.coalesce("component", "node")).drop("component"))
    mixed = (grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                        F.count("*").alias("many")).where("low <> high").select("key", "many"))
    apart = grouped.join(mixed, "key").join(nodes.select("node", "ranges"), "node")
    links = links.union(verified_links(docs, nodes, links_in_blocks(apart, percent), n, percent))

    groups = connected_components(links)
    named = (sets.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
             .select("doc_id", "size", "group"))
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))

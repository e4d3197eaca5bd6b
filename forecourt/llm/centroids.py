"""Centroid clustering (k-means) in exact integers, with distances kept up to date.

Every vector keeps its dot product with each centroid.  When centroids move,
the products change only by the components that moved, so a round adds ``vector[i] *
change[i]`` for these and nothing else.  The squared distance follows as ``|v|^2 - 2 v.c + |c|^2``,
and the nearest centroid is found again from the products.  All of it is whole
numbers, so the result does not depend on how the rows are dealt out.

The vectors with their products are written to the shared folder after each round, in
place of those of the round before: a lost executor costs one task, not the
rounds before.  The driver holds the centroids only, ``k`` times the dimension in numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.lineage import remove_written, write_new

#: Components beyond this (after scaling) could take a squared distance past 64 bits.
LARGEST = 1 << 26
STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` with components ``floor(scale * x)``, of the complete and finite vectors.

    A component whose whole number is beyond ``LARGEST`` raises an error, as distances would not be exact.
    """
    size = F.lit(float("inf"))
    complete = (F.size("embedding") == dimension) & F.forall(
        "embedding", lambda x: x.isNotNull() & (x > -size) & (x < size))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    return (vectors.where(complete).select(F.col("vec_id").cast("long"), whole.alias("vector"))
            .select("vec_id", F.when(fits, F.col("vector")).otherwise(
                F.raise_error(F.lit(f"a vector has a component beyond {LARGEST}"))).cast("array<int>").alias("vector")))


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``; fewer where there are fewer vectors."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(digest, "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def moved(state: DataFrame, change: np.ndarray, norms: np.ndarray) -> DataFrame:
    """``state`` with products, nearest centroid and its distance after the centroids changed by ``change``."""
    k = len(change)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            products = batch.column("products").flatten().to_numpy().reshape(batch.num_rows, k).copy()
            for number, moves in enumerate(change):
                at = np.flatnonzero(moves)
                products[:, number] += vectors[:, at] @ moves[at]
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + norms
            nearest = distances.argmin(axis=1)
            places = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * k)
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(places, pa.array(products.ravel())),
                 pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(nearest)), nearest])],
                ["vec_id", "vector", "products", "cluster", "distance"])

    return state.select("vec_id", "vector", "products").mapInArrow(update, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster's vectors; a cluster without vectors keeps its centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                cluster = batch.column("cluster").to_numpy()
                np.add.at(sums, cluster, batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1))
                counts += np.bincount(cluster, minlength=len(counts))
        number, place = np.indices(centroids.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(number), pa.array(place), pa.array(sums.ravel()), pa.array(counts[number])],
                              ["cluster", "place", "total", "n"])

    parts = state.select("cluster", "vector").mapInArrow(add, "cluster long, place long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    moved_to = centroids.copy()
    for row in parts.where("n > 0").groupBy("cluster", "place").agg(*exact).collect():
        moved_to[row["cluster"], row["place"]] = int(row["total"]) // int(row["n"])
    return moved_to


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimension: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id``, ``embedding``) after ``rounds`` rounds.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and ``centroid_sha256``
    of the centroid's components.  Equal distances go to the smaller cluster number.

    Vectors of another length, or with a null or non-finite component, are left
    out.  Repeated rows count each time.  A vector without ``vec_id`` takes part
    and is the last to be chosen as a first centroid.  With fewer than ``k`` vectors there are as many
    clusters as vectors; without any, the result is empty.
    """
    spark, path = vectors.sparkSession, write_new(whole_vectors(vectors, dimension, scale))
    state = spark.read.schema("vec_id long, vector array<int>").parquet(path)
    centroids = first_centroids(state, k, seed)
    if not len(centroids):
        centroids = np.zeros((1, dimension), np.int64)
    change = centroids
    state = state.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    for left in range(rounds, -1, -1):
        last, path = path, write_new(moved(state, change, (centroids * centroids).sum(axis=1)))
        state = spark.read.schema(STATE).parquet(path)
        remove_written(spark, last)
        if not left:
            break
        now = means(state, centroids)
        change, centroids = now - centroids, now
        if not change.any():  # further rounds would change nothing
            break
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    sums = {r["cluster"]: r["inertia"] for r in inertia}
    of_cluster = F.array(*[F.lit(sums.get(c, 0)).cast("long") for c in range(len(centroids))])
    return state.select(
        "vec_id", "cluster", "distance", F.get(of_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, names)), F.col("cluster")).alias("centroid_sha256"))

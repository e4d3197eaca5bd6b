"""Joins that stay balanced when many rows carry no key.

In a shuffled equi-join every row with a NULL key hashes to the same
partition, so a table where a third of the rows lack a company or customer
id would send that third to one task.  Such rows can never match, so
:func:`left_join_spreading_nulls` joins on a text key: ``v`` and the id for
a known id (on both sides), ``n`` and a hash of the row's own columns for a
NULL one, which no known id can equal.  Those rows spread over all partitions,
still find no partner, and come out with NULLs as a left join requires;
keyed rows match exactly as before.  The hash is deterministic, so
a retried stage places every row where it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                              spread_by: Sequence[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key = right_key`` (integer or text ids)."""
    bucket = F.xxhash64(*[F.col(c) for c in spread_by])
    lkey = F.when(F.col(left_key).isNull(), F.concat(F.lit("n"), bucket.cast(T.StringType()))) \
            .otherwise(F.concat(F.lit("v"), F.col(left_key).cast(T.StringType())))
    lhs = left.withColumn("_join_key", lkey)
    rhs = right.withColumn("_join_key_r",
                           F.concat(F.lit("v"), F.col(right_key).cast(T.StringType())))
    return (lhs.join(rhs, lhs["_join_key"] == rhs["_join_key_r"], "left")
               .drop("_join_key", "_join_key_r"))


def broadcast_checked(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialise a small side, check its size, and broadcast it only within ``max_rows``.

    Used for per-class or per-block tables that are joined back to raw rows
    on a key with few values: a shuffled join on such a key would put each
    class in one task, so the side is broadcast once its row count is
    known to be small.  It is checkpointed to the shared folder first, so
    the count and the join read the same rows and the large input is read
    only once for it.  Beyond ``max_rows`` the join stays a shuffled join.
    """
    from forecourt.session import shared_root

    shared_root(df.sparkSession)
    checkpointed = df.checkpoint()
    # Fresh column ids, so the side joins cleanly back to the plan it came from.
    materialised = checkpointed.select(*[F.col(f"`{c}`").alias(c) for c in checkpointed.columns])
    return F.broadcast(materialised) if materialised.count() <= max_rows else materialised

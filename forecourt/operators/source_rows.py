"""Faulty rows of the source tables: missing values, repeated rows and ids that match nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import broadcast_checked

#: So many hashes or ids of faulty rows are sent to all tasks; beyond that the rows themselves are shuffled.
MOST_SENT = 1_000_000


def missing_values(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``, and for each column how many rows have NULL there.  One scan; empty text is not missing."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def repeated_rows(df: DataFrame) -> DataFrame:
    """Every distinct row that occurs more than once, with its number of ``copies``.

    All columns are compared exactly, and NULL equals NULL.  Only hashes of the rows are shuffled at first;
    whole rows follow for those whose hash occurs again, and for all if these are very many.
    """
    columns = [f"`{c}`" for c in df.columns]
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    again = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return (hashed.join(broadcast_checked(again, MOST_SENT), "_hash", "left_semi").groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))


def unmatched_rows(df: DataFrame, column: str, known: DataFrame, known_column: str = "id") -> DataFrame:
    """Rows whose ``column`` is not NULL and not among the ids of ``known``.

    The distinct ids are compared first, so that the rows need no shuffle to find the faulty ones.
    """
    ids = known.select(F.col(known_column).alias("_known"))
    used = df.select(F.col(column).alias("_id")).where("_id is not null").distinct()
    unknown = broadcast_checked(used.join(ids, F.col("_id") == F.col("_known"), "left_anti"), MOST_SENT)
    return df.join(unknown, F.col(column) == F.col("_id"), "left_semi")

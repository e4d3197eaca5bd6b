"""Tables made from in-memory rows, such as new transactions to score."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` under a declared ``schema``."""
    return spark.createDataFrame(list(rows), schema)

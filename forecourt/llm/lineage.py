"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import new_run_id, shared_path, shared_root
from forecourt.sources.files import hadoop_fs


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later jobs read the written rows, so neither a second use nor a lost
    executor repeats the work behind them.  Spark can remove the files once
    nothing refers to the table (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def write_new(df: DataFrame) -> str:
    """Write ``df`` as compressed Parquet to a new place in the shared folder; returns the path."""
    path = shared_path(df.sparkSession, "tables", new_run_id())
    df.write.parquet(path)
    return path


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, from where later jobs read it.

    Smaller on disk than :func:`stored`, and columns that a job does not use are not read.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_new(df))


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a table that :func:`write_new` wrote in this run and that nothing reads any more."""
    fs, place = hadoop_fs(spark, path)
    fs.delete(place, True)

"""Declared-schema reads of the operational tables from files.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  The declared schema is applied instead of inferred, so money
stays whole cents, litres stay exact decimals and timestamps carry no zone.
Parquet scans split large files by row group and
``spark.sql.files.maxPartitionBytes``, and Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import ALL_SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema."""
    schema = ALL_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name, fmt))
    if fmt == "csv":
        return reader.option("header", True).csv(table_path(data_dir, name, fmt))
    raise ValueError(f"unsupported table format: {fmt}")


def load_tables(spark: SparkSession, data_dir: str, names: Iterable[str],
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables; each stays a lazy, separately planned scan."""
    return {name: read_table(spark, data_dir, name, fmt) for name in names}

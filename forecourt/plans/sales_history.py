"""A lasting sales table, of which every extract run replaces the days that it covers.

A run writes its own rows only.  The published marker of the table lists the folders
that make it up, each with the first day that a later run has taken over; rows from that day on are
left out when the table is read.  So older rows are neither read nor written again,
and a run that is stopped before its marker is there has changed nothing.  After many
runs the older days are written together into one folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.plans.publish import latest, publish, start_run


def _parts(spark: SparkSession, base: str) -> list[dict]:
    manifest = latest(spark, base)
    return manifest["parts"] if manifest else []


def _read(spark: SparkSession, base: str, parts: list[dict], schema: T.StructType) -> DataFrame:
    table = spark.createDataFrame([], schema)
    for part in parts:
        rows = spark.read.schema(schema).parquet(f"{base}/runs/{part['folder']}")
        table = table.unionByName(rows.where(F.col("sale_date") < F.lit(dt.date.fromisoformat(part["before"])))
                                  if part["before"] else rows)
    return table


def replace_days(spark: SparkSession, base: str, fuel_sales: DataFrame, first_day: dt.date, most_parts: int = 50) -> None:
    """Put ``fuel_sales`` in place of all rows of the table at ``base`` from ``first_day`` on."""
    run_id, folder = start_run(base)
    fuel_sales.write.parquet(f"{folder}/new")
    cut = first_day.isoformat()
    kept = [{**part, "before": min(part["before"] or cut, cut)} for part in _parts(spark, base)]
    if len(kept) >= most_parts:
        _read(spark, base, kept, fuel_sales.schema).write.parquet(f"{folder}/older")
        kept = [{"folder": f"{run_id}/older", "before": None}]
    publish(spark, base, run_id, {"parts": [*kept, {"folder": f"{run_id}/new", "before": None}]})


def read_history(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The table as of the last run that was completed; empty before the first one."""
    return _read(spark, base, _parts(spark, base), schema)

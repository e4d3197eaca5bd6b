"""Write-then-publish for tables that readers must never see half written.

A run writes its tables into a fresh folder ``<base>/runs/<run_id>/``.
Only when every table of the run is written does it publish, by creating
one small marker file ``<base>/_published/<time>-<run_id>``; creating a new
file is atomic on HDFS, object stores and local disks alike.  Readers take
the newest marker, so they see the previous complete run until the next one
is whole.  A stopped run leaves an unpublished folder that no reader looks
at; a rerun writes a new folder and publishes it.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import new_run_id
from forecourt.sources import files


def start_run(base: str) -> tuple[str, str]:
    """A new run id and its folder under ``base``."""
    run_id = new_run_id()
    return run_id, f"{base}/runs/{run_id}"


def publish(spark: SparkSession, base: str, run_id: str, manifest: dict) -> str:
    """Publish run ``run_id`` of ``base`` with a manifest; returns the marker path."""
    stamp = f"{int(time.time() * 1000):015d}"
    marker = f"{base}/_published/{stamp}-{run_id}"
    body = json.dumps({"run_id": run_id, **manifest}, sort_keys=True).encode()
    files.create_new(spark, marker, body)
    return marker


def latest(spark: SparkSession, base: str) -> dict | None:
    """Manifest of the newest published run of ``base``, or None."""
    names = sorted(n for n in files.children(spark, f"{base}/_published")
                   if not n.startswith("."))
    for name in reversed(names):
        try:
            manifest = json.loads(files.read_text(spark, f"{base}/_published/{name}"))
        except json.JSONDecodeError:  # left by a writer that was stopped
            continue
        manifest["folder"] = f"{base}/runs/{manifest['run_id']}"
        return manifest
    return None


def write_published_table(spark: SparkSession, df: DataFrame, base: str,
                          partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet in a new run of ``base``, publish it, and read it back.

    Reading back the written table cuts the lineage: later steps read files
    instead of recomputing, and survive lost executors.
    """
    run_id, folder = start_run(base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    publish(spark, base, run_id, {"format": "parquet", "partition_by": list(partition_by)})
    # Read back with the written schema and column order (partition columns included).
    return spark.read.schema(df.schema).parquet(folder).select(*[f"`{c}`" for c in df.columns])

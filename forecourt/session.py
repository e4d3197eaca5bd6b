"""Spark session settings and the shared folder for written tables.

Jobs cut lineage and publish results by writing tables under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder must be set (HDFS, S3, ...); only a local session without one gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at scale: adaptive execution coalesces small
# shuffles, splits skewed join partitions and turns joins whose measured side
# is small into broadcasts; state of streaming aggregations goes to RocksDB.
# Scans split files into pieces of at most 256 MiB, and shuffles start wide
# (an upper bound for the largest report) and are coalesced to about 256 MiB
# per task, so a partition fits comfortably in an executor's memory whatever
# the input size.  Raise the initial count for inputs far beyond 100 TB.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "forecourt", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder, which also
    becomes its checkpoint folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    root = tempfile.mkdtemp(prefix="forecourt-")
    sc.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_root(spark), "forecourt", *parts])


def new_run_id() -> str:
    """A unique id for one run of a job."""
    return uuid.uuid4().hex[:16]


def data_tag(data_dir: str) -> str:
    """A short, stable tag for a data folder, used to keep outputs apart."""
    import hashlib

    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(norm.encode()).hexdigest()[:12]

"""Sales reports and hourly station litres kept current from the sales feeds.

A feed is a folder of Parquet files that grows as sales arrive; files are
read in arrival order, ``max_files_per_trigger`` at a time.  Each stream
runs the batch report's own aggregation, so filters, grouping, NULL
handling and measures are the batch report's, and the final state equals
the batch report over the whole feed.

No watermark is set: a sale that arrives days late still updates its own
day (or hour).  The reports' own date windows bound their state; the
hourly litres keep one state row per station and hour, which the RocksDB
state store (see :data:`forecourt.session.RECOMMENDED_CONF`) holds on disk.

Output is a changelog: in update mode each micro-batch writes the groups
it changed into ``<out>/epoch=<id>/``, skipping an epoch already written
in full, so a replayed batch after a restart neither loses nor doubles
rows.  :func:`current_report` reads the newest version of every group,
starting from the newest snapshot that :func:`compact` wrote.
The checkpoint folder keeps the source offsets and the aggregation state,
so a restart resumes where the stopped run ended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators import reports
from forecourt.schemas import ALL_SCHEMAS
from forecourt.session import new_run_id
from forecourt.sources import files

EPOCH = "epoch"
SNAPSHOTS = "_snapshots"

CARD_SALES_KEYS = ("sale_date", "service_station_id", "service_station_name", "product")
COUPON_SALES_KEYS = CARD_SALES_KEYS
SWIPE_SALES_KEYS = ("sale_date", "site_id", "product")
HOURLY_KEYS = ("hour_start", "service_station_id")


def read_feed(spark: SparkSession, data_dir: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of ``<data_dir>/<table>.parquet`` with its declared schema.

    The table may be one file or a folder of files; new files are picked
    up in arrival order.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.format("parquet").schema(ALL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").load(data_dir)


def changelog_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch to an epoch folder of its own, once."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        target = f"{out_dir}/{EPOCH}={epoch_id}"
        # A replayed epoch that was written in full is skipped; a partial
        # attempt of this same epoch is replaced.
        if files.exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        batch.write.mode("overwrite").parquet(target)
    return write


def run_update_stream(aggregated: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run an aggregating stream over everything available, then stop."""
    query = (aggregated.writeStream.outputMode("update")
             .foreachBatch(changelog_sink(out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _epochs_and_snapshot(spark: SparkSession, out_dir: str) -> tuple[list[int], int | None, str | None]:
    """Epochs with written output, and the newest complete snapshot's epoch and folder."""
    epochs = sorted(int(name.split("=", 1)[1]) for name in files.children(spark, out_dir)
                    if name.startswith(f"{EPOCH}="))
    snaps = [name for name in files.children(spark, f"{out_dir}/{SNAPSHOTS}")
             if name[:12].isdigit() and files.exists(spark, f"{out_dir}/{SNAPSHOTS}/{name}/_SUCCESS")]
    newest = max(snaps, default=None)
    return epochs, int(newest[:12]) if newest else None, newest


def current_report(spark: SparkSession, out_dir: str, keys: Sequence[str],
                   schema: T.StructType) -> DataFrame:
    """The newest version of each group in a changelog (NULL keys group together).

    Reads the newest complete snapshot, if any, and only the epochs written
    after it; the epoch filter prunes older epoch folders from the scan.
    """
    if not files.exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    epochs, snap, folder = _epochs_and_snapshot(spark, out_dir)
    cols = schema.fieldNames()
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(f"{out_dir}/{SNAPSHOTS}/{folder}")
                     .select(*cols, F.lit(snap).cast(T.IntegerType()).alias(EPOCH)))
    if any(e > (snap if snap is not None else -1) for e in epochs):
        log = spark.read.parquet(out_dir)
        if snap is not None:
            log = log.filter(F.col(EPOCH) > snap)
        parts.append(log.select(*cols, F.col(EPOCH).cast(T.IntegerType())))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    w = Window.partitionBy(*keys).orderBy(F.desc(EPOCH))
    return (log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
               .select(*cols))


def compact(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType,
            every: int = 50) -> int | None:
    """Write the current report as a snapshot once ``every`` epochs followed the last one.

    Returns the epoch of the snapshot written, or None.  Nothing is removed:
    readers simply start from the newest snapshot.
    """
    if not files.exists(spark, out_dir):
        return None
    epochs, snap, _ = _epochs_and_snapshot(spark, out_dir)
    newer = [e for e in epochs if snap is None or e > snap]
    if len(newer) < every:
        return None
    top = max(newer)
    current = current_report(spark, out_dir, keys, schema)
    # A folder of its own, so a snapshot that was stopped half-way is never in the way.
    current.write.mode("errorifexists").parquet(f"{out_dir}/{SNAPSHOTS}/{top:012d}-{new_run_id()}")
    return top


def card_sales_stream(feed: DataFrame, as_of: dt.date) -> DataFrame:
    return reports.card_sales(feed, as_of)


def coupon_sales_stream(feed: DataFrame, as_of: dt.date) -> DataFrame:
    return reports.coupon_sales(feed, as_of)


def swipe_sales_stream(feed: DataFrame, as_of: dt.date) -> DataFrame:
    return reports.swipe_sales(feed, as_of, ordered=False)


def station_hourly_litres(card_transaction: DataFrame) -> DataFrame:
    """Litres and transactions per station and wall-clock hour, undeleted rows."""
    ts = F.col("created_at")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
    return (card_transaction.filter(F.col("deleted") == 0)
            .groupBy(hour.alias("hour_start"), "service_station_id")
            .agg(F.sum("litres").cast(T.DoubleType()).alias("litres"),
                 F.count(F.lit(1)).alias("transactions")))


def keep_current(spark: SparkSession, aggregated: DataFrame, keys: Sequence[str],
                 out_dir: str, checkpoint_dir: str, compact_every: int = 50) -> DataFrame:
    """Run the stream over what has arrived and return the current report.

    Every ``compact_every`` epochs the current report is snapshotted, so the
    read never scans more than that many epochs of changes.
    """
    run_update_stream(aggregated, out_dir, checkpoint_dir)
    compact(spark, out_dir, keys, aggregated.schema, every=compact_every)
    return current_report(spark, out_dir, keys, aggregated.schema)


def stream_tag(aggregated: DataFrame, *params: object) -> str:
    """A short tag of a stream's output schema, parameters and library version.

    Checkpoints and changelogs live under it, so a changed report or report
    date starts fresh state instead of resuming state it cannot use.
    """
    import hashlib

    from forecourt import __version__

    text = "|".join([__version__, aggregated.schema.json(), *map(str, params)])
    return hashlib.sha1(text.encode()).hexdigest()[:12]

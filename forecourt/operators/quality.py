"""Data-quality views of the card feed: double postings and late arrivals.

The reports count card rows as the source holds them, double postings and
late rows included.  These views show how many there are, so a team can
assess the reports and choose a streaming lateness bound.

Both avoid one-task windows over raw rows.  Double postings are looked for
within (sale key, hour) partitions, with the rows of the previous hour's last
minutes copied in, so a sale key holding a large share of the rows is still
split by hour, in one shuffle.  Arrival lateness uses a running maximum computed per block of ids,
with the maxima of earlier blocks carried in from a small per-block table, and
into that from one row per group of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import cents_to_units
from forecourt.operators.joins import broadcast_checked

# Columns that make two card rows the same sale.
POSTING_KEY = ("service_station_id", "pan", "product", "amount", "litres")


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def suspected_double_postings(card_transaction: DataFrame, gap_seconds: int = 120,
                              key: Sequence[str] = POSTING_KEY) -> DataFrame:
    """Card rows that repeat the previous row of the same sale key within ``gap_seconds``.

    Rows of a key are ordered by ``created_at`` then ``id``; a row is a
    suspected double posting when the row before it is at most
    ``gap_seconds`` earlier.  NULLs in the key match each other.

    Rows are windowed per (key, hour).  A row in the last ``gap_seconds`` of
    its hour is also copied into the next hour's partition, marked as a
    copy: it is the only kind of row that can be a close predecessor across
    the hour boundary, so one window pass finds every predecessor while
    copying only that small share of the rows.
    """
    if not 0 < gap_seconds < 3600:
        raise ValueError("gap_seconds must be between 0 and an hour")
    ts = F.col("created_at")
    hour = F.timestamp_diff("HOUR", _epoch(), ts)
    hour_end = F.timestamp_add("HOUR", hour + 1, _epoch())
    near_end = F.timestamp_diff("MICROSECOND", ts, hour_end) <= gap_seconds * 10**6
    own = F.struct(hour.alias("hour"), F.lit(False).alias("copy"))
    copy = F.struct((hour + 1).alias("hour"), F.lit(True).alias("copy"))
    places = F.when(near_end, F.array(own, copy)).otherwise(F.array(own))
    rows = (card_transaction.filter(ts.isNotNull() & F.col("id").isNotNull())
            .select("id", "created_at", *key, F.explode(places).alias("_place"))
            .withColumns({"_hour": F.col("_place.hour"), "_copy": F.col("_place.copy")}))
    w = Window.partitionBy(*key, "_hour").orderBy("created_at", "id")
    with_prev = (rows.withColumn("_prev_ts", F.lag("created_at").over(w))
                     .withColumn("_prev_id", F.lag("id").over(w)))
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), ts) / F.lit(1e6)
    flagged = with_prev.filter(~F.col("_copy") & F.col("_prev_ts").isNotNull()
                               & (gap <= gap_seconds))
    return flagged.select(
        "id", "created_at", *[c for c in key if c not in ("amount", "litres")],
        cents_to_units("amount").alias("amount"),
        F.col("litres").cast(T.DoubleType()).alias("litres"),
        F.col("_prev_id").alias("original_id"),
        F.col("_prev_ts").alias("original_created_at"),
        gap.alias("seconds_after"),
    )


def late_arrivals(card_transaction: DataFrame, block_size: int = 100_000, group_size: int = 1000) -> DataFrame:
    """Per sale day: rows, rows that arrived a day or more late, and the worst lateness.

    Ids are issued in arrival order.  A row's lateness is the number of
    days between its sale day and the latest sale day among rows that
    arrived before it (smaller id); it is late when that is one or more.
    """
    rows = (card_transaction.filter(F.col("id").isNotNull() & F.col("created_at").isNotNull())
            .select("id", F.to_date("created_at").alias("sale_day"),
                    F.floor(F.col("id") / F.lit(block_size)).alias("_block")))
    blocks = rows.groupBy("_block").agg(F.max("sale_day").alias("_block_max"))
    # One row per block of ids: the latest sale day of all earlier blocks, those of its
    # group of ``group_size`` blocks and those of earlier groups.
    blocks = blocks.withColumn("_group", F.floor(F.col("_block") / F.lit(group_size)))
    gw = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (blocks.groupBy("_group").agg(F.max("_block_max").alias("_group_max"))
              .select("_group", F.max("_group_max").over(gw).alias("_groups_before")))
    bw = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (blocks.withColumn("_group_before", F.max("_block_max").over(bw)).join(groups, "_group")
             .select("_block", F.greatest("_group_before", "_groups_before").alias("_before")))
    iw = Window.partitionBy("_block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_seen", F.max("sale_day").over(iw))
    seen = inside.join(broadcast_checked(carry), "_block", "left").withColumn(
        "_latest_before", F.greatest("_seen", "_before"))
    days = F.datediff("_latest_before", "sale_day")
    late = F.coalesce(days >= 1, F.lit(False))
    return (seen.groupBy("sale_day")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(late.cast(T.LongType())).alias("late_rows"),
                     F.coalesce(F.max(F.when(late, days)), F.lit(0)).alias("max_days_late")))

"""Station visits of each card, kept current from the card feed.

A visit is what one card bought at one station without a longer break than ``gap``.  The stream adds up
sales in time slots no longer than the gap: sales of one slot always belong to one visit, whatever
arrives later.  A late sale updates its slot, and may so extend a visit or join two.  Slots are joined to visits when they are
read, so no outdated visit is ever stored, and a busy card costs one row a slot, however many
sales it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import cents_to_units

SLOT_KEYS = ("pan", "service_station_id", "day", "slot")
GAP = dt.timedelta(minutes=30)


def visit_slots(card_transaction: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Undeleted debit sales per card, station and time slot.  Each day's slots start at midnight.

    Sales without a card number or a time are left out.
    """
    at = F.col("created_at")
    seconds = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    slot = F.floor(seconds / max(1, min(86_400, int(gap.total_seconds()))))
    return (card_transaction.where("deleted = 0 and debit_txn = 1 and pan is not null and created_at is not null")
            .groupBy("pan", "service_station_id", F.to_date(at).alias("day"), slot.alias("slot"))
            .agg(F.min(at).alias("first_sale"), F.max(at).alias("last_sale"), F.count(F.lit(1)).alias("transactions"),
                 F.sum("litres").alias("litres"), F.sum("amount").alias("amount")))


def join_visits(slots: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per visit: slots of a card at a station (NULL is one, too) with at most ``gap`` between them."""
    in_order = Window.partitionBy("pan", "service_station_id").orderBy("day", "slot")
    starts = F.coalesce(F.col("first_sale") > F.lag("last_sale").over(in_order) + F.lit(gap), F.lit(True))
    return (slots.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_order))
            .groupBy("pan", "service_station_id", "visit")
            .agg(F.min("first_sale").alias("visit_start"), F.max("last_sale").alias("visit_end"),
                 F.sum("transactions").alias("transactions"), F.sum("litres").cast("double").alias("litres"),
                 cents_to_units(F.sum("amount")).alias("amount"))
            .drop("visit"))

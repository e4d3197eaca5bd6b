"""Tables behind the sales dashboard, and the conformed sales table.

The four channels are the coupon, card, cash and swipe sales reports, in
that order.  Coupon and card rows name their station ``service_station_id``
/ ``service_station_name``; cash and swipe rows use ``site_id`` /
``site_name``.  The stacked table keeps both pairs, half NULL, with
``site_id`` as text because swipe sites are names.  Only
:func:`fuel_sales` merges the pairs into one station id and name.

Sums over report measures are taken exactly (see
:func:`forecourt.functions.exact_resum`), so totals agree between the KPI
row, the per-channel table and the daily series whatever the partitioning.
Amounts of different units (cash prices in cents, swipe amounts in local
currency) are added as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import at_midnight, exact_resum
from forecourt.operators import reports

CHANNEL_LABELS = ("Coupon", "Card", "Cash", "Swipe")
LITRES_SCALE = 6
AMOUNT_SCALE = 2

Channels = Mapping[str, DataFrame]


def _sold_in(df: DataFrame, col: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    ts = F.col(col)
    if start is not None:
        df = df.filter(ts >= at_midnight(start))
    if end is not None:
        df = df.filter(ts < at_midnight(end + dt.timedelta(days=1)))
    return df


def sales_channels(coupon_transaction: DataFrame, card_transaction: DataFrame,
                   cash_sale: DataFrame, swipe_transaction: DataFrame,
                   as_of: dt.date, start: dt.date | None = None,
                   end: dt.date | None = None) -> dict[str, DataFrame]:
    """The four channel reports for ``as_of``, keyed by channel label.

    With ``start``/``end`` only sales dated in that range are read: the
    same rows the dashboard keeps after its date filter, but bounded on the
    raw timestamps, so the Parquet scans skip what lies outside the range.
    """
    return {
        "Coupon": reports.coupon_sales(_sold_in(coupon_transaction, "created_at", start, end),
                                       as_of),
        "Card": reports.card_sales(_sold_in(card_transaction, "created_at", start, end), as_of),
        "Cash": reports.cash_sales(_sold_in(cash_sale, "transacted_at", start, end), as_of,
                                   ordered=False),
        "Swipe": reports.swipe_sales(_sold_in(swipe_transaction, "created_at", start, end),
                                     as_of, ordered=False),
    }


def channel_sale_dates(coupon_transaction: DataFrame, card_transaction: DataFrame,
                       cash_sale: DataFrame, swipe_transaction: DataFrame,
                       as_of: dt.date) -> dict[str, DataFrame]:
    """``sale_date`` of every row that the channel reports sum, without building the reports."""
    rows = {
        "Coupon": (reports.coupon_sales_rows(coupon_transaction, as_of), "created_at"),
        "Card": (reports.card_sales_rows(card_transaction, as_of), "created_at"),
        "Cash": (reports.cash_sales_rows(cash_sale, as_of), "transacted_at"),
        "Swipe": (reports.swipe_sales_rows(swipe_transaction, as_of), "created_at"),
    }
    return {label: df.select(F.to_date(col).alias("sale_date")) for label, (df, col) in rows.items()}


def filter_by_date(df: DataFrame, col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose ``col`` is from ``start`` through ``end``; NULL dates drop."""
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def sales_date_bounds(channels: Channels, as_of: dt.date) -> DataFrame:
    """Default date range: the earliest sale in any channel, through ``as_of``.

    Each channel needs only its ``sale_date``.  Empty channels add nothing; with no sales at all the range starts at
    ``as_of``.  One row.
    """
    dates = None
    for label in CHANNEL_LABELS:
        part = channels[label].select("sale_date")
        dates = part if dates is None else dates.unionByName(part)
    return dates.agg(
        F.coalesce(F.min("sale_date"), F.lit(as_of)).alias("start_date"),
        F.lit(as_of).alias("end_date"),
    )


def _stack_columns(label: str, df: DataFrame) -> list:
    null_text = F.lit(None).cast(T.StringType())
    if label in ("Coupon", "Card"):
        station = [F.col("service_station_id"), F.col("service_station_name"),
                   null_text.alias("site_id"), null_text.alias("site_name")]
    else:
        station = [F.lit(None).cast(T.LongType()).alias("service_station_id"),
                   null_text.alias("service_station_name"),
                   F.col("site_id").cast(T.StringType()).alias("site_id"),
                   F.col("site_name")]
    return [F.col("sale_date"), *station, "product", "total_litres", "total_amount",
            "avg_price"]


def combine_channels(channels: Channels, start: dt.date, end: dt.date) -> DataFrame:
    """The filtered channels stacked, each row tagged with its channel label."""
    out = None
    for label in CHANNEL_LABELS:
        part = (filter_by_date(channels[label], "sale_date", start, end)
                .select(*_stack_columns(label, channels[label]), F.lit(label).alias("channel")))
        out = part if out is None else out.unionByName(part)
    return out


def sales_detail(channels: Channels, start: dt.date, end: dt.date) -> DataFrame:
    """The same stack without the channel tag; identical rows stay."""
    return combine_channels(channels, start, end).drop("channel")


def _litres_total(col: str = "total_litres"):
    return F.coalesce(exact_resum(col, LITRES_SCALE), F.lit(0.0))


def sales_kpis(channels: Channels, start: dt.date, end: dt.date) -> DataFrame:
    """Headline figures: litres per channel, total litres and total revenue.

    One row; a channel without sales in range contributes 0.
    """
    combined = combine_channels(channels, start, end)
    per_channel = [
        F.coalesce(exact_resum(F.when(F.col("channel") == label, F.col("total_litres")),
                               LITRES_SCALE), F.lit(0.0)).alias(f"{label.lower()}_litres")
        for label in CHANNEL_LABELS
    ]
    return combined.agg(
        *per_channel,
        _litres_total().alias("total_litres"),
        F.coalesce(exact_resum("total_amount", AMOUNT_SCALE), F.lit(0.0)).alias("total_revenue"),
    )


def daily_litres_by_channel(combined: DataFrame) -> DataFrame:
    """Litres per day and channel; days without sales get no row."""
    return combined.groupBy("sale_date", "channel").agg(_litres_total().alias("total_litres"))


def litres_by_channel(combined: DataFrame) -> DataFrame:
    """Litres per channel; a channel without rows has no row."""
    return combined.groupBy("channel").agg(_litres_total().alias("total_litres"))


def daily_litres(detail: DataFrame) -> DataFrame:
    """Litres per day over all channels."""
    return detail.groupBy("sale_date").agg(_litres_total().alias("total_litres"))


def company_usd_trend(company_fuel: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily totals of the diesel and petrol USD-bucket amounts over all companies."""
    return (filter_by_date(company_fuel, "date", start, end)
            .groupBy("date")
            .agg(exact_resum("diesel_usd_amount", AMOUNT_SCALE).alias("diesel_usd_amount"),
                 exact_resum("petrol_usd_amount", AMOUNT_SCALE).alias("petrol_usd_amount")))


def fuel_sales(channels: Channels) -> DataFrame:
    """Conformed sales table: all channel rows with one station id and name.

    ``service_station_id`` is text (integer ids as plain digits; swipe sites
    as they are), ``channel`` upper case, ``year`` the sale year.  No date
    filter; units are not converted.
    """
    out = None
    for label in CHANNEL_LABELS:
        df = channels[label]
        if label in ("Coupon", "Card"):
            sid, name = F.col("service_station_id"), F.col("service_station_name")
        else:
            sid, name = F.col("site_id"), F.col("site_name")
        part = df.select(
            "sale_date",
            sid.cast(T.StringType()).alias("service_station_id"),
            name.alias("site_name"),
            "product", "total_litres", "total_amount", "avg_price",
            F.lit(label.upper()).alias("channel"),
            F.year("sale_date").alias("year"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def fuel_sales_yoy(fuel_sales_df: DataFrame) -> DataFrame:
    """Litres and amount per year and product; rows without a product are left out."""
    return (fuel_sales_df.filter(F.col("product").isNotNull())
            .groupBy("year", "product")
            .agg(exact_resum("total_litres", LITRES_SCALE).alias("total_litres"),
                 exact_resum("total_amount", AMOUNT_SCALE).alias("total_amount")))

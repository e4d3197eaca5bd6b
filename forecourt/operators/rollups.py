"""Roll-ups over the reports: monthly, per station, per company, per card holder.

Each works on a report's output (or the rows the report keeps), groups by
a small key and sums exactly.  Partial aggregation runs before every shuffle,
so a hot station, company or card holder costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import (
    as_date,
    cents_to_units,
    decimal_sum,
    exact_resum,
    in_look_back,
    month_start,
    norm_key,
)
from forecourt.functions.dates import DEFAULT_LOOK_BACK_DAYS
from forecourt.operators.dashboard import AMOUNT_SCALE, LITRES_SCALE

COMPANY_FUEL_MEASURES = tuple(
    f"{bucket}_{measure}"
    for bucket in ("diesel_usd", "diesel_litres", "petrol_usd", "petrol_litres")
    for measure in ("amount", "litres")
)


def _zero_if_null(col):
    return F.coalesce(col, F.lit(0.0))


def station_daily_litres(fuel_sales: DataFrame) -> DataFrame:
    """Litres, amount and number of channels per station and day."""
    return (fuel_sales.groupBy("sale_date", "service_station_id")
            .agg(exact_resum("total_litres", LITRES_SCALE).alias("total_litres"),
                 exact_resum("total_amount", AMOUNT_SCALE).alias("total_amount"),
                 F.countDistinct("channel").cast(T.IntegerType()).alias("channels")))


def monthly_channel_litres(fuel_sales: DataFrame) -> DataFrame:
    """Monthly litres, amount and report rows per channel."""
    return (fuel_sales.groupBy(month_start("sale_date").alias("month"), "channel")
            .agg(_zero_if_null(exact_resum("total_litres", LITRES_SCALE)).alias("total_litres"),
                 _zero_if_null(exact_resum("total_amount", AMOUNT_SCALE)).alias("total_amount"),
                 F.count(F.lit(1)).alias("report_rows")))


def top_stations_by_litres(fuel_sales: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """The ``top`` stations by litres in each channel, ties at the cut kept.

    ``rank`` is one plus the number of stations of the channel with strictly
    more litres.  Stations are first ranked within hash buckets of the
    station id, and only those ranked within ``top`` in their bucket stay:
    every station ahead of a true top station is also ahead of it in its own
    bucket, so none is lost.  The final rank runs over at most ``buckets *
    top`` candidates (plus ties) per channel.
    """
    totals = (fuel_sales.groupBy("channel", "service_station_id")
              .agg(exact_resum("total_litres", LITRES_SCALE).alias("total_litres"))
              .withColumn("_bucket", F.pmod(F.xxhash64("service_station_id"), F.lit(buckets))))
    order = F.desc_nulls_last("total_litres")
    local = Window.partitionBy("channel", "_bucket").orderBy(order)
    candidates = (totals.withColumn("_local", F.rank().over(local))
                        .filter(F.col("_local") <= top))
    w = Window.partitionBy("channel").orderBy(order)
    return (candidates.withColumn("rank", F.rank().over(w).cast(T.IntegerType()))
                      .filter(F.col("rank") <= top)
                      .select("channel", "service_station_id", "total_litres", "rank"))


def fuel_sales_yoy_growth(yoy: DataFrame) -> DataFrame:
    """Yearly totals per product with percentage change on the previous year.

    Growth is NULL where the product has no row for the year before, or when
    that row's total is 0 or NULL.
    """
    by_year = Window.partitionBy("product").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1

    def growth(name):
        old = F.when(follows, F.lag(name).over(by_year))
        return F.when(old != 0, F.lit(100.0) * (F.col(name) - old) / old)

    return yoy.select(
        "year", "product", "total_litres", "total_amount",
        growth("total_litres").alias("litres_growth_pct"),
        growth("total_amount").alias("amount_growth_pct"),
    )


def price_gap(coupon_sales: DataFrame, price_comparisons: DataFrame,
              as_of: dt.date | str | None = None,
              look_back_days: int = DEFAULT_LOOK_BACK_DAYS) -> DataFrame:
    """Own coupon pump price against the mean competitor price of the same day.

    Sites and products match after trimming outer blanks and ignoring case.
    Competitor prices are first averaged per day and normalised key, which
    bounds the join to one competitor row per coupon row; coupon rows with
    no competitor price that day are left out.
    """
    as_of = as_date(as_of)
    lo = as_of - dt.timedelta(days=look_back_days)
    comp = (price_comparisons
            .filter(F.col("date").between(F.lit(lo), F.lit(as_of))
                    & F.col("competitor_price").isNotNull())
            .groupBy(F.col("date").alias("_d"), norm_key(F.col("site")).alias("_s"),
                     norm_key(F.col("product")).alias("_p"))
            .agg((decimal_sum("competitor_price") / F.count("competitor_price"))
                 .alias("competitor_price")))
    keyed = (coupon_sales
             .withColumn("_s", norm_key(F.col("service_station_name")))
             .withColumn("_p", norm_key(F.col("product"))))
    joined = keyed.join(comp, (keyed["sale_date"] == comp["_d"]) & (keyed["_s"] == comp["_s"])
                        & (keyed["_p"] == comp["_p"]), "inner")
    return joined.select(
        "sale_date", "service_station_id", "service_station_name", "product",
        F.col("avg_price").alias("own_price"),
        "competitor_price",
        (F.col("avg_price") - F.col("competitor_price")).alias("gap"),
    )


def expired_coupons_by_company(expired: DataFrame) -> DataFrame:
    """Overdue active coupons per company: count, booklets involved, oldest activation."""
    return (expired.groupBy("company_name")
            .agg(F.count(F.lit(1)).alias("coupons"),
                 F.countDistinct("booklet_number").alias("booklets"),
                 F.min("activation_date").alias("oldest_activation")))


def discount_by_company_month(discounted: DataFrame, company: DataFrame) -> DataFrame:
    """Monthly discount, amount and litres per company name over discounted card rows.

    ``discounted`` is in source units, as ``reports.discounted_rows`` gives it.
    Rows are summed per company id first, so the join sees one row per month
    and company; sales without a known company count under a NULL name.
    """
    per_id = (discounted.groupBy(month_start("created_at").alias("month"), "company_id")
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum("discount").alias("_discount"),
                   F.sum("amount").alias("_amount"), F.sum("litres").alias("_litres")))
    names = company.select(F.col("id").alias("_id"), "name")
    return (per_id.join(names, per_id["company_id"] == names["_id"], "left")
            .groupBy("month", "name")
            .agg(F.sum("_rows").alias("transactions"),
                 _zero_if_null(cents_to_units(F.sum("_discount"))).alias("total_discount"),
                 _zero_if_null(cents_to_units(F.sum("_amount"))).alias("total_amount"),
                 _zero_if_null(decimal_sum("_litres")).alias("total_litres")))


def company_fuel_monthly(company_fuel: DataFrame) -> DataFrame:
    """Monthly roll-up of the company fuel report per company name."""
    sums = [
        exact_resum(m, AMOUNT_SCALE if m.endswith("_amount") else LITRES_SCALE).alias(m)
        for m in COMPANY_FUEL_MEASURES
    ]
    return company_fuel.groupBy(month_start("date").alias("month"), "company_name").agg(*sums)


def lubricants_monthly(lubricants_cash: DataFrame, lubricants_card: DataFrame) -> DataFrame:
    """Monthly non-fuel sales from cash and card, each in its own units.

    The two reports are stacked with a source flag and grouped once by
    month, so no join is needed.
    """
    cash = lubricants_cash.select(
        month_start("created_at").alias("month"), F.lit(1).alias("_cash"),
        F.col("amount").alias("_cash_cents"), F.lit(0).alias("_card"),
        F.lit(None).cast(T.DoubleType()).alias("_card_amount"))
    card = lubricants_card.select(
        month_start("created_at").alias("month"), F.lit(0).alias("_cash"),
        F.lit(None).cast(T.LongType()).alias("_cash_cents"), F.lit(1).alias("_card"),
        F.col("amount").alias("_card_amount"))
    return (cash.unionByName(card).groupBy("month")
            .agg(F.sum("_cash").cast(T.LongType()).alias("cash_rows"),
                 F.coalesce(F.sum("_cash_cents"), F.lit(0).cast(T.LongType()))
                 .alias("cash_amount_cents"),
                 F.sum("_card").cast(T.LongType()).alias("card_rows"),
                 _zero_if_null(exact_resum("_card_amount", AMOUNT_SCALE)).alias("card_amount")))


def card_customer_spend(card_transaction: DataFrame, card_customer: DataFrame,
                        as_of: dt.date | str | None = None,
                        look_back_days: int = DEFAULT_LOOK_BACK_DAYS) -> DataFrame:
    """Spend, litres and discount per card holder over the look-back.

    Sums are taken per customer id first and joined to the card holders
    afterwards, so the join sees one row per customer.
    """
    as_of = as_date(as_of)
    per_customer = (card_transaction
                    .filter((F.col("deleted") == 0) & (F.col("debit_txn") == 1)
                            & F.col("customer_id").isNotNull()
                            & in_look_back(F.col("created_at"), as_of, look_back_days))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("transactions"),
                         cents_to_units(F.sum("amount")).alias("total_amount"),
                         decimal_sum("litres").alias("total_litres"),
                         cents_to_units(F.sum("discount")).alias("total_discount")))
    names = card_customer.select(F.col("id").alias("_id"), "first_name")
    joined = per_customer.join(names, per_customer["customer_id"] == names["_id"], "left")
    return joined.select("customer_id", "first_name", "transactions", "total_amount",
                         "total_litres", "total_discount")

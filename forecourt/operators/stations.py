"""Stations across all tables: names and ids, tank stock against litres sold, competitor prices, subtotals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import cents_to_units, contains_any_case, norm_key
from forecourt.operators.joins import left_join_spreading_nulls

#: Name and id column of the station in each table that has one; three tables have names only.
STATION_COLUMNS = {
    "card_transaction": ("service_station", "service_station_id"),
    "coupon_transaction": ("service_station_name", "service_station_id"),
    "cash_sale": ("service_station", "service_stationid"),
    "swipe_transaction": ("site", None),
    "site_stock": ("service_station", None),
    "price_comparisons": ("site", None),
}
LITRES = T.DecimalType(38, 6)


def fuel_kind(product: Column) -> Column:
    """``DIESEL`` or ``PETROL``, whichever the name contains in any case; NULL for names with both or neither."""
    diesel, petrol = (F.upper(product).contains(word) for word in ("DIESEL", "PETROL"))
    return F.when(diesel & ~petrol, "DIESEL").when(petrol & ~diesel, "PETROL")


def station_directory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per station name (upper case, no outer blanks): its id, and how it is written where.

    ``service_station_id`` is the id on most rows with the name, the smallest of equally
    frequent ones.  Rows are counted per spelling and id within each table
    first, so a busy station is a few rows from there on.
    """
    counted = []
    for name, (spelled, station_id) in STATION_COLUMNS.items():
        key = F.col(station_id).cast(T.LongType()) if station_id else F.lit(None).cast(T.LongType())
        counted.append(tables[name].groupBy(F.col(spelled).alias("spelled"), key.alias("id"))
                       .agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name)))
    names = reduce(DataFrame.unionByName, counted).withColumn("station_name", norm_key(F.col("spelled")))
    rows_of_id = F.sum("rows").over(Window.partitionBy("station_name", "id"))
    most = F.max(F.when(F.col("id").isNotNull(), F.struct("rows_of_id", (-F.col("id")).alias("least"))))
    return (names.where("station_name <> ''").withColumn("rows_of_id", rows_of_id).groupBy("station_name")
            .agg((-most["least"]).alias("service_station_id"), F.count_distinct("id").alias("ids"),
                 F.count_distinct("spelled").alias("spellings"),
                 F.count_distinct("source").cast(T.IntegerType()).alias("sources")))


def stock_vs_sales(closing_stock: DataFrame, fuel_sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Change of each station's stock of a fuel since the reading before, against the litres sold since then.

    ``unexplained_litres`` is below 0 where fuel is missing, and above 0 where it
    was delivered or misread.  Only dates before ``as_of`` count.  The litres sold between two readings are a difference
    of running totals over the days of a station and fuel, so sales are not joined to time spans.
    """
    stock = closing_stock.select("date", F.col("service_station").alias("station"), "product",
                                 F.col("closing_stock_litres").alias("stock"), F.lit(None).cast("double").alias("sold"))
    sales = fuel_sales.select(F.col("sale_date").alias("date"), F.col("site_name").alias("station"), "product",
                              F.lit(None).cast("double").alias("stock"), F.col("total_litres").alias("sold"))
    days = (stock.unionByName(sales).where(F.col("date") < F.lit(as_of))
            .select("date", norm_key(F.col("station")).alias("service_station"), fuel_kind(F.col("product")).alias("product"),
                    F.col("stock").cast(LITRES).alias("stock"), F.col("sold").cast(LITRES).alias("sold"))
            .where("service_station is not null and product is not null").groupBy("date", "service_station", "product")
            .agg(F.sum("stock").alias("stock"), F.coalesce(F.sum("sold"), F.lit(0)).alias("sold")))
    by_day = Window.partitionBy("service_station", "product").orderBy("date")
    readings = days.withColumn("sold", F.sum("sold").over(by_day)).where("stock is not null")
    before = {c: F.lag(c).over(by_day) for c in ("date", "stock", "sold")}
    change, sold = F.col("stock") - F.col("_stock"), F.col("sold") - F.col("_sold")
    return (readings.select("*", *[c.alias(f"_{name}") for name, c in before.items()]).where("_date is not null")
            .select("date", "service_station", "product", F.col("_date").alias("previous_date"),
                    F.col("stock").cast("double").alias("stock_litres"), change.cast("double").alias("stock_change"),
                    sold.cast("double").alias("sold_litres"), (change + sold).cast("double").alias("unexplained_litres")))


def sales_subtotals(fuel_sales: DataFrame) -> DataFrame:
    """Litres, amount and rows for every subset of channel, station, product and month, in one grouping.

    ``grouped_by`` names the columns of the subset, so the subtotal over a column (NULL there)
    differs from the sales that lack its value.
    """
    keys = ("channel", "service_station_id", "product", "month")
    sales = (fuel_sales.withColumn("month", F.trunc("sale_date", "month").cast("date"))
             .groupBy(*keys).agg(F.sum(F.col("total_litres").cast(LITRES)).alias("litres"),
                                 F.sum(F.col("total_amount").cast(T.DecimalType(38, 2))).alias("amount"),
                                 F.count(F.lit(1)).alias("n")))
    named = [F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]
    return sales.cube(*keys).agg(
        F.concat_ws(",", *named).alias("grouped_by"), F.sum("litres").cast("double").alias("total_litres"),
        F.sum("amount").cast("double").alias("total_amount"), F.sum("n").alias("report_rows")
    ).select("grouped_by", *keys, "total_litres", "total_amount", "report_rows")


def competitor_price_at_sale(card_transaction: DataFrame, coupon_transaction: DataFrame,
                             price_comparisons: DataFrame) -> DataFrame:
    """Every card and coupon fuel sale with the competitor price in force at its station on that day.

    That is the mean price of the latest day with prices for the fuel, up to the day of the sale and
    however old; NULL where there is none.  The price in force is worked out per station, fuel and
    day, on days with a sale or a price, and then looked up for each sale: a busy station is a few thousand days,
    not millions of rows.
    """
    card = card_transaction.where("deleted = 0 and debit_txn = 1").select(
        F.lit("CARD").alias("channel"), "id", "created_at", "product", F.col("service_station").alias("name"), "unit_price")
    coupon = coupon_transaction.where((F.col("deleted") == 0) & contains_any_case(F.col("response_description"), "success")).select(
        F.lit("COUPON").alias("channel"), "id", "created_at", "product", F.col("service_station_name").alias("name"), "unit_price")
    station = F.nullif(norm_key(F.col("name")), F.lit(""))
    sales = card.unionByName(coupon).select(
        "channel", "id", "created_at", fuel_kind(F.col("product")).alias("fuel"), cents_to_units("unit_price").alias("own_price"),
        station.alias("station"), F.to_date("created_at").alias("day")).where("fuel is not null")
    prices = (price_comparisons.where("competitor_price is not null")
              .select(norm_key(F.col("site")).alias("station"), fuel_kind(F.col("product")).alias("fuel"), F.col("date").alias("day"),
                      "competitor_price").groupBy("station", "fuel", "day")
              .agg((F.sum("competitor_price").cast("double") / F.count("competitor_price")).alias("price")))
    so_far = Window.partitionBy("station", "fuel").orderBy("day")
    in_force = (sales.select("station", "fuel", "day").distinct().withColumn("price", F.lit(None).cast("double"))
                .unionByName(prices).where("station is not null and fuel is not null")
                .groupBy("station", "fuel", "day").agg(F.max("price").alias("price"))
                .select("station", "fuel", "day", F.last(F.when(F.col("price").isNotNull(), F.struct(
                    F.col("day").alias("price_date"), F.col("price").alias("competitor_price"))), ignorenulls=True)
                    .over(so_far).alias("latest")))
    place = F.concat("fuel", F.date_format("day", "yyyy-MM-dd"), "station")
    known = in_force.where("latest is not null").select(place.alias("_place"), "latest.*")
    return (left_join_spreading_nulls(sales.withColumn("place", place), known, "place", "_place", ("channel", "id"))
            .select("channel", "id", "created_at", "fuel", "own_price", "price_date", "competitor_price"))

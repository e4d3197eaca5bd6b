"""Daily litres per station and fuel for the weeks ahead, with the same forecast tried on the weeks just past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import norm_key
from forecourt.operators.joins import broadcast_checked
from forecourt.operators.stations import LITRES, fuel_kind
from forecourt.session import shared_root

#: Days forecast, and days before them on which the same forecast is tried.
HORIZON = 14
#: Weight of a week against the week after it.
WEEK_WEIGHT = 0.94
#: Weeks that the weekday pattern of all stations counts for beside a station's own weekdays.
SHARED_WEEKS = 8.0
#: A station is taken to have been open for this many weeks at least.
LEAST_WEEKS = 4


def fuel_demand_forecast(fuel_sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Litres forecast and sold per date, station and fuel, ``HORIZON`` days either side of ``as_of``.

    A day's forecast is the station's mean for that weekday, recent weeks counting
    more, drawn towards its mean over all days times the weekday pattern of the
    fuel at all stations.  Days from ``as_of`` on are forecast from all sales
    before it, and have no ``actual_litres``; the days before are forecast from the sales before
    them all.  Missing litres count as none, and sales without a station name or with no or two fuels are left out.

    A station and fuel is one row of weekday sums after the first grouping, so
    the number of sales behind it plays no part in the steps that follow.
    """
    shared_root(fuel_sales.sparkSession)
    sales = (fuel_sales.where(F.col("sale_date") < F.lit(as_of))
             .select(F.datediff(F.lit(as_of), "sale_date").alias("ago"), norm_key(F.col("site_name")).alias("service_station"),
                     fuel_kind(F.col("product")).alias("product"), F.coalesce(F.col("total_litres").cast(LITRES), F.lit(0)).alias("litres"))
             .where("service_station is not null and product is not null"))

    def history(origin: int):
        """Weighted sums of the seven weekdays, and the weights' sum, for the sales before ``origin`` days ago."""
        before = F.col("ago") - origin - 1
        weighted = F.col("litres").cast("double") * F.pow(F.lit(WEEK_WEIGHT), F.floor(before / 7))
        sums = [F.coalesce(F.sum(F.when((before >= 0) & (before % 7 == day), weighted)), F.lit(0.0)) for day in range(7)]
        weeks = F.greatest(F.lit(LEAST_WEEKS), F.floor(F.max(before) / 7) + 1)
        return F.struct(F.array(*sums).alias("sums"), ((1 - F.pow(F.lit(WEEK_WEIGHT), weeks)) / (1 - WEEK_WEIGHT)).alias("weight"))

    sold = [F.coalesce(F.sum(F.when(F.col("ago") == HORIZON - i, F.col("litres"))), F.lit(0)).cast("double") for i in range(HORIZON)]
    stations = sales.groupBy("service_station", "product").agg(
        F.array(history(HORIZON), history(0)).alias("history"), F.array(*sold).alias("sold")).checkpoint()

    by_origin = stations.select("service_station", "product", "sold", F.posexplode("history").alias("origin", "past"))
    pattern = by_origin.groupBy(F.col("product").alias("_product"), F.col("origin").alias("_origin")).agg(
        F.array(*[F.sum(F.col("past.sums")[day] / F.col("past.weight")) for day in range(7)]).alias("pattern"))
    days = (by_origin.join(broadcast_checked(pattern), (F.col("product") == F.col("_product")) & (F.col("origin") == F.col("_origin")))
            .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1)))))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    weekday = 6 - F.col("ahead") % 7
    share = F.coalesce(F.try_divide(F.get("pattern", weekday), total(F.col("pattern"))), F.lit(1 / 7))
    usual = total(F.col("past.sums")) / F.col("past.weight") * share
    mean = (F.get("past.sums", weekday) + SHARED_WEEKS * usual) / (F.col("past.weight") + SHARED_WEEKS)
    return days.select(
        F.date_add(F.lit(as_of), F.col("ahead") + (F.col("origin") - 1) * HORIZON).alias("date"), "service_station", "product",
        F.greatest(F.round(mean, 6), F.lit(0.0)).alias("forecast_litres"),
        F.when(F.col("origin") == 0, F.get("sold", F.col("ahead"))).cast(T.DoubleType()).alias("actual_litres"))

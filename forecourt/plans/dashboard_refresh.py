"""Dashboard load: read the published reports and build every dashboard table.

The dashboard reads the saved CSV reports (typed, dates parsed), takes the
default date range from the channels, and computes the KPI row, the channel
stack, the daily trends and the company fuel trend.  The tables are written
as one published run for the dashboard to serve; the function returns one
summary row of what was built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forecourt.operators import dashboard
from forecourt.plans.extract import published_reports
from forecourt.plans.publish import publish, start_run
from forecourt.sources.report_csv import read_report_csv

_CHANNEL_REPORTS = {"Coupon": "coupon_sales", "Card": "card_sales", "Cash": "cash_sales",
                    "Swipe": "swipe_sales"}

#: The reports that the dashboard reads.
REPORTS = (*_CHANNEL_REPORTS.values(), "company_fuel_report")

SUMMARY_SCHEMA = T.StructType([
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("coupon_litres", T.DoubleType()),
    T.StructField("card_litres", T.DoubleType()),
    T.StructField("cash_litres", T.DoubleType()),
    T.StructField("swipe_litres", T.DoubleType()),
    T.StructField("total_litres", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("stacked_rows", T.LongType()),
    T.StructField("trend_days", T.LongType()),
    T.StructField("company_days", T.LongType()),
])


def load_channels(spark: SparkSession, report_paths: dict[str, str]) -> dict[str, DataFrame]:
    return {label: read_report_csv(spark, report_paths[stem], stem)
            for label, stem in _CHANNEL_REPORTS.items()}


def refresh(spark: SparkSession, extract_base: str, out_base: str, as_of: dt.date,
            start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Build the dashboard tables from the newest published extract.

    Without ``start``/``end`` the range is the default one: the earliest
    sale through ``as_of``.
    """
    paths = published_reports(spark, extract_base)
    # Each table below reads the channels again; keep the parsed rows.
    channels = {label: df.persist() for label, df in load_channels(spark, paths).items()}
    company = read_report_csv(spark, paths["company_fuel_report"], "company_fuel_report")
    bounds = dashboard.sales_date_bounds(channels, as_of).collect()[0]
    start = start or bounds["start_date"]
    end = end or bounds["end_date"]
    combined = dashboard.combine_channels(channels, start, end)
    tables = {
        "sales_kpis": dashboard.sales_kpis(channels, start, end),
        "combined_channels": combined,
        "daily_litres_by_channel": dashboard.daily_litres_by_channel(combined),
        "litres_by_channel": dashboard.litres_by_channel(combined),
        "sales_detail": dashboard.sales_detail(channels, start, end),
        "daily_litres": dashboard.daily_litres(dashboard.sales_detail(channels, start, end)),
        "company_usd_trend": dashboard.company_usd_trend(company, start, end),
    }
    run_id, folder = start_run(out_base)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    for df in channels.values():
        df.unpersist()
    publish(spark, out_base, run_id, {"start": start.isoformat(), "end": end.isoformat()})
    kpi = spark.read.parquet(f"{folder}/sales_kpis").collect()[0]

    def rows(name: str) -> int:
        return spark.read.parquet(f"{folder}/{name}").count()

    row = (start, end, kpi["coupon_litres"], kpi["card_litres"], kpi["cash_litres"],
           kpi["swipe_litres"], kpi["total_litres"], kpi["total_revenue"],
           rows("combined_channels"), rows("daily_litres"), rows("company_usd_trend"))
    return spark.createDataFrame([row], SUMMARY_SCHEMA)

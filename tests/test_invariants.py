"""Totals that must agree across tables, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.plans import jobs
from forecourt.sources.tables import read_table


def _total(df, col="total_litres"):
    return df.agg(F.sum(F.col(col).cast("decimal(38,6)"))).collect()[0][0]


def test_dashboard_litres_agree(spark, sf001):
    kpi = jobs.sales_kpis(spark, sf001).collect()[0]
    by_day_channel = _total(jobs.daily_litres_by_channel(spark, sf001))
    by_channel = _total(jobs.litres_by_channel(spark, sf001))
    by_day = _total(jobs.daily_litres(spark, sf001))
    assert by_day_channel == by_channel == by_day
    assert abs(float(by_day) - kpi["total_litres"]) < 1e-6
    channels = {r["channel"]: r["total_litres"] for r in jobs.litres_by_channel(spark, sf001).collect()}
    for label in ("Coupon", "Card", "Cash", "Swipe"):
        assert abs(channels.get(label, 0.0) - kpi[f"{label.lower()}_litres"]) < 1e-6


def test_counts_add_up_to_rows(spark, sf001):
    fraud = read_table(spark, sf001, "fraud_txn")
    rows = fraud.count()
    amounts = fraud.filter(F.col("transaction_amount").isNotNull()).count()
    hist = jobs.amount_histogram_by_class(spark, sf001)
    assert hist.agg(F.sum("count")).collect()[0][0] == amounts
    cm = jobs.confusion_matrix(spark, sf001)
    assert cm.agg(F.sum("count")).collect()[0][0] == rows
    dist = jobs.class_distribution(spark, sf001).collect()
    assert sum(r["count"] for r in dist) == rows
    assert abs(sum(r["percentage"] for r in dist) - 100.0) < 1e-9


def test_split_is_complete_and_disjoint(spark, sf001):
    split = jobs.stratified_split(spark, sf001)
    assembled = jobs.assemble_features(spark, sf001)
    assert split.count() == assembled.count() == split.select("txn_id").distinct().count()
    assert split.join(assembled, "txn_id", "left_anti").count() == 0

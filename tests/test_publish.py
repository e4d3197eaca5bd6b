"""Published tables replace the previous run for readers; the dashboard load agrees."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from forecourt.plans import extract, jobs
from forecourt.plans.dashboard_refresh import refresh
from forecourt.plans.publish import latest, write_published_table
from forecourt.schemas import SOURCE_SCHEMAS


def test_republish_replaces_for_readers_and_keeps_old_runs(spark, scratch):
    base = os.path.join(scratch, "table")
    first = write_published_table(spark, spark.range(5), base)
    run1 = latest(spark, base)["run_id"]
    second = write_published_table(spark, spark.range(7), base)
    run2 = latest(spark, base)["run_id"]
    assert run1 != run2 and first.count() == 5 and second.count() == 7
    assert spark.read.parquet(latest(spark, base)["folder"]).count() == 7
    assert os.path.isdir(os.path.join(base, "runs", run1))


def test_source_tables_keep_declared_types(spark, odd):
    tables = extract.load_sources(spark, odd)
    for name, df in tables.items():
        assert df.schema == SOURCE_SCHEMAS[name]
    card = tables["card_transaction"].schema
    assert card["amount"].dataType.simpleString() == "bigint"
    assert card["litres"].dataType.simpleString() == "decimal(18,6)"
    assert card["created_at"].dataType.simpleString() == "timestamp_ntz"


def test_dashboard_refresh_figures_agree(spark, odd, scratch):
    ex = os.path.join(scratch, "extract")
    extract.run_extract(spark, extract.load_sources(spark, odd), jobs.AS_OF, ex)
    row = refresh(spark, ex, os.path.join(scratch, "dash"), jobs.AS_OF).collect()[0]
    parts = row["coupon_litres"] + row["card_litres"] + row["cash_litres"] + row["swipe_litres"]
    assert abs(parts - row["total_litres"]) < 1e-6
    assert row["start_date"] <= row["end_date"] == jobs.AS_OF
    daily = spark.read.parquet(os.path.join(latest(spark, os.path.join(scratch, "dash"))["folder"],
                                            "daily_litres"))
    assert abs(daily.agg(F.sum("total_litres")).collect()[0][0] - row["total_litres"]) < 1e-6
    assert daily.count() == row["trend_days"]

"""The nightly extract: publish only complete runs, restart, CSV round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from forecourt.plans import extract, jobs
from forecourt.plans.publish import latest
from forecourt.sources.report_csv import read_report_csv, write_report_csv


def test_stopped_run_publishes_nothing(spark, sf0001, scratch):
    tables = extract.load_sources(spark, sf0001)
    base = os.path.join(scratch, "extract")
    with pytest.raises(extract.ExtractStopped):
        extract.run_extract(spark, tables, jobs.AS_OF, base, stop_after=3)
    assert latest(spark, base) is None
    first = {r["report"]: r["rows"] for r in
             extract.run_extract(spark, tables, jobs.AS_OF, base).collect()}
    published = latest(spark, base)
    with pytest.raises(extract.ExtractStopped):
        extract.run_extract(spark, tables, jobs.AS_OF, base, stop_after=6)
    assert latest(spark, base)["run_id"] == published["run_id"]
    again = {r["report"]: r["rows"] for r in
             extract.read_published_counts(spark, base).collect()}
    assert again == first and set(first) == set(extract.REPORT_STEMS)


def test_csv_keeps_blanks_and_parses_bad_dates_as_null(spark, scratch):
    schema = T.StructType([T.StructField("created_at", T.TimestampNTZType()),
                           T.StructField("product", T.StringType()),
                           T.StructField("amount", T.LongType())])
    ts = dt.datetime(2025, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([(ts, "  Grease, 500g ", 12), (None, 'Oil "5L"', None)], schema)
    path = os.path.join(scratch, "lubricants.csv")
    write_report_csv(df, path)
    back = read_report_csv(spark, path, "lubricants_cash_report")
    assert back.schema == schema
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.csv"), "w") as fh:
        fh.write("created_at,product,amount\nnot a date,OIL,5\n2025-02-03 04:05:06,OIL,6\n")
    rows = read_report_csv(spark, bad, "lubricants_cash_report").orderBy("amount").collect()
    assert rows[0]["created_at"] is None and rows[1]["created_at"] == dt.datetime(2025, 2, 3, 4, 5, 6)


def test_header_only_report_reads_as_typed_empty_table(spark, scratch):
    path = os.path.join(scratch, "swipe.csv")
    empty = spark.createDataFrame([], extract.report_schema("swipe_sales"))
    write_report_csv(empty, path)
    back = read_report_csv(spark, path, "swipe_sales")
    assert back.count() == 0 and back.schema == extract.report_schema("swipe_sales")


def test_timestamps_written_as_whole_seconds(spark, scratch):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 3, 4, 5, 678901),)],
                               "activation_date timestamp_ntz")
    path = os.path.join(scratch, "ts.csv")
    write_report_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert "2025-01-02 03:04:05\n" in text and "678" not in text


def test_multiset_comparison_counts_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (1, None)], "k int, v string")
    c = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert extract.compare_multisets(a, b) == (3, 3, True)
    assert extract.compare_multisets(a, c) == (3, 3, False)

"""Streaming reports: restart without loss or doubling; final state equals batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators import models, reports
from forecourt.operators.sql import reference_sql
from forecourt.plans import fraud_study, jobs
from forecourt.sources.tables import read_table
from forecourt.streaming import reports as stream_reports
from forecourt.streaming import scoring as stream_scoring
from tests.oracle import assert_same, duck


def _split_feed(spark, src_dir, table, feed_dir, order_col, parts=4):
    """Write a table as ``parts`` files in arrival order under ``feed_dir/<table>.parquet``."""
    df = read_table(spark, src_dir, table)
    folder = os.path.join(feed_dir, f"{table}.parquet")
    w = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(feed_dir, f"_chunk{p}")
        w.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    os.makedirs(folder)

    def release(i):
        src = paths[i]
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(folder, f"chunk{i:03d}-{f}"))
    return release


def _same(a, b):
    ka = sorted((tuple(r) for r in a.collect()), key=repr)
    kb = sorted((tuple(r) for r in b.collect()), key=repr)
    return ka == kb


@pytest.mark.parametrize("table,order_col,build,keys,batch", [
    ("card_transaction", "id", stream_reports.card_sales_stream,
     stream_reports.CARD_SALES_KEYS, reports.card_sales),
    ("coupon_transaction", "id", stream_reports.coupon_sales_stream,
     stream_reports.COUPON_SALES_KEYS, reports.coupon_sales),
])
def test_stream_restart_equals_batch(spark, odd, scratch, table, order_col, build, keys, batch):
    release = _split_feed(spark, odd, table, scratch, order_col)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(2):
        release(i)
    feed = stream_reports.read_feed(spark, scratch, table, max_files_per_trigger=1)
    stream_reports.keep_current(spark, build(feed, jobs.AS_OF), keys, out, ckpt)
    for i in range(2, 4):
        release(i)
    feed = stream_reports.read_feed(spark, scratch, table, max_files_per_trigger=1)
    got = stream_reports.keep_current(spark, build(feed, jobs.AS_OF), keys, out, ckpt)
    # A rerun with nothing new changes nothing.
    again = stream_reports.keep_current(spark, build(
        stream_reports.read_feed(spark, scratch, table), jobs.AS_OF), keys, out, ckpt)
    expected = batch(read_table(spark, odd, table), jobs.AS_OF)
    assert _same(got, expected.select(*got.columns))
    assert _same(again, got)
    epochs = len([d for d in os.listdir(out) if d.startswith("epoch=")])
    assert epochs >= 4


def test_swipe_stream_with_repeated_rows(spark, odd, scratch):
    release = _split_feed(spark, odd, "swipe_transaction", scratch, "created_at", parts=3)
    for i in range(3):
        release(i)
    feed = stream_reports.read_feed(spark, scratch, "swipe_transaction", max_files_per_trigger=1)
    got = stream_reports.keep_current(spark, stream_reports.swipe_sales_stream(feed, jobs.AS_OF),
                                      stream_reports.SWIPE_SALES_KEYS,
                                      os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    expected = reports.swipe_sales(read_table(spark, odd, "swipe_transaction"), jobs.AS_OF)
    assert _same(got, expected)


@pytest.mark.parametrize("name", ["streaming_card_sales", "streaming_coupon_sales",
                                  "streaming_swipe_sales", "streaming_station_hourly_litres"])
def test_streaming_jobs_match_reference(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), reference_sql(name, jobs.AS_OF))


def test_streaming_scoring_equals_batch_scoring(spark, sf001, scratch):
    study = jobs._study(spark, sf001)
    folder = os.path.join(scratch, "bundle")
    fraud_study.save_bundle(study, folder)
    model, codes = fraud_study.load_bundle(spark, folder)
    release = _split_feed(spark, sf001, "fraud_txn", scratch, "txn_id", parts=2)
    out, ckpt = os.path.join(scratch, "scores"), os.path.join(scratch, "ckpt")
    release(0)
    feed = stream_reports.read_feed(spark, scratch, "fraud_txn")
    stream_scoring.run_scoring(spark, feed, model, codes, out, ckpt)
    release(1)
    feed = stream_reports.read_feed(spark, scratch, "fraud_txn")
    got = stream_scoring.run_scoring(spark, feed, model, codes, out, ckpt)
    batch = models.score(model, study.split_rows)
    assert got.count() == batch.count() == got.select("txn_id").distinct().count()
    j = got.alias("g").join(batch.alias("b"), "txn_id")
    assert j.filter(F.abs(F.col("g.prob_fraud") - F.col("b.prob_fraud")) > 1e-12).count() == 0
    assert j.filter(F.col("g.prediction") != F.col("b.prediction")).count() == 0


def test_compaction_keeps_the_current_report(spark, odd, scratch):
    release = _split_feed(spark, odd, "card_transaction", scratch, "id", parts=6)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(6):
        release(i)
        feed = stream_reports.read_feed(spark, scratch, "card_transaction", max_files_per_trigger=1)
        got = stream_reports.keep_current(spark, stream_reports.card_sales_stream(feed, jobs.AS_OF),
                                          stream_reports.CARD_SALES_KEYS, out, ckpt,
                                          compact_every=2)
    assert len(os.listdir(os.path.join(out, stream_reports.SNAPSHOTS))) >= 2
    expected = reports.card_sales(read_table(spark, odd, "card_transaction"), jobs.AS_OF)
    assert _same(got, expected.select(*got.columns))

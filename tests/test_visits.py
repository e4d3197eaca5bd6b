"""Station visits from the card feed: order of arrival does not matter, and late sales join visits."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from forecourt.operators.sql import reference_sql
from forecourt.plans import jobs
from forecourt.schemas import SOURCE_SCHEMAS
from forecourt.streaming import reports as stream_reports
from forecourt.streaming import visits
from tests.oracle import assert_same, duck

START = dt.datetime(2025, 5, 1, 23, 10)


def sale(minute, pan="1", station=7, **changed):
    row = {"created_at": START + dt.timedelta(minutes=minute), "pan": pan, "service_station_id": station, "deleted": 0,
           "debit_txn": 1, "litres": 10, "amount": 250, **changed}
    return tuple(row.get(f.name) for f in SOURCE_SCHEMAS["card_transaction"])


def arrive(spark, folder, rows, name):
    path = os.path.join(folder, "card_transaction.parquet")
    os.makedirs(path, exist_ok=True)
    part = os.path.join(folder, f"written-{name}")
    spark.createDataFrame(rows, SOURCE_SCHEMAS["card_transaction"]).coalesce(1).write.parquet(part)
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.link(os.path.join(part, f), os.path.join(path, f"{name}-{f}"))


def current(spark, folder):
    slots = visits.visit_slots(stream_reports.read_feed(spark, folder, "card_transaction", max_files_per_trigger=1))
    kept = stream_reports.keep_current(spark, slots, visits.SLOT_KEYS, os.path.join(folder, "out"), os.path.join(folder, "ckpt"))
    return sorted((r["pan"], r["service_station_id"] or 0, (r["visit_start"] - START).total_seconds() / 60,
                   (r["visit_end"] - START).total_seconds() / 60, r["transactions"], r["litres"], r["amount"])
                  for r in visits.join_visits(kept).collect())


def decimal_rows(rows):
    from decimal import Decimal
    at = SOURCE_SCHEMAS["card_transaction"].fieldNames().index("litres")
    return [(*r[:at], Decimal(r[at]), *r[at + 1:]) for r in rows]


def test_a_late_sale_joins_two_visits_after_a_restart(spark, scratch):
    arrive(spark, scratch, decimal_rows([sale(0), sale(60), sale(60, station=None), sale(0, pan="1 "), sale(5, deleted=1),
                                         sale(6, pan=None), sale(7, debit_txn=0)]), "a")
    assert current(spark, scratch) == [("1", 0, 60, 60, 1, 10, 2.5), ("1", 7, 0, 0, 1, 10, 2.5), ("1", 7, 60, 60, 1, 10, 2.5),
                                       ("1 ", 7, 0, 0, 1, 10, 2.5)]
    arrive(spark, scratch, decimal_rows([sale(30), sale(91)]), "b")
    expected = [("1", 0, 60, 60, 1, 10, 2.5), ("1", 7, 0, 60, 3, 30, 7.5), ("1", 7, 91, 91, 1, 10, 2.5), ("1 ", 7, 0, 0, 1, 10, 2.5)]
    assert current(spark, scratch) == expected
    assert current(spark, scratch) == expected


def test_equals_a_plain_loop(spark):
    pick = random.Random(5)
    minutes = [pick.randrange(6000) for _ in range(400)]
    rows = decimal_rows([sale(m, pan=str(m % 3)) for m in minutes])
    expected = []
    for pan in "012":
        times = sorted(m for m in minutes if str(m % 3) == pan)
        for i, m in enumerate(times):
            if i and m - times[i - 1] <= 30:
                expected[-1][2:] = [m, expected[-1][3] + 1]
            else:
                expected.append([pan, m, m, 1])
    table = spark.createDataFrame(rows, SOURCE_SCHEMAS["card_transaction"])
    got = [[r["pan"], (r["visit_start"] - START).total_seconds() / 60, (r["visit_end"] - START).total_seconds() / 60, r["transactions"]]
           for r in visits.join_visits(visits.visit_slots(table)).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same(jobs.streaming_card_visits(spark, data_dir), duck(data_dir), reference_sql("streaming_card_visits", jobs.AS_OF))

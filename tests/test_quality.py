"""Double postings and late arrivals against reference SQL and small built rows."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from forecourt.operators import quality
from forecourt.operators.sql import reference_sql
from forecourt.plans import jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["suspected_double_postings", "late_arrivals"])
def test_matches_reference(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir),
                reference_sql(name, jobs.AS_OF))


def test_double_posting_across_an_hour_boundary(spark):
    t0 = dt.datetime(2025, 1, 1, 9, 59, 30)
    ten = Decimal("10")
    # Made-up masked card numbers for the test.
    rows = [
        (1, t0, 7, "TEST-1", "USD DIESEL", 1000, ten),
        (2, t0 + dt.timedelta(seconds=60), 7, "TEST-1", "USD DIESEL", 1000, ten),
        (3, t0 + dt.timedelta(seconds=400), 7, "TEST-1", "USD DIESEL", 1000, ten),
        (4, t0 + dt.timedelta(seconds=5), 7, None, "USD DIESEL", 1000, ten),
        (5, t0 + dt.timedelta(seconds=9), 7, None, "USD DIESEL", 1000, ten),
        (6, t0, 8, "TEST-1", "USD DIESEL", 1000, ten),
    ]
    schema = ("id bigint, created_at timestamp_ntz, service_station_id bigint, pan string, "
              "product string, amount bigint, litres decimal(18,6)")
    got = {r["id"]: r for r in quality.suspected_double_postings(
        spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {2, 5}
    assert got[2]["original_id"] == 1 and got[2]["seconds_after"] == 60.0
    assert got[5]["original_id"] == 4


def test_late_arrivals_across_groups_of_blocks(spark):
    chance = random.Random(3)
    days = [dt.datetime(2025, 1, 1 + chance.randrange(max(1, i // 4), i // 2 + 2), 12) for i in range(50)]
    df = spark.createDataFrame(list(enumerate(days)), "id bigint, created_at timestamp_ntz")
    want = collections.defaultdict(lambda: [0, 0, 0])
    for i, day in enumerate(days):
        late = max(0, (max(days[:i], default=day) - day).days)
        row = want[day.date()]
        row[:] = row[0] + 1, row[1] + (late > 0), max(row[2], late)
    got = quality.late_arrivals(df, block_size=2, group_size=3).collect()
    assert {r["sale_day"]: [r["rows"], r["late_rows"], r["max_days_late"]] for r in got} == want


def test_late_arrivals_across_blocks(spark):
    day = dt.datetime(2025, 1, 10, 12)
    rows = [(1, day), (2, day + dt.timedelta(days=3)), (3, day), (4, day + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz")
    got = {r["sale_day"]: r for r in quality.late_arrivals(df, block_size=2).collect()}
    assert got[dt.date(2025, 1, 10)]["late_rows"] == 1
    assert got[dt.date(2025, 1, 10)]["max_days_late"] == 3
    assert got[dt.date(2025, 1, 11)]["late_rows"] == 1
    assert got[dt.date(2025, 1, 13)]["late_rows"] == 0

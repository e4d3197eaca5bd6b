"""Changes between two extracts: small made-up versions of reports, and the law on whole extracts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.plans import extract, extract_changes, jobs
from forecourt.plans.extract import published_reports
from forecourt.schemas import REPORT_DATE_COLUMNS
from forecourt.sources.report_csv import read_report_csv

MON, TUE = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def counts(before, after, key=()):
    changes = extract_changes.report_changes(before, after, "date", key).cache()
    return changes, {r["date"]: tuple(r)[1:] for r in extract_changes.count_changes(after, changes, "date").collect()}


def test_rows_are_matched_by_key(spark):
    schema = "date date, site string, litres double"
    before = spark.createDataFrame([(MON, "a", 1.0), (MON, None, 2.0), (MON, "gone", 3.0), (MON, "rounded", 0.1 + 0.2),
                                    (TUE, "empty", None), (TUE, "filled", None)], schema)
    after = spark.createDataFrame([(MON, "a", 1.0), (MON, None, 2.5), (MON, "rounded", 0.3), (TUE, "empty", None),
                                   (TUE, "filled", 0.0), (TUE, "new", 1.0)], schema)
    changes, found = counts(before, after, ("date", "site"))
    assert found == {MON: (0, 1, 1, 2), TUE: (1, 0, 1, 1)}
    corrected = changes.where("change = 'changed' and after.site is null").first()
    assert (corrected["before"]["litres"], corrected["after"]["litres"]) == (2.0, 2.5)


def test_repeated_keys_are_matched_one_to_one(spark):
    schema = "date date, site string, litres double"
    before = spark.createDataFrame([(MON, "a", 1.0), (MON, "a", 1.0), (MON, "a", 2.0)], schema)
    after = spark.createDataFrame([(MON, "a", 1.0), (MON, "a", 5.0), (MON, "a", 6.0), (MON, "a", 6.0)], schema)
    assert counts(before, after, ("date", "site"))[1] == {MON: (1, 0, 2, 1)}


def test_without_a_key_repeats_are_counted(spark):
    schema = "date timestamp_ntz, product string"
    at = dt.datetime(2025, 3, 3, 12)
    before = spark.createDataFrame([(at, "oil")] * 3 + [(at, None)] * 2 + [(at, "grease")], schema)
    after = spark.createDataFrame([(at, "oil")] * 5 + [(at, None)], schema)
    assert counts(before, after)[1] == {MON: (2, 2, 0, 4)}
    assert counts(before.limit(0), after.limit(0))[1] == {}


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_whole_extracts(spark, request, scratch, data):
    tables = extract.load_sources(spark, request.getfixturevalue(data))
    base = os.path.join(scratch, "changes")
    found = extract_changes.extract_changes(spark, tables, jobs.AS_OF, base).collect()
    assert len({(r["report"], r["date"]) for r in found}) == len(found)
    later = published_reports(spark, f"{base}/extracts")
    for stem, path in later.items():
        rows = read_report_csv(spark, path, stem)
        per_day = dict(map(tuple, rows.groupBy(F.to_date(REPORT_DATE_COLUMNS[stem])).count().collect()))
        ours = {r["date"]: r["added"] + r["changed"] + r["unchanged"] for r in found if r["report"] == stem}
        assert {day: n for day, n in ours.items() if n} == per_day
        assert all(min(r["added"], r["removed"], r["changed"], r["unchanged"]) >= 0 for r in found)
    sales = {}
    for day in (jobs.AS_OF - dt.timedelta(days=1), jobs.AS_OF):
        built = extract.build_reports(extract_changes.entered_by(tables, day), day)["lubricants_cash_report"]
        sales[day] = Counter((r["created_at"].replace(microsecond=0), r["product"], r["amount"]) for r in built.collect())
    before, after = sales.values()
    cash = [r for r in found if r["report"] == "lubricants_cash_report"]
    assert sum(r["added"] for r in cash) == sum((after - before).values())
    assert sum(r["removed"] for r in cash) == sum((before - after).values())

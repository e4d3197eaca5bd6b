"""Station tables, subtotals and the lasting sales table: against reference SQL, and their laws on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from forecourt.operators import stations
from forecourt.operators.sql import reference_sql
from forecourt.plans import jobs, sales_history
from forecourt.plans.publish import start_run
from tests.oracle import assert_same, duck

DAY = dt.date(2025, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["station_directory", "stock_vs_sales", "sales_subtotals", "competitor_price_at_sale", "sales_history"])
def test_matches_reference(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), reference_sql(name, jobs.AS_OF))


def test_stock_with_gaps_several_readings_and_no_sales(spark):
    stock = spark.createDataFrame([
        (day(0), " a ", "Diesel", 100.0), (day(0), "A", "USD DIESEL", 50.5), (day(4), "A", "diesel", 120.25), (day(5), "A", "Diesel", None),
        (day(6), "A", "Diesel", 20.0), (day(1), "A", "Petrol", 7.0), (day(2), "A", "Petrol/Diesel", 9.0), (day(3), None, "Diesel", 9.0),
        (day(9), "A", "Diesel", 1.0)], "date date, service_station string, product string, closing_stock_litres double")
    sales = spark.createDataFrame([
        (day(0), "A", "Diesel", 1000.0), (day(2), "a", "DIESEL LITRES", 10.1), (day(4), "A ", "Diesel", 20.2), (day(4), "A", "Oil", 5.0)],
        "sale_date date, site_name string, product string, total_litres double")
    got = sorted(map(tuple, stations.stock_vs_sales(stock, sales, day(9)).collect()))
    assert got == [(day(4), "A", "DIESEL", day(0), 120.25, -30.25, 30.3, 0.05), (day(6), "A", "DIESEL", day(4), 20.0, -100.25, 0.0, -100.25)]


def test_station_id_ties_and_missing_ids(spark):
    def rows(name, station_id, *values):
        return spark.createDataFrame(values, f"{name} string" + (f", {station_id} long" if station_id else ""))

    tables = {t: rows(*columns, *([(None, 1)] if columns[1] else [(" lone",)])) for t, columns in stations.STATION_COLUMNS.items()}
    tables["card_transaction"] = rows("service_station", "service_station_id", ("North", 9), ("north ", 9), ("NORTH", None), ("", 3), ("  ", 3))
    tables["cash_sale"] = rows("service_station", "service_stationid", ("North", 4), ("North", 4), ("North", 5), ("Bare", None))
    got = sorted(map(tuple, stations.station_directory(tables).collect()))
    assert got == [("BARE", None, 0, 1, 1), ("LONE", None, 0, 1, 3), ("NORTH", 4, 3, 3, 2)]


def test_history_replaces_whole_days_and_survives_a_stop(spark, scratch):
    schema = "sale_date date, product string"

    def run(first, last, tag, parts=50):
        sales = spark.createDataFrame([(day(n), tag) for n in range(first, last) for _ in range(2)], schema)
        sales_history.replace_days(spark, scratch, sales, day(first), parts)
        return sales.schema

    def table():
        return sorted(map(tuple, sales_history.read_history(spark, scratch, kind).collect()))

    kind = run(0, 10, "a")
    run(6, 16, "b")
    want = [(day(n), "a" if n < 6 else "b") for n in range(16) for _ in range(2)]
    assert table() == want
    # A run that was stopped has written rows, but no marker.
    _, folder = start_run(scratch)
    spark.createDataFrame([(day(7), "stopped")], schema).write.parquet(f"{folder}/new")
    assert table() == want
    run(6, 16, "b")
    assert table() == want
    run(12, 20, "c", parts=2)  # writes the older days together
    run(15, 21, "d")
    assert table() == [(day(n), "a" if n < 6 else "b" if n < 12 else "c" if n < 15 else "d") for n in range(21) for _ in range(2)]

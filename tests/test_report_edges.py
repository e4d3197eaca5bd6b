"""Hand-written edge cases of the reports, dashboard and sources (all rows made up here)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions import rounded_ratio
from forecourt.operators import dashboard, reports
from forecourt.schemas import SOURCE_SCHEMAS
from forecourt.sources.jdbc import jdbc_options

AS_OF = dt.date(2025, 5, 31)
MID = dt.datetime(2025, 5, 31)


def _df(spark, table, rows):
    schema = SOURCE_SCHEMAS[table]
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def _coupon(ts, **kw):
    base = dict(id=1, created_at=ts, service_station_id=1, service_station_name="A",
                product="PETROL", litres=Decimal("10"), amount=1500, unit_price=150, deleted=0,
                response_description="Success")
    base.update(kw)
    return base


def test_window_edges_for_coupon_and_cash(spark):
    times = [MID, MID + dt.timedelta(seconds=1), MID + dt.timedelta(days=1),
             dt.datetime(2024, 8, 4), dt.datetime(2024, 8, 3, 23, 59, 59)]
    coupons = _df(spark, "coupon_transaction", [_coupon(t, id=i) for i, t in enumerate(times)])
    days = {r["sale_date"] for r in reports.coupon_sales(coupons, AS_OF).collect()}
    assert days == {dt.date(2025, 5, 31), dt.date(2024, 8, 4)}
    cash = _df(spark, "cash_sale", [dict(transacted_at=t, created_at=t, service_stationid=1,
                                         service_station="A", product="PETROL",
                                         litres=Decimal("1"), amount=150) for t in times])
    days = {r["sale_date"] for r in reports.cash_sales(cash, AS_OF).collect()}
    assert days == {dt.date(2025, 5, 31), dt.date(2025, 6, 1), dt.date(2024, 8, 4)}


def test_text_tests_over_match_as_the_sources_do(spark):
    coupons = _df(spark, "coupon_transaction", [
        _coupon(MID, response_description="Unsuccessful - coupon already used"),
        _coupon(MID, response_description="Declined", service_station_name="B"),
        _coupon(MID, response_description=None, service_station_name="C")])
    assert [r["service_station_name"] for r in reports.coupon_sales(coupons, AS_OF).collect()] == ["A"]
    swipes = _df(spark, "swipe_transaction", [
        dict(created_at=MID, site="S", product="DIESEL", litres=100, amount=9000, type=t)
        for t in ("swipe", "USD SWIPE", "POS SWIPE REVERSAL", None)])
    got = reports.swipe_sales(swipes, AS_OF).collect()
    assert len(got) == 1 and got[0]["total_litres"] == 2.0
    cash = _df(spark, "cash_sale", [dict(transacted_at=MID, created_at=MID, product=p, amount=1,
                                         litres=Decimal("0"))
                                    for p in ("Diesel additive", "BATTERY", "Petrol", "DIESEL", None)])
    assert sorted(r["product"] for r in reports.lubricants_cash(cash, AS_OF).collect()) == \
        ["Diesel additive", "Petrol"]


def test_expiry_is_strict_and_month_end_clamped(spark):
    coupons = spark.createDataFrame(
        [("C1", 1, dt.datetime(2025, 2, 28), "ACTIVE"),
         ("C2", 1, dt.datetime(2025, 2, 27, 23, 59, 59), "INACTIVE"),
         ("C3", 1, dt.datetime(2025, 1, 1), "DEACTIVATED"),
         ("C4", 9, dt.datetime(2025, 1, 1), "Active"),
         ("C5", 1, None, "ACTIVE")], SOURCE_SCHEMAS["coupon"])
    booklets = spark.createDataFrame([(1, "BKL-1", 5)], SOURCE_SCHEMAS["coupon_booklet"])
    company = spark.createDataFrame([(5, "Company 5")], SOURCE_SCHEMAS["company"])
    got = [r["barcode"] for r in reports.expired_coupons(coupons, booklets, company, AS_OF).collect()]
    assert got == ["C2"]


def test_discount_text_test(spark):
    rows = [dict(id=i, created_at=MID, tid="T1", discount_litre=d, litres=Decimal("1"),
                 amount=100, discount=5, unit_price=100, company_id=99, customer_id=None)
            for i, d in enumerate([Decimal("0.00"), Decimal("5.00"), Decimal("10.00"), None,
                                   Decimal("2.50")])]
    card = _df(spark, "card_transaction", rows)
    company = spark.createDataFrame([(1, "X")], SOURCE_SCHEMAS["company"])
    customer = spark.createDataFrame([(1, "Y")], SOURCE_SCHEMAS["card_customer"])
    got = reports.discounted_transactions(card, company, customer, AS_OF).collect()
    assert sorted(r["discount_litre"] for r in got) == [0.025, 0.05]
    assert all(r["name"] is None and r["first_name"] is None for r in got)
    numeric = reports.discounted_transactions(card, company, customer, AS_OF, numeric_test=True)
    assert numeric.count() == 3


def test_zero_litres_give_null_price_and_ties_round_away(spark):
    cash = _df(spark, "cash_sale", [
        dict(transacted_at=MID, service_stationid=1, product="ENGINE OIL", litres=Decimal("0"),
             amount=500),
        dict(transacted_at=MID, service_stationid=2, product="PETROL", litres=Decimal("2"),
             amount=201)])
    got = {r["site_id"]: r["avg_price"] for r in reports.cash_sales(cash, AS_OF).collect()}
    assert got[1] is None and got[2] == 100.5
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0)],
                               "a bigint, l bigint")
    vals = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("l"), places=2)).collect()]
    assert vals == [1.01, -1.01, 0.33, 0.67, None]


def test_company_fuel_buckets(spark):
    base = dict(created_at=MID, debit_txn=1, transaction_type="sale  ", litres=Decimal("1"),
                amount=100)
    rows = [dict(base, id=1, company_id=1, product="USD DIESEL LITRES"),
            dict(base, id=2, company_id=1, product="GRANITESIDE DIESEL USD"),
            dict(base, id=3, company_id=2, product="ENGINE OIL"),
            dict(base, id=4, company_id=3, product="usd petrol"),
            dict(base, id=5, company_id=77, product="USD PETROL")]
    card = _df(spark, "card_transaction", rows)
    company = spark.createDataFrame([(1, "Fleet A"), (2, "Oil Only"), (3, "Fleet A"),
                                     (4, "No Sales")], SOURCE_SCHEMAS["company"])
    got = {r["company_name"]: r for r in reports.company_fuel(company, card, AS_OF).collect()}
    assert set(got) == {"Fleet A", "Oil Only"}
    a = got["Fleet A"]
    assert a["diesel_usd_amount"] == 2.0 and a["diesel_litres_amount"] == 1.0
    assert a["petrol_usd_amount"] == 1.0 and a["petrol_litres_litres"] == 0.0
    assert all(got["Oil Only"][c] == 0.0 for c in got["Oil Only"].asDict() if c.endswith(("_amount", "_litres")))


def test_empty_channels_and_mixed_site_ids(spark):
    empty = {k: spark.createDataFrame([], reports_schema(k)) for k in dashboard.CHANNEL_LABELS}
    bounds = dashboard.sales_date_bounds(empty, AS_OF).collect()[0]
    assert bounds["start_date"] == AS_OF
    kpi = dashboard.sales_kpis(empty, AS_OF, AS_OF).collect()[0]
    assert kpi["coupon_litres"] == 0.0 and kpi["total_revenue"] == 0.0
    cash = spark.createDataFrame([(AS_OF, 139, "Site", "PETROL", 1.0, 1.5, 150.0)],
                                 reports_schema("Cash"))
    swipe = spark.createDataFrame([(AS_OF, "HETA", "HETA", "DIESEL", 1.0, 90.0, 90.0)],
                                  reports_schema("Swipe"))
    channels = dict(empty, Cash=cash, Swipe=swipe)
    ids = sorted(r["site_id"] for r in dashboard.combine_channels(channels, AS_OF, AS_OF).collect())
    assert ids == ["139", "HETA"]
    kpi = dashboard.sales_kpis(channels, AS_OF, AS_OF).collect()[0]
    assert kpi["coupon_litres"] == 0.0 and kpi["cash_litres"] == 1.0 and kpi["total_litres"] == 2.0
    conformed = {r["channel"]: r["service_station_id"] for r in dashboard.fuel_sales(channels).collect()}
    assert conformed == {"CASH": "139", "SWIPE": "HETA"}


def reports_schema(label):
    from forecourt.schemas import REPORT_SCHEMAS
    return REPORT_SCHEMAS[{"Coupon": "coupon_sales", "Card": "card_sales", "Cash": "cash_sales",
                           "Swipe": "swipe_sales"}[label]]


def test_jdbc_split_options():
    # The host, user and password are made up for the test; nothing connects.
    opts = jdbc_options("jdbc:postgresql://db.example/fuel", "public.cash_sale", user="u",
                        password="made-up-for-test", partition_column="transacted_at",
                        lower_bound="2020-01-01", upper_bound="2027-01-01", num_partitions=64)
    assert opts["partitionColumn"] == "transacted_at" and opts["numPartitions"] == "64"
    assert opts["preferTimestampNTZ"] == "true"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="id")


def test_null_keys_spread_over_join_partitions(spark):
    from forecourt.operators.joins import left_join_spreading_nulls

    left = spark.range(4000).select(F.col("id"),
                                    F.when(F.col("id") % 3 == 0, F.col("id") % 7).alias("k"))
    right = spark.createDataFrame([(i, f"name {i}") for i in range(5)], "rk bigint, name string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Keep the shuffle's partitions as they are, to see where rows land.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = left_join_spreading_nulls(left, right, "k", "rk", ["id"])
        plain = left.join(right, left["k"] == right["rk"], "left")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
        parts = (got.filter(F.col("k").isNull()).select(F.spark_partition_id().alias("p"))
                 .distinct().count())
        assert parts > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old_coalesce)


def test_top_stations_keep_ties_across_buckets(spark):
    from forecourt.operators.rollups import top_stations_by_litres

    rows = [("CARD", f"S{i}", float(100 - i // 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "channel string, service_station_id string, total_litres double")
    got = {(r["service_station_id"], r["rank"])
           for r in top_stations_by_litres(df, top=10, buckets=4).collect()}
    expected = {(f"S{i}", 1 + 3 * (i // 3)) for i in range(60) if 1 + 3 * (i // 3) <= 10}
    assert got == expected

"""The eleven reports against their reference SQL, on two data sets."""

from __future__ import annotations

import pytest

from forecourt.operators.sql import reference_sql
from forecourt.plans import jobs
from tests.oracle import assert_same, duck

REPORTS = [
    "coupon_sales", "card_sales", "cash_sales", "swipe_sales", "closing_stock",
    "price_history", "discounted_transactions", "expired_coupons", "lubricants_cash",
    "lubricants_card", "company_fuel",
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql(name, jobs.AS_OF))


@pytest.mark.parametrize("name", ["coupon_sales", "lubricants_card", "expired_coupons"])
def test_reports_do_not_depend_on_session_time_zone(spark, sf001, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(jobs, name)(spark, sf001)
        assert_same(df, duck(sf001), reference_sql(name, jobs.AS_OF))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

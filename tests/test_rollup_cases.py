"""Roll-ups on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from forecourt.operators import rollups


def test_growth_needs_the_year_before(spark):
    yoy = spark.createDataFrame(
        [(2021, "DIESEL", 100.0, 0.0), (2022, "DIESEL", 150.0, 10.0), (2024, "DIESEL", 300.0, 20.0),
         (2025, "DIESEL", None, 15.0), (2022, "PETROL", 80.0, 8.0)],
        "year int, product string, total_litres double, total_amount double")
    got = {(r["year"], r["product"]): (r["litres_growth_pct"], r["amount_growth_pct"])
           for r in rollups.fuel_sales_yoy_growth(yoy).collect()}
    assert got == {(2021, "DIESEL"): (None, None), (2022, "DIESEL"): (50.0, None),
                   (2024, "DIESEL"): (None, None), (2025, "DIESEL"): (None, -25.0),
                   (2022, "PETROL"): (None, None)}


def test_discounts_merge_companies_of_one_name(spark):
    may, june = dt.datetime(2025, 5, 31, 23, 59), dt.datetime(2025, 6, 1)
    rows = spark.createDataFrame(
        [(may, 1, 150, 10_000, Decimal("10.5")), (may, 2, 50, 2_000, Decimal("1.25")),
         (june, 1, None, 100, None), (june, 9, 5, 200, Decimal("2")), (june, None, 5, 300, Decimal("3"))],
        "created_at timestamp_ntz, company_id long, discount long, amount long, litres decimal(18,6)")
    companies = spark.createDataFrame([(1, "Acme"), (2, "Acme"), (3, "Idle")], "id long, name string")
    got = {tuple(r) for r in rollups.discount_by_company_month(rows, companies).collect()}
    assert got == {(dt.date(2025, 5, 1), "Acme", 2, 2.0, 120.0, 11.75),
                   (dt.date(2025, 6, 1), "Acme", 1, 0.0, 1.0, 0.0),
                   (dt.date(2025, 6, 1), None, 2, 0.1, 5.0, 5.0)}

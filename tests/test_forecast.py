"""The demand forecast: against a plain loop, and its laws."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from forecourt.operators import forecast
from forecourt.operators.forecast import HORIZON, LEAST_WEEKS, SHARED_WEEKS, WEEK_WEIGHT
from forecourt.operators.sql import reference_sql
from forecourt.plans import jobs
from tests.oracle import duck

AS_OF = dt.date(2025, 3, 1)
SCHEMA = "sale_date date, site_name string, product string, total_litres double"


def ago(days):
    return AS_OF - dt.timedelta(days=days)


def by_loop(sales):
    """Forecast and actual litres per date, station and fuel, sale by sale."""
    kept = [(day, name.strip().upper(), "DIESEL" if "diesel" in product.lower() else "PETROL", litres or 0.0)
            for day, name, product, litres in sales
            if name is not None and product and ("diesel" in product.lower()) != ("petrol" in product.lower()) and day < AS_OF]
    stations, found = {(s, p) for _, s, p, _ in kept}, {}
    for origin in (ago(HORIZON), AS_OF):
        sums, weight = {}, {}
        for key in stations:
            past = [((origin - day).days - 1, litres) for day, *place, litres in kept if tuple(place) == key and day < origin]
            weeks = max([LEAST_WEEKS, *[days // 7 + 1 for days, _ in past]])
            weight[key], sums[key] = sum(WEEK_WEIGHT ** w for w in range(weeks)), [0.0] * 7
            for days, litres in past:
                sums[key][days % 7] += litres * WEEK_WEIGHT ** (days // 7)
        for key in stations:
            pattern = [sum(sums[k][d] / weight[k] for k in stations if k[1] == key[1]) for d in range(7)]
            for ahead in range(HORIZON):
                day, weekday = origin + dt.timedelta(days=ahead), 6 - ahead % 7
                share = pattern[weekday] / sum(pattern) if sum(pattern) else 1 / 7
                mean = (sums[key][weekday] + SHARED_WEEKS * sum(sums[key]) / weight[key] * share) / (weight[key] + SHARED_WEEKS)
                sold = sum(litres for d, *place, litres in kept if (d, *place) == (day, *key)) if day < AS_OF else None
                found[(day, *key)] = (max(mean, 0.0), sold)
    return found


def forecasts(spark, sales):
    rows = forecast.fuel_demand_forecast(spark.createDataFrame(sales, SCHEMA), AS_OF).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): (r["forecast_litres"], r["actual_litres"]) for r in rows}


SALES = [*[(ago(n), " North" if n % 2 else "north", "Diesel", 100.0 + 30 * (n % 7) + n % 5) for n in range(1, 120)],
         *[(ago(n), "South", "USD PETROL", 50.5) for n in range(3, 90, 4)], (ago(20), "South", "diesel litres", 8.0),
         (ago(2), "New", "Petrol", 70.0), (ago(30), "Refund", "Petrol", -40.0), (ago(9), "Empty", "Diesel", None),
         (ago(5), None, "Diesel", 9.0), (ago(5), "North", "Oil", 9.0), (ago(5), "North", "Petrol/Diesel", 9.0), (ago(5), "North", None, 9.0),
         (AS_OF, "Later", "Diesel", 9.0), (ago(8), "North", "Diesel", 11.0), (ago(8), "North", "Diesel", 11.0)]


def test_equals_a_plain_loop(spark):
    got, want = forecasts(spark, SALES), by_loop(SALES)
    assert got.keys() == want.keys() and len(got) == 28 * 6
    for key, (litres, sold) in want.items():
        assert got[key] == (pytest.approx(litres, abs=1e-5), None if sold is None else pytest.approx(sold))


def test_recent_sales_do_not_change_the_forecasts_tried_on_them(spark):
    changed = [(day, name, product, 5000.0 if ago(HORIZON) <= day else litres) for day, name, product, litres in SALES]
    before, after = forecasts(spark, SALES), forecasts(spark, changed)
    assert all(after[key][0] == litres for key, (litres, _) in before.items() if key[0] < AS_OF)
    assert any(after[key][0] != litres for key, (litres, _) in before.items() if key[0] >= AS_OF)


def test_no_sales(spark):
    assert forecasts(spark, []) == {}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_beats_the_same_weekday_of_the_week_before(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = jobs.fuel_demand_forecast(spark, data_dir).collect()
    sales = defaultdict(float)
    for day, name, product, litres in duck(data_dir).execute(
            f"SELECT sale_date, upper(trim(site_name)), upper(product), total_litres FROM ({reference_sql('fuel_sales', jobs.AS_OF)})").fetchall():
        if name is not None and product and ("DIESEL" in product) != ("PETROL" in product):
            sales[(day, name, "DIESEL" if "DIESEL" in product else "PETROL")] += litres or 0.0
    ours = weekday = 0.0
    for r in rows:
        if r["date"] < jobs.AS_OF:
            back = 7 if (jobs.AS_OF - r["date"]).days > 7 else 14
            ours += (r["forecast_litres"] - r["actual_litres"]) ** 2
            weekday += (sales[(r["date"] - dt.timedelta(days=back), *r[1:3])] - r["actual_litres"]) ** 2
            assert r["actual_litres"] == pytest.approx(sales[tuple(r[:3])])
    assert 0 < ours < weekday

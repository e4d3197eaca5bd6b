"""Reference SQL for the queries, one ``.sql`` file per query.

Each file states, in plain SQL over the source tables (registered as views
under their own names), what its query returns.  A file may name the result
of an upstream query (``coupon_sales``, ``fuel_sales``, ...); the loader
puts those upstream queries in front as common table expressions, in the
order of :data:`UPSTREAM`.  The tests run the result with DuckDB and compare
it with the Spark jobs.  Parameters are written ``$as_of``, ``$lo``
(``as_of`` minus 300 days, or what :data:`LOOK_BACK_DAYS` says), ``$start`` and ``$end``.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template

# Queries that later files may name, each only after those before it.
UPSTREAM = (
    "coupon_sales", "card_sales", "cash_sales", "swipe_sales", "closing_stock",
    "price_history", "discounted_transactions", "expired_coupons", "lubricants_cash",
    "lubricants_card", "company_fuel", "combined_channels", "sales_detail", "fuel_sales",
    "fuel_sales_yoy", "rule_risk_score", "encode_merchant_category", "assemble_features",
    "stratified_split",
)


# Days before ``as_of`` that a query covers, where they are not 300.
LOOK_BACK_DAYS = {"sales_history": 1800}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str, as_of: dt.date, start: dt.date | None = None,
                  end: dt.date | None = None, look_back_days: int | None = None) -> str:
    """The reference SQL of ``name``, with upstream queries and parameters filled in."""
    look_back_days = look_back_days or LOOK_BACK_DAYS.get(name, 300)
    have = set(available())
    prior = [p for p in (UPSTREAM[:UPSTREAM.index(name)] if name in UPSTREAM else UPSTREAM)
             if p in have]
    body = _text(name)
    if prior:
        ctes = ",\n".join(f"{p} AS (\n{_text(p)}\n)" for p in prior)
        body = f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
    params = {
        "as_of": as_of.isoformat(),
        "lo": (as_of - dt.timedelta(days=look_back_days)).isoformat(),
        "start": (start or as_of).isoformat(),
        "end": (end or as_of).isoformat(),
    }
    return Template(body).substitute(params)

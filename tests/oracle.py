"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "company", "card_customer", "coupon_booklet", "coupon", "card_transaction",
    "coupon_transaction", "cash_sale", "swipe_transaction", "site_stock",
    "price_comparisons", "fraud_txn",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    """A comparable form of a value; floats rounded to ``digits`` significant digits."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return round(v, max(0, digits - 1 - int(math.floor(math.log10(abs(v))))))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-9) -> None:
    """Same columns, and the same rows as a multiset, floats within ``rel``."""
    cols, drows = rows_of_duck(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    srows = rows_of_spark(df)
    assert len(srows) == len(drows), (len(srows), len(drows))
    full_s = [tuple(_norm(v, 17) for v in r) for r in srows]
    full_d = [tuple(_norm(v, 17) for v in r) for r in drows]
    # Pair rows by a coarse key, then compare the pairs within the tolerance.
    s = sorted(full_s, key=lambda r: repr(_norm(r, 6)))
    d = sorted(full_d, key=lambda r: repr(_norm(r, 6)))
    bad = [(a, b) for a, b in zip(s, d) if not _close(a, b, rel)]
    if bad:
        raise AssertionError(f"rows differ, first differences: {bad[:5]}")

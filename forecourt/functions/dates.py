"""Date windows of the reports.

A report's ``as_of`` is a calendar date.  Its look-back windows compare raw
``timestamp_ntz`` values with midnights, so a window that ends at ``as_of``
keeps a sale at ``as_of 00:00:00`` and drops one a second later.  The bounds
are literals, so Catalyst folds them and pushes the range into the Parquet
scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LOOK_BACK_DAYS = 300


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalise a date parameter; ``None`` means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def at_midnight(day: dt.date | Column) -> Column:
    """The ``timestamp_ntz`` at 00:00:00 of a date (a literal or a column)."""
    col = day if isinstance(day, Column) else F.lit(day)
    return col.cast(T.TimestampNTZType())


def months_before(as_of: dt.date, months: int) -> Column:
    """Midnight of ``as_of`` minus calendar months, clamped to month end."""
    return at_midnight(F.add_months(F.lit(as_of), -months))


def in_look_back(ts: Column, as_of: dt.date, days: int = DEFAULT_LOOK_BACK_DAYS) -> Column:
    """``ts`` from ``as_of - days`` 00:00:00 through ``as_of`` 00:00:00, inclusive."""
    lo = as_of - dt.timedelta(days=days)
    return ts.between(at_midnight(lo), at_midnight(as_of))


def from_look_back(ts: Column, as_of: dt.date, days: int = DEFAULT_LOOK_BACK_DAYS) -> Column:
    """``ts`` at or after ``as_of - days`` 00:00:00, with no upper bound."""
    lo = as_of - dt.timedelta(days=days)
    return ts >= at_midnight(lo)


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")

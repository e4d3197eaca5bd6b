"""Text predicates of the reports.

MariaDB's default collation ignores case, so the card and coupon reports
match substrings in any case; PostgreSQL's ``LIKE`` does not, so the cash and
swipe reports match exact case.  Both forms over-match on purpose:
``'Unsuccessful'`` contains ``'success'`` and ``'INACTIVE'`` contains
``'active'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any_case(col: Column, needle: str) -> Column:
    """``col`` contains ``needle``, ignoring case; NULL stays NULL."""
    return F.lower(col).contains(needle.lower())


def contains_exact_case(col: Column, needle: str) -> Column:
    """``col`` contains ``needle`` with exactly that case; NULL stays NULL."""
    return col.contains(needle)


def norm_key(col: Column) -> Column:
    """Join key that ignores outer blanks and case."""
    return F.upper(F.trim(col))

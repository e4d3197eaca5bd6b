"""Exact money and volume arithmetic.

Money is summed as whole cents and volumes as decimals, so totals do not
depend on how Spark splits the rows.  Reported measures are doubles, but
every later sum over them converts back to a decimal first
(:func:`exact_resum`): a double that came from a 2- or 6-place decimal
converts back to that same decimal, so roll-ups stay exact and independent
of partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_units(col: Column | str) -> Column:
    """Hundredths to units, as a double (true division)."""
    return _col(col) / F.lit(100)


def decimal_sum(col: Column | str) -> Column:
    """Exact sum of a decimal column, reported as a double."""
    return F.sum(_col(col)).cast(T.DoubleType())


def exact_resum(col: Column | str, scale: int) -> Column:
    """Sum doubles that hold ``scale``-place decimals, exactly."""
    return F.sum(_col(col).cast(T.DecimalType(38, scale))).cast(T.DoubleType())


def rounded_ratio(num: Column, den: Column, den_scale: int = 0, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` is an integer sum and ``den`` a sum with ``den_scale`` decimal
    places.  The quotient is formed in integers, ``N = num * 10^(den_scale +
    places)`` and ``D = den * 10^den_scale``, and rounded as
    ``(2|N| + |D|) div 2|D|`` with the sign restored, so no intermediate
    rounding can move a tie.  NULL when ``den`` is zero or NULL.
    """
    n = num.cast(_WIDE) * F.lit(10 ** (den_scale + places)).cast(_WIDE)
    d = (den * F.lit(10**den_scale).cast(_WIDE)).cast(_WIDE)
    x = (F.lit(2).cast(_WIDE) * F.abs(n) + F.abs(d)).cast(_WIDE)
    y = (F.lit(2).cast(_WIDE) * F.abs(d)).cast(_WIDE)
    # x - (x mod y) is a multiple of y, so this decimal division is exact.
    q = ((x - F.pmod(x, y)) / y).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    # Hundredths to a decimal of ``places`` places, then one rounding to double.
    unit = F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, (signed * unit).cast(T.DecimalType(38, places)).cast(T.DoubleType()))

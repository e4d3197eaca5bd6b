"""Property tests of the exact arithmetic: rounding and split quotas."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import rounded_ratio
from forecourt.operators import features


def _expected(num: int, den: int, scale: int) -> float | None:
    if den == 0:
        return None
    q = Decimal(num) / (Decimal(den) / Decimal(10) ** scale)
    return float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)),
                min_size=1, max_size=60))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, pairs):
    # The denominator is a six-place decimal: l millionths.
    rows = [(a, Decimal(b).scaleb(-6)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a bigint, l decimal(28,6)")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("l"), den_scale=6))
           .collect()]
    assert got == [_expected(a, b, 6) for a, b in pairs]


@settings(max_examples=12, deadline=None)
@given(st.dictionaries(st.integers(0, 6), st.integers(1, 3000), min_size=1, max_size=5),
       st.sampled_from([0.2, 0.25, 0.1, 0.33]))
def test_spark_quotas_equal_the_rule(spark, counts, test_size):
    hist = spark.createDataFrame([(c, 0, n) for c, n in counts.items()],
                                 "is_fraud int, _b long, _n long")
    got = {r["is_fraud"]: r["_quota"] for r in
           features._quota_table(hist, "is_fraud", test_size).collect()}
    assert got == features.split_quotas(counts, test_size)

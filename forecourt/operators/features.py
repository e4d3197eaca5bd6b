"""Fraud features: the rule score, category codes, feature rows, split and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.joins import broadcast_checked, left_join_spreading_nulls

FEATURES = (
    "transaction_amount",
    "account_age_days",
    "num_transactions_today",
    "avg_transaction_amount",
    "time_since_last_transaction",
    "merchant_category_encoded",
    "weekend_transaction",
)
LABEL = "is_fraud"
ID = "txn_id"

# The hand-set risk rules: (column, comparison, threshold, weight), on top of
# a base score of 0.01.
RISK_BASE = 0.01
RISK_RULES = (
    ("transaction_amount", ">", 500, 0.10),
    ("account_age_days", "<", 90, 0.05),
    ("num_transactions_today", ">", 10, 0.03),
)


def _rule(col: str, op: str, threshold) -> F.Column:
    c = F.col(col)
    return c > threshold if op == ">" else c < threshold


def with_rule_score(df: DataFrame) -> DataFrame:
    """``df`` plus ``risk_score`` and ``rule_flag`` (1 when any rule fires).

    A NULL input makes its rule not fire.
    """
    score = F.lit(RISK_BASE)
    fired = F.lit(False)
    for col, op, threshold, weight in RISK_RULES:
        hit = F.coalesce(_rule(col, op, threshold), F.lit(False))
        score = score + F.when(hit, F.lit(weight)).otherwise(F.lit(0.0))
        fired = fired | hit
    return df.withColumn("risk_score", score).withColumn("rule_flag",
                                                         fired.cast(T.IntegerType()))


def rule_risk_score(df: DataFrame) -> DataFrame:
    """Risk score and rule flag per transaction."""
    return with_rule_score(df).select(ID, "risk_score", "rule_flag")


def category_codes(df: DataFrame, col: str = "merchant_category") -> DataFrame:
    """The fitted dictionary: each distinct non-NULL value and its zero-based code.

    Codes follow code-point order of the exact text.  The ranking window
    runs over the distinct values only.
    """
    distinct = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    w = Window.orderBy("value")
    return distinct.select("value",
                           (F.row_number().over(w) - 1).cast(T.IntegerType()).alias("code"))


def encode_category(df: DataFrame, col: str = "merchant_category",
                    codes: DataFrame | None = None) -> DataFrame:
    """``df`` plus ``<col>_encoded`` from the dictionary; NULL or unknown values give -1."""
    codes = category_codes(df, col) if codes is None else codes
    d = broadcast_checked(codes.select(F.col("value").alias("_cat_value"), F.col("code").alias("_cat_code")))
    spread = [ID] if ID in df.columns else df.columns
    joined = left_join_spreading_nulls(df, d, col, "_cat_value", spread)
    return (joined.withColumn(f"{col}_encoded",
                              F.coalesce(F.col("_cat_code"), F.lit(-1)).cast(T.IntegerType()))
                  .drop("_cat_value", "_cat_code"))


def assemble_features(encoded: DataFrame, features: Sequence[str] = FEATURES,
                      label: str = LABEL, id_col: str = ID) -> DataFrame:
    """Feature rows: ``id``, an array of the features as doubles in order, the label.

    Rows with a NULL in any numeric feature or the label are left out (the
    category code is never NULL).
    """
    complete = F.lit(True)
    for c in (*features, label):
        complete = complete & F.col(c).isNotNull()
    return encoded.filter(complete).select(
        id_col,
        F.array(*[F.col(c).cast(T.DoubleType()) for c in features]).alias("features"),
        F.col(label).cast(T.IntegerType()).alias(label),
    )


def split_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ``ceil(test_size * n)`` shared by largest remainder.

    Each class gets ``floor(n_test * n_c / n)``; the rows still missing go one
    each to the classes with the largest remainders (ties to the smaller
    class value).
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    n_test = math.ceil(Fraction(repr(test_size)) * n)
    base = {c: (n_test * k) // n for c, k in class_counts.items()}
    missing = n_test - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((n_test * class_counts[c]) % n), c))
    for c in order[:missing]:
        base[c] += 1
    return base


def split_order_key(id_col: str, seed: int) -> F.Column:
    """Seeded pseudo-random order of the rows: md5 of ``seed:id`` as hex text."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast(T.StringType())))


def _quota_table(hist: DataFrame, label: str, test_size: float) -> DataFrame:
    """Per class: its test quota, from the bucket histogram (one row per class).

    The same rule as :func:`split_quotas`, in integers: ``n_test = ceil(p/q
    * n)`` for ``test_size = p/q``, ``floor(n_test * n_c / n)`` per class, and
    the rest to the largest remainders.  The windows span one row per class.
    """
    frac = Fraction(repr(test_size))
    p, q = frac.numerator, frac.denominator
    cls = hist.groupBy(label).agg(F.sum("_n").alias("_nc"))
    everything = Window.partitionBy()
    n = F.sum("_nc").over(everything)
    with_n = cls.withColumn("_all", n).withColumn(
        "_ntest", F.floor((F.col("_all") * p + (q - 1)) / q).cast(T.LongType()))
    prod = F.col("_ntest") * F.col("_nc")
    base = with_n.withColumn("_base", F.floor(prod / F.col("_all")).cast(T.LongType())) \
                 .withColumn("_rem", F.pmod(prod, F.col("_all")))
    order = Window.orderBy(F.desc("_rem"), label)
    ranked = (base.withColumn("_missing", F.col("_ntest") - F.sum("_base").over(everything))
                  .withColumn("_ord", F.row_number().over(order)))
    return ranked.select(label, (F.col("_base") + F.when(F.col("_ord") <= F.col("_missing"), 1)
                                 .otherwise(0)).alias("_quota"))


def stratified_split(assembled: DataFrame, label: str = LABEL, id_col: str = ID,
                     test_size: float = 0.2, seed: int = 42,
                     prefix_hex_digits: int = 4) -> DataFrame:
    """Seeded, exact, class-preserving train/test split; adds a ``split`` column.

    Each class sends its quota of rows with the smallest seeded keys to
    ``test``.  The rows are not ranked as a whole: keys are bucketed by
    their first hex digits, and a per-class running count over the bucket
    histogram (at most 16^digits rows per class) finds the one bucket that
    holds each class's cut; only the rows of that bucket are ranked.  The
    quotas come from the same histogram, so the rows are read twice in all.
    The result depends on the data and seed only, never on the partitioning.
    The cut bucket holds about ``n_c / 16^digits`` rows, ranked in one task:
    four digits keep that under a million rows for classes up to 6.5e10
    rows; use five beyond.  The chosen rows do not depend on the digits.
    """
    keyed = (assembled.withColumn("_k", split_order_key(id_col, seed))
                      .withColumn("_b", F.conv(F.substring("_k", 1, prefix_hex_digits), 16, 10)
                                  .cast(T.LongType())))
    hist = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    quotas = _quota_table(hist, label, test_size)
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.join(quotas, label).withColumn("_cum", F.sum("_n").over(w))
    cut = (cum.filter((F.col("_cum") - F.col("_n") < F.col("_quota"))
                      & (F.col("_cum") >= F.col("_quota")))
              .select(label, F.col("_b").alias("_cut_b"),
                      (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    tagged = keyed.join(broadcast_checked(cut), label, "left")
    in_cut = F.col("_b") == F.col("_cut_b")
    plain = tagged.filter(~in_cut | F.col("_cut_b").isNull()).withColumn(
        "split", F.when(F.col("_cut_b").isNotNull() & (F.col("_b") < F.col("_cut_b")), "test")
                  .otherwise("train"))
    rank_w = Window.partitionBy(label).orderBy("_k", id_col)
    edge = (tagged.filter(in_cut)
                  .withColumn("split", F.when(F.row_number().over(rank_w) <= F.col("_need"),
                                              "test").otherwise("train")))
    cols = [*assembled.columns, "split"]
    return plain.select(*cols).unionByName(edge.select(*cols))


def stratified_folds(rows: DataFrame, folds: int, label: str = LABEL, id_col: str = ID, seed: int = 42,
                     prefix_hex_digits: int = 4) -> DataFrame:
    """``rows`` plus ``fold``, 0 to ``folds`` - 1, with each class dealt out evenly to within one row.

    The rows of a class are dealt in the seeded order of their keys.  They are
    numbered within buckets of keys, from where the bucket before ends, so no
    task ranks a whole class, and the result doesn't depend on the partitioning.
    """
    keyed = (rows.withColumn("_k", split_order_key(id_col, seed))
             .withColumn("_b", F.substring("_k", 1, prefix_hex_digits)))
    earlier = Window.partitionBy("_l").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(F.col(label).alias("_l"), F.col("_b").alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_l", "_s", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_k", id_col)) - 1
    numbered = keyed.withColumn("_place", place)
    return (numbered.join(starts, (F.col(label) == F.col("_l")) & (F.col("_b") == F.col("_s")))
            .select(*rows.columns, ((F.col("_before") + F.col("_place")) % folds).cast(T.IntegerType()).alias("fold")))


def scale_stats(train: DataFrame, size: int, col: str = "features") -> list[tuple[float, float]]:
    """Mean and population deviation of each array position over ``train``.

    A deviation of 0 becomes 1, so a constant feature scales to 0.
    """
    aggs = []
    for i in range(size):
        x = F.col(col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    out = []
    for i in range(size):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out.append((float(m) if m is not None else 0.0,
                    float(s) if s not in (None, 0.0) else 1.0))
    return out


def scaled_array(stats: Sequence[tuple[float, float]], col: str = "features") -> F.Column:
    """``(x - mean) / deviation`` per position, with the given statistics."""
    return F.array(*[(F.col(col)[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(stats)])


def standard_scale(split_rows: DataFrame, size: int = len(FEATURES),
                   col: str = "features") -> tuple[DataFrame, list[tuple[float, float]]]:
    """Z-scores of every row with the training rows' statistics only."""
    stats = scale_stats(split_rows.filter(F.col("split") == "train"), size, col)
    return split_rows.withColumn("scaled", scaled_array(stats, col)), stats

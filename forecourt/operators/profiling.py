"""Profiles of the fraud table: the aggregates behind the study's tables and plots.

Each profile is one or two aggregations.  Per-class statistics are small
(one row per class); they are materialised, their row count checked, and
only then broadcast back to the rows, so no class lands in one task.  Distributions are pre-aggregated to
``(class, value, count)`` before any ordered statistic, so a hot class costs
one row per distinct value, not one per transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.joins import broadcast_checked

PROFILE_FEATURES = (
    "transaction_amount",
    "account_age_days",
    "num_transactions_today",
    "avg_transaction_amount",
    "time_since_last_transaction",
    "is_fraud",
)


def _q(name: str):
    return F.col(f"`{name}`")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type name and non-NULL count, with the row count."""
    dtypes = df.dtypes
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(_q(c)).alias(f"_n{i}") for i, (c, _) in enumerate(dtypes)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(t).alias("data_type"), F.col(f"_n{i}").alias("non_null_count"))
        for i, (c, t) in enumerate(dtypes)
    ])
    return (counts.select(F.explode(entries).alias("e"), "_rows")
                  .select("e.*", F.col("_rows").alias("row_count")))


def preview(df: DataFrame, order_by: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-n)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


def class_distribution(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Count and percentage of rows per class, most frequent first."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # The window spans the per-class counts only: one row per class.
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("percentage", F.lit(100.0) * F.col("count") / total)
                  .orderBy(F.desc("count"), label))


def histogram_by_class(df: DataFrame, value: str = "transaction_amount",
                       label: str = "is_fraud", bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``value`` per class, each class on its own range.

    Bins are half open except the last, which is closed at the maximum; a
    constant class gets the range ``value - 0.5 .. value + 0.5``.  Every bin
    of a class has a row, empty bins with count 0.
    """
    vals = df.filter(F.col(value).isNotNull()).select(label, F.col(value).alias("_v"))
    raw = vals.groupBy(label).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = raw.select(
        label,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    stats = broadcast_checked(stats)
    binned = vals.join(stats, label).select(
        label,
        F.least(F.lit(bins - 1),
                F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast(T.IntegerType()))
        .alias("bin"))
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(label, "_lo", "_w",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [label, "bin"], "left")
    return out.select(
        label, "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0).cast(T.LongType())).alias("count"),
    )


def box_stats_by_class(df: DataFrame, value: str = "account_age_days",
                       label: str = "is_fraud") -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per class.

    Quartiles interpolate linearly at ``p * (n - 1)``; whiskers reach the
    furthest value within 1.5 IQR of the box.  The exact ``percentile`` runs
    over the ``(class, value, count)`` table with counts as frequencies, so
    its memory is bounded by the distinct values, not the rows.
    """
    freq = (df.filter(F.col(value).isNotNull())
              .groupBy(label, F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_f")))
    quart = freq.groupBy(label).agg(
        F.sum("_f").alias("n"),
        F.percentile(F.col("_v"), [0.25, 0.5, 0.75], F.col("_f")).alias("_q"),
    ).select(label, "n",
             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    joined = freq.join(broadcast_checked(quart), label)
    v = F.col("_v").cast(T.DoubleType())
    whiskers = joined.groupBy(label).agg(
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("_f"))),
                   F.lit(0).cast(T.LongType())).alias("outliers"),
    )
    return quart.join(whiskers, label).select(
        label, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, in one pass.

    Each pair uses the rows where both columns are non-NULL.  A pair with a
    constant column or fewer than two rows gives NULL instead of an error;
    the diagonal is 1 unless NULL, and the matrix is symmetric.
    """
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            x, y = _q(a).cast(T.DoubleType()), _q(b).cast(T.DoubleType())
            aggs += [F.regr_sxx(y, x).alias(f"_xx_{i}_{j}"),
                     F.regr_syy(y, x).alias(f"_yy_{i}_{j}"),
                     F.regr_sxy(y, x).alias(f"_xy_{i}_{j}")]
    sums = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            xx, yy, xy = (F.col(f"_{m}_{lo}_{hi}") for m in ("xx", "yy", "xy"))
            if i == j:
                r = F.when(xx > 0, F.lit(1.0))
            else:
                r = F.try_divide(xy, F.sqrt(xx * yy))
            cells.append(F.struct(F.lit(a).alias("row_feature"), F.lit(b).alias("col_feature"),
                                  r.cast(T.DoubleType()).alias("correlation")))
    return sums.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def rate_by(df: DataFrame, key: str, label: str = "is_fraud",
            name: str = "fraud_rate") -> DataFrame:
    """Mean of ``label`` per non-NULL ``key``, sorted by key."""
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key).agg(F.avg(label).alias(name))
              .orderBy(key))


def fraud_rate_by_merchant(df: DataFrame) -> DataFrame:
    """Share of fraudulent transactions per merchant category."""
    return rate_by(df, "merchant_category")


def fraud_rate_by_weekend(df: DataFrame) -> DataFrame:
    """Share of fraudulent transactions on weekends and on weekdays."""
    return rate_by(df, "weekend_transaction")

"""Evaluation tables of a 0/1 prediction: accuracy, confusion matrix, report.

All start from one aggregation of ``(label, prediction)`` counts; the rest
is arithmetic on that small table.  Classes are those seen in the label or
the prediction.  A 0/0 ratio gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.joins import broadcast_checked


def accuracy(scored: DataFrame, label: str = "is_fraud",
             prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct predictions and their share (NULL without rows)."""
    hit = (F.col(label) == F.col(prediction)).cast(T.LongType())
    return (scored.agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum(hit), F.lit(0).cast(T.LongType())).alias("correct"))
                  .withColumn("accuracy", F.try_divide(F.col("correct").cast(T.DoubleType()),
                                                       F.col("rows"))))


def confusion_matrix(scored: DataFrame, label: str = "is_fraud",
                     prediction: str = "prediction") -> DataFrame:
    """Counts per (actual, predicted) class pair, zero cells included.

    The observed counts (one row per class pair) are materialised once; the
    class list is gathered into one array and exploded twice to form the
    grid, and the counts are joined onto it.
    """
    # One row per observed pair: materialised once, read by the grid and the join.
    counts = broadcast_checked(
        scored.groupBy(F.col(label).cast(T.IntegerType()).alias("actual"),
                       F.col(prediction).cast(T.IntegerType()).alias("predicted"))
              .agg(F.count(F.lit(1)).alias("_n")))
    classes = (counts.select(F.explode(F.array("actual", "predicted")).alias("c"))
                     .agg(F.array_sort(F.collect_set("c")).alias("cs")))
    grid = (classes.select(F.explode("cs").alias("actual"), "cs")
                   .select("actual", F.explode("cs").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
                .select("actual", "predicted",
                        F.coalesce(F.col("_n"), F.lit(0).cast(T.LongType())).alias("count")))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast(T.DoubleType()), b), F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "is_fraud",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    cm = confusion_matrix(scored, label, prediction)
    contrib = cm.select(F.explode(F.array(
        F.struct(F.col("actual").alias("c"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("count"))
                  .otherwise(F.lit(0).cast(T.LongType())).alias("tp"),
                 F.col("count").alias("actual_n"), F.lit(0).cast(T.LongType()).alias("pred_n")),
        F.struct(F.col("predicted").alias("c"), F.lit(0).cast(T.LongType()).alias("tp"),
                 F.lit(0).cast(T.LongType()).alias("actual_n"), F.col("count").alias("pred_n")),
    )).alias("x")).select("x.*")
    per = contrib.groupBy("c").agg(F.sum("tp").alias("tp"), F.sum("actual_n").alias("support"),
                                   F.sum("pred_n").alias("pred_n"))
    p = _ratio(F.col("tp"), F.col("pred_n"))
    r = _ratio(F.col("tp"), F.col("support"))
    per = (per.withColumn("precision", p).withColumn("recall", r)
              .withColumn("f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall"))))
    classes = per.select(F.col("c").cast(T.StringType()).alias("label"), "precision", "recall",
                         "f1", F.col("support").cast(T.LongType()).alias("support"))
    total = F.sum("support")
    summary = per.agg(
        F.sum("tp").alias("_tp"), total.alias("_total"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    null = F.lit(None).cast(T.DoubleType())
    t = F.col("_total")
    def row(name, p_, r_, f_):
        return F.struct(F.lit(name).alias("label"), p_.alias("precision"), r_.alias("recall"),
                        f_.alias("f1"), t.alias("support"))

    rows = summary.select(F.explode(F.array(
        row("accuracy", null, null, _ratio(F.col("_tp"), t)),
        row("macro avg", F.col("_mp"), F.col("_mr"), F.col("_mf")),
        row("weighted avg", _ratio(F.col("_wp"), t), _ratio(F.col("_wr"), t),
            _ratio(F.col("_wf"), t)),
    )).alias("x")).select("x.*")
    return classes.unionByName(rows.select(
        "label", "precision", "recall", "f1", F.col("support").cast(T.LongType())))


def threshold_table(scored: DataFrame, label: str = "is_fraud", probability: str = "probability",
                    steps: int = 100) -> DataFrame:
    """How many frauds and false alarms are flagged at each threshold ``0, 1 / steps, ...``; one row each.

    A row is flagged when its probability is above the threshold.  Rows are counted once, by the
    number of thresholds they are above; the table adds these counts up from the highest.
    """
    p = F.col(probability)
    near = F.floor(p * steps)
    # The product may be rounded across a threshold, so the three nearest ones are compared.
    above = near - 1 + sum((p > (near + i) / F.lit(float(steps))).cast("long") for i in (-1, 0, 1))
    found = (scored.where(p.isNotNull() & F.col(label).isNotNull())
             .groupBy(F.greatest(F.lit(0), F.least(F.lit(steps), above)).alias("level"))
             .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("frauds")))
    none = scored.sparkSession.range(steps + 1).select(
        F.col("id").alias("level"), F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("frauds"))
    levels = found.unionByName(none).groupBy("level").agg(F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"))
    down = Window.orderBy(F.desc("level"))  # over one row per threshold
    sums = levels.select(
        "level", F.sum("rows").over(down).alias("flagged"), F.sum("frauds").over(down).alias("caught"),
        F.sum("frauds").over(Window.partitionBy()).alias("all"))

    def share(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    rated = sums.where("level > 0").select(
        ((F.col("level") - 1) / F.lit(float(steps))).alias("threshold"), "flagged", "caught",
        (F.col("flagged") - F.col("caught")).alias("false_alarms"),
        share(F.col("caught"), F.col("flagged")).alias("precision"), share(F.col("caught"), F.col("all")).alias("recall"))
    return rated.withColumn("f1", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def probability_counts(scored: DataFrame, label: str = "is_fraud", probability: str = "probability") -> DataFrame:
    """Rows and frauds per distinct probability: all that :func:`average_precision` needs of the scored rows."""
    return (scored.where(F.col(probability).isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col(probability).alias("probability"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("frauds")))


def average_precision(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average precision for each group of ``by``, from the :func:`probability_counts` of its scored rows.

    That is the sum of precision times rise in recall over the distinct
    probabilities, highest first; 0 without frauds.  The probabilities are put in order over
    all partitions, and each partition adds up its own from where the ones before it end.
    """
    ranges = (counts.repartitionByRange(*by, F.desc("probability"))
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*by, "_part").agg(F.sum("rows").alias("_rows"), F.sum("frauds").alias("_frauds")).select(
        *by, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_rows", "_frauds")])
    down = Window.partitionBy(*by, "_part").orderBy(F.desc("probability"))
    caught, flagged = (F.sum(c).over(down) for c in ("frauds", "rows"))
    steps = (ranges.withColumn("_caught", caught).withColumn("_flagged", flagged).join(starts, [*by, "_part"])
             .withColumn("_precision", (F.col("_frauds") + F.col("_caught")) / (F.col("_rows") + F.col("_flagged"))))
    return steps.groupBy(*by).agg(
        _ratio(F.sum(F.col("_precision") * F.col("frauds")), F.sum("frauds")).alias("average_precision"))

"""Search for a fraud model that does catch fraud.

Frauds are so rare that a model which never flags one has the best accuracy.
Candidates are therefore compared by average precision, which looks at how high they rank the
frauds, in cross-validation over the training rows.  The test rows are
scored once, by the winner.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import evaluation, features, models
from forecourt.plans.fraud_study import split_feature_rows
from forecourt.plans.publish import publish, start_run

WEIGHT = "row_weight"


def with_class_weights(rows: DataFrame, label: str = features.LABEL) -> DataFrame:
    """``rows`` plus a weight that lets every class count as much as the others, and adds up to the row count."""
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    n, weight = sum(sizes.values()), F.lit(None)
    for value, size in sizes.items():
        weight = F.when(F.col(label) == value, n / (2.0 * size)).otherwise(weight)
    return rows.withColumn(WEIGHT, weight.cast("double"))


def fit_candidate(train: DataFrame, name: str, weighted: bool, trees: int = 100) -> models.Model:
    """The named model fitted on ``train``, scaled by these rows if it is the logistic one."""
    rows, weight_col = (with_class_weights(train), WEIGHT) if weighted else (train, None)
    if name == models.FOREST:
        return models.fit_forest(rows, trees=trees, weight_col=weight_col)
    return models.fit_logistic(rows, features.scale_stats(train, len(features.FEATURES)), weight_col=weight_col)


CANDIDATES = [(name, weighted) for name in (models.FOREST, models.LOGISTIC) for weighted in (False, True)]


def cross_validate(train: DataFrame, fit: Callable[[DataFrame, str, bool], models.Model],
                   folds: int = 3) -> dict[tuple[str, bool], float]:
    """Mean average precision of each candidate over the folds, each scored by a fit on the others.

    Of every fit only the counts per distinct probability are kept, in the checkpoint folder.
    """
    dealt = models.training_layout(features.stratified_folds(train, folds)).checkpoint()
    counts = []
    for name, weighted in CANDIDATES:
        for fold in range(folds):
            model = fit(dealt.where(F.col("fold") != fold), name, weighted)
            scored = models.predict(model, dealt.where(F.col("fold") == fold))
            counts.append(evaluation.probability_counts(scored).checkpoint().select(
                F.lit(name).alias("model"), F.lit(weighted).alias("weighted"), F.lit(fold).alias("fold"), "*"))
    by_fold = evaluation.average_precision(reduce(DataFrame.unionByName, counts), ("model", "weighted", "fold"))
    found = by_fold.groupBy("model", "weighted").agg(F.sum("average_precision").alias("total")).collect()
    scores = {(r["model"], r["weighted"]): r["total"] / folds for r in found}
    return {candidate: scores.get(candidate, 0.0) for candidate in CANDIDATES}


def search_fraud_model(fraud_txn: DataFrame, out_base: str, trees: int = 100) -> DataFrame:
    """One row per candidate with its cross-validated score; the best also with its score on the test rows.

    The best is fitted on all training rows and saved with the category
    dictionary, as a published run under ``out_base``.  The first candidate wins a tie.
    """
    spark = fraud_txn.sparkSession
    codes, split_rows = split_feature_rows(fraud_txn)
    train, test = (split_rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    fit = partial(fit_candidate, trees=trees)
    scores = cross_validate(train, fit)
    chosen = max(scores, key=scores.get)
    model = fit(train, *chosen)
    run_id, folder = start_run(out_base)
    models.save_model(model, f"{folder}/model")
    codes.write.parquet(f"{folder}/category_codes")
    tested = evaluation.probability_counts(models.predict(model, test)).withColumn("part", F.lit("test"))
    result = evaluation.average_precision(tested, ("part",)).first()
    test_score = result["average_precision"] if result else 0.0
    publish(spark, out_base, run_id, {"model": chosen[0], "weighted": chosen[1], "test_score": test_score})
    return spark.createDataFrame(
        [(*candidate, score, candidate == chosen, test_score if candidate == chosen else None) for candidate, score in scores.items()],
        "model string, weighted boolean, cv_score double, chosen boolean, test_score double")

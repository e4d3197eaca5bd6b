"""The card-fraud study as one plan.

Encode the merchant category, assemble the feature rows, split them 80/20
by class, fit the logistic and forest models, choose the better on test
accuracy (the forest wins a tie), evaluate it, and save it with its scaler
and category dictionary.  The split rows are checkpointed to the shared
folder, so both fits and all evaluations read them without recomputing the
lineage, and a lost executor does not send the work back to the scan.

Only model parameters and small statistics reach the driver: class counts,
fourteen scaling statistics, two accuracies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators import evaluation, features, models, profiling
from forecourt.plans.publish import publish, start_run
from forecourt.session import shared_root


@dataclass
class FraudStudy:
    codes: DataFrame
    split_rows: DataFrame
    stats: list[tuple[float, float]]
    logistic: PipelineModel
    forest: models.ForestModel
    lr_accuracy: float
    rf_accuracy: float
    dataset_size: int
    fraud_rate: float
    train_size: int
    test_size: int

    @property
    def best_name(self) -> str:
        return models.FOREST if self.rf_accuracy >= self.lr_accuracy else models.LOGISTIC

    @property
    def best(self) -> models.Model:
        return self.forest if self.best_name == models.FOREST else self.logistic

    @property
    def best_accuracy(self) -> float:
        return max(self.rf_accuracy, self.lr_accuracy)

    def rows(self, split: str) -> DataFrame:
        return self.split_rows.filter(F.col("split") == split)


def _accuracy_of(model: models.Model, rows: DataFrame) -> float:
    acc = evaluation.accuracy(models.predict(model, rows)).collect()[0]["accuracy"]
    return float(acc) if acc is not None else 0.0


def split_feature_rows(fraud_txn: DataFrame, test_size: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The category dictionary, and the feature rows split by class into train and test; both are checkpointed."""
    shared_root(fraud_txn.sparkSession)
    codes = features.category_codes(fraud_txn).checkpoint()
    assembled = features.assemble_features(features.encode_category(fraud_txn, codes=codes))
    # Spread over all cores by id once: fits, predictions and scoring all read these rows.
    return codes, models.training_layout(
        features.stratified_split(assembled, test_size=test_size, seed=seed)).checkpoint()


def fit_study(fraud_txn: DataFrame, test_size: float = 0.2, seed: int = 42, trees: int = 100,
              max_depth: int = 20) -> FraudStudy:
    """Fit both models and measure them on the held-out rows."""
    codes, split_rows = split_feature_rows(fraud_txn, test_size, seed)
    sizes = {r["split"]: int(r["count"]) for r in split_rows.groupBy("split").count().collect()}
    overall = fraud_txn.agg(F.count(F.lit(1)).alias("n"),
                            F.avg(features.LABEL).alias("rate")).collect()[0]
    # Both fits read the training rows; keep them once.
    train = split_rows.filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = split_rows.filter(F.col("split") == "test")
    try:
        stats = features.scale_stats(train, len(features.FEATURES))
        logistic = models.fit_logistic(train, stats)
        forest = models.fit_forest(train, trees=trees, seed=seed, max_depth=max_depth)
    finally:
        train.unpersist()
    return FraudStudy(
        codes=codes, split_rows=split_rows, stats=stats, logistic=logistic, forest=forest,
        lr_accuracy=_accuracy_of(logistic, test), rf_accuracy=_accuracy_of(forest, test),
        dataset_size=int(overall["n"]),
        fraud_rate=100.0 * float(overall["rate"]) if overall["rate"] is not None else 0.0,
        train_size=sizes.get("train", 0), test_size=sizes.get("test", 0),
    )


def model_choice(spark: SparkSession, study: FraudStudy) -> DataFrame:
    """One row: both test accuracies and the chosen model."""
    schema = T.StructType([T.StructField("lr_accuracy", T.DoubleType()),
                           T.StructField("rf_accuracy", T.DoubleType()),
                           T.StructField("best_model", T.StringType())])
    return spark.createDataFrame([(study.lr_accuracy, study.rf_accuracy, study.best_name)],
                                 schema)


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("dataset_size", T.LongType()),
    T.StructField("train_size", T.LongType()),
    T.StructField("test_size", T.LongType()),
    T.StructField("fraud_rate", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])


def summary(spark: SparkSession, study: FraudStudy) -> DataFrame:
    """The one-row run summary."""
    row = (study.best_name, study.best_accuracy, study.dataset_size, study.train_size,
           study.test_size, study.fraud_rate, list(features.FEATURES))
    return spark.createDataFrame([row], _SUMMARY_SCHEMA)


def _fixed(col: str, places: int):
    # Round the value's decimal form half away from zero, then print it.
    dec = F.round(F.col(col).cast(T.DecimalType(38, 18)), places)
    return dec.cast(T.DecimalType(38, places)).cast(T.StringType())


def run_summary(summary_df: DataFrame) -> DataFrame:
    """The summary with its figures as text: accuracy to four places, rate as a percent."""
    return summary_df.select(
        "model_name", "accuracy", _fixed("accuracy", 4).alias("accuracy_text"),
        "dataset_size", "train_size", "test_size", "fraud_rate",
        F.concat(_fixed("fraud_rate", 2), F.lit("%")).alias("fraud_rate_text"),
        "features",
    )


def save_bundle(study: FraudStudy, folder: str) -> None:
    """Save the chosen model (with its scaler if logistic) and the category dictionary."""
    models.save_model(study.best, f"{folder}/model")
    study.codes.write.mode("errorifexists").parquet(f"{folder}/category_codes")


def load_bundle(spark: SparkSession, folder: str) -> tuple[models.Model, DataFrame]:
    return models.load_model(f"{folder}/model"), spark.read.parquet(f"{folder}/category_codes")


def _report_lines(summary_row, report_rows, cm_rows) -> list[str]:
    lines = [
        f"Best model: {summary_row['model_name']}",
        f"Accuracy: {summary_row['accuracy_text']}",
        f"Dataset size: {summary_row['dataset_size']}",
        f"Train size: {summary_row['train_size']}",
        f"Test size: {summary_row['test_size']}",
        f"Fraud rate: {summary_row['fraud_rate_text']}",
        f"Features: {', '.join(summary_row['features'])}",
        "",
        "Classification report:",
        f"{'':>14}{'precision':>10}{'recall':>10}{'f1-score':>10}{'support':>10}",
    ]
    for r in report_rows:
        def fmt(v):
            return f"{v:>10.2f}" if v is not None else f"{'':>10}"
        lines.append(f"{r['label']:>14}{fmt(r['precision'])}{fmt(r['recall'])}"
                     f"{fmt(r['f1'])}{r['support']:>10}")
    lines += ["", "Confusion matrix (actual, predicted, count):"]
    lines += [f"{r['actual']} {r['predicted']} {r['count']}" for r in cm_rows]
    return lines


def run_fraud_study(spark: SparkSession, fraud_txn: DataFrame, out_base: str,
                    study: FraudStudy | None = None) -> tuple[DataFrame, str]:
    """The whole study, written as one published run under ``out_base``.

    Writes the profile tables, the chosen model's classification report and
    confusion matrix on the test rows, feature importance when the forest
    wins, the saved model bundle and the summary as a text file.  Returns
    the summary and the run folder.
    """
    study = study or fit_study(fraud_txn)
    run_id, folder = start_run(out_base)
    profiles = {
        "table_profile": profiling.table_profile(fraud_txn),
        "class_distribution": profiling.class_distribution(fraud_txn),
        "amount_histogram_by_class": profiling.histogram_by_class(fraud_txn),
        "account_age_box_stats": profiling.box_stats_by_class(fraud_txn),
        "feature_correlation": profiling.correlation_matrix(fraud_txn),
        "fraud_rate_by_merchant": profiling.fraud_rate_by_merchant(fraud_txn),
        "fraud_rate_by_weekend": profiling.fraud_rate_by_weekend(fraud_txn),
    }
    for name, df in profiles.items():
        df.write.mode("errorifexists").parquet(f"{folder}/profiles/{name}")
    # Scored once: the report and the confusion matrix both read these rows.
    scored = models.predict(study.best, study.rows("test")).checkpoint()
    report = evaluation.classification_report(scored)
    cm = evaluation.confusion_matrix(scored)
    report.write.mode("errorifexists").parquet(f"{folder}/classification_report")
    cm.write.mode("errorifexists").parquet(f"{folder}/confusion_matrix")
    if study.best_name == models.FOREST:
        (models.feature_importance(study.forest, spark=spark)
         .write.mode("errorifexists").parquet(f"{folder}/feature_importance"))
    save_bundle(study, f"{folder}/bundle")
    summary_df = summary(spark, study)
    text_row = run_summary(summary_df).collect()[0]
    lines = _report_lines(text_row, report.collect(), cm.orderBy("actual", "predicted").collect())
    (spark.createDataFrame([(line,) for line in lines], "value string")
          .coalesce(1).write.mode("errorifexists").text(f"{folder}/summary"))
    publish(spark, out_base, run_id, {"best_model": study.best_name})
    return summary_df, folder

"""Fraud operators on small rows built here, and the laws the models must keep."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators import evaluation, features, models, profiling
from forecourt.plans import fraud_study, jobs
from forecourt.sources.tables import read_table


def test_split_quotas_follow_largest_remainder():
    assert features.split_quotas({0: 1968, 1: 32}, 0.2) == {0: 394, 1: 6}
    assert features.split_quotas({0: 5, 1: 0}, 0.2) == {0: 1, 1: 0}
    q = features.split_quotas({0: 3, 1: 3, 2: 1}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 7)


def test_stratified_split_exact_and_partition_free(spark):
    rows = [(i, [float(i)], 1 if i % 62 == 0 else 0) for i in range(2000)]
    schema = "txn_id bigint, features array<double>, is_fraud int"
    df = spark.createDataFrame(rows, schema)
    ones = sum(r[2] for r in rows)
    split = features.stratified_split(df)
    counts = {(r["is_fraud"], r["split"]): r["count"]
              for r in split.groupBy("is_fraud", "split").count().collect()}
    quotas = features.split_quotas({0: 2000 - ones, 1: ones}, 0.2)
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    assert split.count() == 2000 and split.select("txn_id").distinct().count() == 2000
    a = {r["txn_id"]: r["split"] for r in split.collect()}
    b = {r["txn_id"]: r["split"]
         for r in features.stratified_split(df.repartition(7)).collect()}
    assert a == b
    # A coarse bucket prefix gives the same rows: the split depends on keys only.
    c = {r["txn_id"]: r["split"]
         for r in features.stratified_split(df, prefix_hex_digits=1).collect()}
    assert a == c


def test_histogram_constant_class_and_maximum(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 0), (0.0, 1), (10.0, 1), (5.0, 1), (None, 1)],
                               "transaction_amount double, is_fraud int")
    h = {(r["is_fraud"], r["bin"]): r for r in profiling.histogram_by_class(df).collect()}
    assert len(h) == 100
    assert h[(0, 25)]["count"] == 2 and abs(h[(0, 0)]["bin_start"] - 0.5) < 1e-12
    assert h[(1, 49)]["count"] == 1 and h[(1, 0)]["count"] == 1 and h[(1, 25)]["count"] == 1
    assert sum(r["count"] for r in h.values()) == 5


def test_box_stats_interpolate_and_whiskers(spark):
    vals = [1, 2, 3, 4, 100]
    df = spark.createDataFrame([(v, 0) for v in vals], "account_age_days bigint, is_fraud int")
    r = profiling.box_stats_by_class(df).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert r["lower_whisker"] == 1.0 and r["upper_whisker"] == 4.0 and r["outliers"] == 1


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    cells = {(r["row_feature"], r["col_feature"]): r["correlation"]
             for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "a")] == 1.0 and cells[("b", "b")] is None
    assert cells[("a", "b")] is None and cells[("b", "a")] is None


def test_report_matches_all_legitimate_prediction(spark):
    rows = [(0, 0)] * 394 + [(1, 0)] * 6
    df = spark.createDataFrame(rows, "is_fraud int, prediction int")
    rep = {r["label"]: r for r in evaluation.classification_report(df).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.985)
    assert rep["1"]["precision"] == 0 and rep["1"]["recall"] == 0 and rep["1"]["f1"] == 0
    assert rep["macro avg"]["precision"] == pytest.approx(0.4925)
    assert rep["macro avg"]["f1"] == pytest.approx(0.49622, abs=1e-4)
    assert rep["weighted avg"]["precision"] == pytest.approx(0.970225)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.97761, abs=1e-4)
    cm = {(r["actual"], r["predicted"]): r["count"]
          for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 394, (0, 1): 0, (1, 0): 6, (1, 1): 0}


def test_rule_score_ignores_nulls(spark):
    df = spark.createDataFrame([(1, 600.0, 50, 11), (2, None, None, None)],
                               "txn_id bigint, transaction_amount double, "
                               "account_age_days bigint, num_transactions_today bigint")
    r = {x["txn_id"]: x for x in features.rule_risk_score(df).collect()}
    assert r[1]["risk_score"] == pytest.approx(0.19) and r[1]["rule_flag"] == 1
    assert r[2]["risk_score"] == pytest.approx(0.01) and r[2]["rule_flag"] == 0


def test_encoding_is_code_point_order_and_null_is_minus_one(spark):
    df = spark.createDataFrame([("b",), ("B",), (" a",), (None,), ("b",), ("n3",), ("~3",)],
                               "merchant_category string")
    got = sorted((r[0], r[1]) for r in features.encode_category(df).collect()
                 if r[0] is not None)
    assert got == [(" a", 0), ("B", 1), ("b", 2), ("b", 2), ("n3", 3), ("~3", 4)]
    assert features.encode_category(df).filter(F.col("merchant_category").isNull()) \
        .collect()[0]["merchant_category_encoded"] == -1


@pytest.fixture(scope="module")
def study(spark, sf001):
    return jobs._study(spark, sf001)


def _newton_logistic(x, y, iters=50):
    # Exact optimum of sum(log-loss) + 0.5 * |w|^2 with a free intercept.
    n, k = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[k, k] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (p - y) + reg @ beta
        hess = a.T @ (a * (p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_weights_match_exact_optimum(spark, study):
    train = study.rows("train").select("features", "is_fraud").collect()
    x = np.array([r["features"] for r in train])
    y = np.array([r["is_fraud"] for r in train], dtype=float)
    mu = np.array([m for m, _ in study.stats])
    sd = np.array([s for _, s in study.stats])
    beta = _newton_logistic((x - mu) / sd, y)
    lr = study.logistic.stages[-1]
    got = np.append(lr.coefficients.toArray(), lr.intercept)
    assert np.max(np.abs(got - beta)) < 1e-4


def test_models_keep_their_laws(spark, study):
    test = study.rows("test")
    n = test.count()
    larger = max(r["count"] for r in test.groupBy("is_fraud").count().collect())
    for model in (study.logistic, study.forest):
        pred = models.predict(model, test)
        bad = pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                          | (F.col("prediction") != (F.col("probability") > 0.5).cast("int")))
        assert bad.count() == 0
        acc = evaluation.accuracy(pred).collect()[0]["accuracy"]
        assert acc >= larger / n - 0.01
    imp = models.feature_importance(study.forest, spark=spark).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)


def test_forest_is_reproducible(spark, study):
    again = models.fit_forest(models.training_layout(study.rows("train")))
    a = models.predict(study.forest, study.rows("test")).orderBy("txn_id").collect()
    b = models.predict(again, study.rows("test")).orderBy("txn_id").collect()
    assert a == b


def test_scoring_laws_and_saved_model(spark, study, sf001):
    scored = models.score(study.best, study.split_rows)
    bad = scored.filter((F.abs(F.col("prob_legit") + F.col("prob_fraud") - 1) > 1e-12)
                        | (F.col("confidence") < 50) | (F.col("confidence") > 100)
                        | ((F.col("status") == "FRAUD") != (F.col("prediction") == 1)))
    assert bad.count() == 0
    same = jobs.model_save_load(spark, sf001)
    assert same.filter(~F.col("same")).count() == 0
    assert same.count() == study.test_size


def test_run_summary_text(spark):
    schema = fraud_study._SUMMARY_SCHEMA
    df = spark.createDataFrame([("Random Forest", 0.985, 2000, 1600, 400, 1.6, ["a"]),
                                ("Random Forest", 0.98765, 10, 8, 2, 1.605, ["a"])], schema)
    rows = fraud_study.run_summary(df).collect()
    assert rows[0]["accuracy_text"] == "0.9850" and rows[0]["fraud_rate_text"] == "1.60%"
    assert rows[1]["accuracy_text"] == "0.9877" and rows[1]["fraud_rate_text"] == "1.61%"


def test_fraud_study_summary_laws(spark, study, sf001):
    s = jobs.fraud_study(spark, sf001).collect()[0]
    assembled = jobs.assemble_features(spark, sf001).count()
    assert s["train_size"] + s["test_size"] == assembled
    assert s["accuracy"] == max(study.lr_accuracy, study.rf_accuracy)
    assert s["dataset_size"] == read_table(spark, sf001, "fraud_txn").count()
    assert len(s["features"]) == 7


def _rank_ok(values, got, p, tol=0.01):
    xs = sorted(values)
    n = len(xs)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(xs) if v == got]
    return any(abs(r - target) <= tol * n for r in ranks)

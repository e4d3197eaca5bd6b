"""The model search: its folds, its measure and the laws of its result."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.operators import evaluation, features, models
from forecourt.plans import fraud_model_search
from forecourt.plans.publish import latest


def test_folds_share_each_class_evenly(spark):
    rows = spark.createDataFrame([(i, int(i % 17 == 0)) for i in range(1000)], "txn_id long, is_fraud int")
    for digits in (1, 4):
        dealt = features.stratified_folds(rows, 3, prefix_hex_digits=digits).collect()
        assert sorted(r["txn_id"] for r in dealt) == list(range(1000))
        sizes = Counter((r["is_fraud"], r["fold"]) for r in dealt)
        assert sorted(sizes[(1, f)] for f in range(3)) == [19, 20, 20] and sorted(sizes[(0, f)] for f in range(3)) == [313, 314, 314]
    again = features.stratified_folds(rows.repartition(7), 3).collect()
    assert set(map(tuple, again)) == set(map(tuple, dealt))


def average_precision(scored):
    """By the definition, over all thresholds."""
    frauds, total, before = sum(y for _, y in scored), 0.0, 0
    for p in sorted({p for p, _ in scored}, reverse=True):
        flagged = [y for q, y in scored if q >= p]
        total, before = total + sum(flagged) / len(flagged) * (sum(flagged) - before), sum(flagged)
    return total / frauds if frauds else 0.0


def test_average_precision_equals_its_definition(spark):
    draw = random.Random(5)
    groups = {"ties": [(draw.randrange(6) / 6, int(draw.random() < 0.3)) for _ in range(300)],
              "distinct": [(draw.random(), int(draw.random() < 0.1)) for _ in range(400)],
              "no frauds": [(0.5, 0), (0.2, 0)], "one row": [(0.0, 1)]}
    scored = spark.createDataFrame([(g, p, y) for g, rows in groups.items() for p, y in rows], "g string, probability double, is_fraud int")
    counts = [evaluation.probability_counts(scored.where(F.col("g") == g)).withColumn("g", F.lit(g)) for g in groups]
    together = counts[0].union(counts[1]).union(counts[2]).union(counts[3])
    got = {r["g"]: r["average_precision"] for r in evaluation.average_precision(together, ["g"]).collect()}
    assert got == {g: pytest.approx(average_precision(rows)) for g, rows in groups.items()}


def transactions(spark, larger_amounts=()):
    """Made-up card transactions whose frauds have large amounts and young accounts, more often than others."""
    draw, rows = random.Random(1), []
    for i in range(1500):
        fraud = int(i % 15 == 0)
        amount, age = draw.expovariate(1 / (400 if fraud else 80)), draw.randrange(30, 900 if fraud else 3000)
        rows.append((i, amount, age, draw.randrange(1, 9), 60.0, draw.random() * 48, draw.choice(["gas", "online"]), i % 2, fraud))
    rows = [(*r[:1], r[1] * 9 if r[0] in larger_amounts else r[1], *r[2:]) for r in rows]
    return spark.createDataFrame(rows, "txn_id long, transaction_amount double, account_age_days long, num_transactions_today long, "
                                 "avg_transaction_amount double, time_since_last_transaction double, merchant_category string, "
                                 "weekend_transaction int, is_fraud int")


def test_search_keeps_its_laws(spark, scratch):
    first = transactions(spark)
    found = fraud_model_search.search_fraud_model(first, scratch, trees=5).collect()
    assert [(r["model"], r["weighted"]) for r in found] == fraud_model_search.CANDIDATES
    chosen, = [r for r in found if r["chosen"]]
    assert chosen["cv_score"] == max(r["cv_score"] for r in found)
    assert all((r["test_score"] is None) != r["chosen"] for r in found)
    assert chosen["test_score"] > 1 / 15

    codes, split_rows = fraud_model_search.split_feature_rows(first)
    test = split_rows.where("split = 'test'")
    saved = models.predict(models.load_model(f"{latest(spark, scratch)['folder']}/model"), test)
    assert average_precision([(r["probability"], r["is_fraud"]) for r in saved.collect()]) == pytest.approx(chosen["test_score"])

    # Other amounts in the test rows leave the comparison as it was.
    changed = transactions(spark, {r["txn_id"] for r in test.collect()})
    again = fraud_model_search.search_fraud_model(changed, scratch, trees=5).collect()
    assert [r["cv_score"] for r in again] == [r["cv_score"] for r in found]
    assert [r["test_score"] for r in again] != [r["test_score"] for r in found]


def test_weights_let_classes_count_alike(spark):
    rows = spark.createDataFrame([(i, int(i < 2)) for i in range(10)], "txn_id long, is_fraud int")
    weights = fraud_model_search.with_class_weights(rows).collect()
    assert {r["is_fraud"]: r["row_weight"] for r in weights} == {1: 2.5, 0: 0.625}
    assert sum(r["row_weight"] for r in weights) == 10

"""Features from card holders' histories against a plain loop, and the table of thresholds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from forecourt.operators.card_history import history_features
from forecourt.operators.evaluation import threshold_table
from forecourt.plans import jobs

CARD = "id long, customer_id long, created_at timestamp_ntz, amount long, deleted int, debit_txn int"


def plain_loop(rows):
    found, history = {}, {}
    for i, customer, at, cents, deleted, debit in sorted(rows, key=lambda r: (r[2], r[0])):
        if deleted or not debit or customer is None:
            continue
        seen = history.setdefault(customer, [])
        seen.append((at, cents))
        before = seen[:-1]
        found[i] = (customer, cents / 100, (at.date() - seen[0][0].date()).days, sum(t.date() == at.date() for t, _ in seen),
                    sum(c for _, c in before) / len(before) / 100 if before else None,
                    (at - before[-1][0]).total_seconds() / 3600 if before else None, int(at.weekday() > 4))
    return found


def test_features_match_plain_loop_in_any_order(spark):
    chance = random.Random(6)
    start = dt.datetime(2025, 1, 3)
    # One card holder has most of the sales; some fall on the same moment.
    rows = [(i, chance.choice([1, 1, 1, 2, 3, None]), start + dt.timedelta(minutes=17 * chance.randrange(900), microseconds=chance.randrange(2)),
             chance.randrange(1, 9999), int(chance.random() < 0.1), int(chance.random() < 0.9)) for i in range(600)]
    want = plain_loop(rows)
    for _ in range(2):
        chance.shuffle(rows)
        got = {r[0]: tuple(r)[1:] for r in history_features(spark.createDataFrame(rows, CARD).repartition(7)).collect()}
        assert got.keys() == want.keys()
        for i, row in want.items():
            assert [x is None for x in got[i]] == [x is None for x in row]
            assert [x or 0 for x in got[i]] == pytest.approx([x or 0 for x in row], rel=1e-12), i


def test_thresholds_match_counting(spark):
    chance = random.Random(7)
    # Probabilities on, just above and just below the thresholds are in.
    values = [i / 100 for i in range(101)] + [i / 100 + d for i in range(100) for d in (1e-15, -1e-17)] + [chance.random() for _ in range(200)]
    rows = [(min(1.0, max(0.0, p)), int(chance.random() < p)) for p in values]
    got = threshold_table(spark.createDataFrame(rows, "probability double, is_fraud int")).orderBy("threshold").collect()
    assert len(got) == 100
    for i, row in enumerate(got):
        flagged = [fraud for p, fraud in rows if p > i / 100]
        caught, frauds = sum(flagged), sum(f for _, f in rows)
        precision, recall = caught / len(flagged) if flagged else 0.0, caught / frauds
        f1 = 2 * precision * recall / (precision + recall) if caught else 0.0
        assert tuple(row) == pytest.approx((i / 100, len(flagged), caught, len(flagged) - caught, precision, recall, f1)), i


def test_thresholds_without_rows_or_frauds(spark):
    empty = spark.createDataFrame([], "probability double, is_fraud int")
    assert {tuple(r)[1:] for r in threshold_table(empty).collect()} == {(0, 0, 0, 0.0, 0.0, 0.0)}


def test_scored_sales_and_thresholds_agree_with_the_model(spark, sf0001):
    scored = jobs.card_fraud_scoring(spark, sf0001)
    assert [f.name for f in scored.schema][-3:] == ["prob_fraud", "prediction", "status"]
    rows = scored.collect()
    assert rows and len({r["id"] for r in rows}) == len(rows)
    for r in rows:
        first = r["avg_transaction_amount"] is None
        assert (r["prob_fraud"] is None) == first and (r["status"] is None) == first
        assert first or r["prediction"] == int(r["prob_fraud"] > 0.5)
    table = {r["threshold"]: r for r in jobs.fraud_threshold_table(spark, sf0001).collect()}
    flagged = jobs.select_best_model(spark, sf0001).first()["best_model"]
    model = jobs.forest_fraud_model if flagged == "Random Forest" else jobs.logistic_fraud_model
    assert table[0.5]["flagged"] == model(spark, sf0001).where("prediction = 1").count()

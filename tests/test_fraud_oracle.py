"""Fraud-table profiles, rule evaluation and feature rows against reference SQL."""

from __future__ import annotations

import pytest

from forecourt.operators.sql import reference_sql
from forecourt.plans import jobs
from tests.oracle import assert_same, duck

QUERIES = [
    "table_profile", "preview_rows", "class_distribution", "amount_histogram_by_class",
    "account_age_box_stats", "feature_correlation", "fraud_rate_by_merchant",
    "fraud_rate_by_weekend", "rule_risk_score", "model_accuracy", "confusion_matrix",
    "classification_report", "encode_merchant_category", "assemble_features",
    "stratified_split", "standard_scale",
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql(name, jobs.AS_OF))

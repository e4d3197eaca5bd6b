"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from forecourt.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@contextlib.contextmanager
def _conf(spark, **settings):
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_report_scan_is_filtered_and_pruned(spark, sf001):
    plan = _plan(jobs.coupon_sales(spark, sf001))
    assert "GreaterThanOrEqual(created_at," in plan and "LessThanOrEqual(created_at," in plan
    assert "EqualTo(deleted,0)" in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "<id:bigint" not in schema and ",id:bigint" not in schema
    assert "pan:string" not in schema


def test_dashboard_scans_are_bounded_by_the_range(spark, sf001):
    plan = _plan(jobs.sales_kpis(spark, sf001))
    assert "GreaterThanOrEqual(transacted_at,2025-10-01" in plan
    assert "LessThan(transacted_at,2026-04-01" in plan


def test_per_class_tables_are_broadcast_without_adaptive_execution(spark, sf001):
    with _conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        plan = _plan(jobs.amount_histogram_by_class(spark, sf001))
    assert "BroadcastHashJoin Inner BuildRight" in plan
    assert "Left keys [1]: [is_fraud" in plan


def test_rows_without_ids_are_spread_in_shuffled_joins(spark, sf001):
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                         "spark.sql.adaptive.enabled": "false"}):
        plan = _plan(jobs.discounted_transactions(spark, sf001))
    assert "hashpartitioning(_join_key" in plan
    assert "BroadcastHashJoin" not in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.company_fuel(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_each_table_is_scanned_once(spark, sf001):
    """Reports that need one pass over a table do not read it again."""
    for job, scans in ((jobs.suspected_double_postings, 1), (jobs.fuel_sales_yoy_growth, 4),
                       (jobs.sales_date_bounds, 4), (jobs.discount_by_company_month, 2)):
        lines = _plan(job(spark, sf001)).splitlines()
        assert sum(line.startswith("Location:") for line in lines) == scans, job.__name__

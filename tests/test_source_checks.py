"""Checks of the source tables: planted faults of each kind, and plain counts in DuckDB."""

from __future__ import annotations

import pytest

from forecourt.operators.source_rows import repeated_rows, unmatched_rows
from forecourt.plans import jobs, source_checks
from forecourt.plans.source_checks import check_sources, faulty_rows
from forecourt.schemas import OPERATIONAL_TABLES
from tests.oracle import duck


def test_planted_faults(spark, scratch):
    tables = {
        "company": spark.createDataFrame([(1, "One"), (2, None), (3, "")], "id long, name string"),
        "coupon_booklet": spark.createDataFrame(
            [(1, "A", 1), (1, "A", 1), (1, "A", 1), (2, None, None), (2, None, None), (3, "B", 9), (4, "A", 1)],
            "id long, booklet_number string, company_id long"),
        "coupon": spark.createDataFrame([], "barcode string, coupon_booklet_id long"),
    }
    references = [("coupon_booklet", "company_id", "company"), ("coupon", "coupon_booklet_id", "coupon_booklet")]
    found = {(r["table_name"], r["column_name"], r["check"]): (r["rows"], r["total_rows"])
             for r in check_sources(spark, tables, scratch, references).collect()}
    assert found == {
        ("company", "id", "missing"): (0, 3), ("company", "name", "missing"): (1, 3), ("company", "*", "repeated"): (0, 3),
        ("coupon_booklet", "id", "missing"): (0, 7), ("coupon_booklet", "booklet_number", "missing"): (2, 7),
        ("coupon_booklet", "company_id", "missing"): (2, 7), ("coupon_booklet", "company_id", "unmatched"): (1, 7),
        ("coupon_booklet", "*", "repeated"): (3, 7), ("coupon", "barcode", "missing"): (0, 0),
        ("coupon", "coupon_booklet_id", "missing"): (0, 0), ("coupon", "coupon_booklet_id", "unmatched"): (0, 0),
        ("coupon", "*", "repeated"): (0, 0)}
    unmatched = faulty_rows(spark, scratch, "coupon_booklet", "unmatched", "company_id").collect()
    assert list(map(tuple, unmatched)) == [(3, "B", 9)]
    repeated = faulty_rows(spark, scratch, "coupon_booklet", "repeated").collect()
    assert sorted(map(tuple, repeated)) == [(1, "A", 1, 3), (2, None, None, 2)]


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_matches_plain_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    con = duck(data_dir)
    want = set()
    for table in OPERATIONAL_TABLES:
        total = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})").fetchone()[0]
        want.add((table, "*", "repeated", total - distinct, total))
        for column, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            nulls = con.execute(f'SELECT count(*) FROM {table} WHERE "{column}" IS NULL').fetchone()[0]
            want.add((table, column, "missing", nulls, total))
    for table, column, other in source_checks.REFERENCES:
        total, rows = con.execute(f"SELECT count(*), count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN "
                                  f"(SELECT id FROM {other} WHERE id IS NOT NULL)) FROM {table}").fetchone()
        want.add((table, column, "unmatched", rows, total))
    got = list(map(tuple, jobs.source_checks(spark, data_dir).collect()))
    assert len(got) == len(want) and set(got) == want


def test_only_hashes_and_ids_are_shuffled_to_find_faulty_rows(spark):
    rows = spark.range(1000).selectExpr("id % 990 as id", "repeat('x', 50) as text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found, n in ((repeated_rows(rows), 10), (unmatched_rows(rows, "id", spark.range(985)), 5)):
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
            assert found.count() == n
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

"""Jobs see replaced data, survive stops, and do not depend on the cluster's size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forecourt.operators import features, models
from forecourt.plans import jobs, publish
from forecourt.sources import files
from forecourt.sources.jdbc import DATABASE_TABLES, mysql_url
from forecourt.sources.report_csv import read_report_csv, write_report_csv
from forecourt.schemas import OPERATIONAL_TABLES, REPORT_SCHEMAS
from forecourt.streaming import reports as stream_reports
from tests.conftest import data_root


def replace_file(spark, df, path, staging):
    df.coalesce(1).write.mode("overwrite").parquet(str(staging))
    part = next(p for p in staging.iterdir() if p.name.startswith("part-"))
    os.replace(part, path)


def test_streams_start_afresh_when_a_feed_file_is_replaced(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.01", "card_transaction.parquet"))
    path = tmp_path / "card_transaction.parquet"
    for share in (source.where("id % 3 = 0"), source):
        replace_file(spark, share, path, tmp_path / "staging")
        got = jobs.streaming_card_sales(spark, str(tmp_path))
        assert got.count() == jobs.card_sales(spark, str(tmp_path)).count()


def test_content_tag_follows_the_files(spark, tmp_path):
    (tmp_path / "a").write_text("x")
    first = files.content_tag(spark, str(tmp_path))
    assert first == files.content_tag(spark, str(tmp_path))
    (tmp_path / "b").write_text("y")
    assert files.content_tag(spark, str(tmp_path)) != first


def test_readers_skip_an_unfinished_marker(spark, tmp_path):
    base = str(tmp_path)
    publish.publish(spark, base, "first", {"rows": 1})
    (tmp_path / "_published" / "999999999999999-stopped").write_text("")
    assert publish.latest(spark, base)["run_id"] == "first"


def test_a_stopped_snapshot_does_not_block_the_next(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, 5)], "k int, v int")
    rows.write.parquet(f"{out}/{stream_reports.EPOCH}=0")
    os.makedirs(f"{out}/{stream_reports.SNAPSHOTS}/{0:012d}")
    assert stream_reports.compact(spark, out, ["k"], rows.schema, every=1) == 0
    assert stream_reports.current_report(spark, out, ["k"], rows.schema).collect() == [(1, 5)]


def test_report_csv_keeps_awkward_text(spark, tmp_path):
    """The values are made up to be hard to write as CSV."""
    schema = REPORT_SCHEMAS["expired_coupons_report"]
    text = next(f.name for f in schema.fields if f.dataType.simpleString() == "string")
    values = ["", None, " ", '"', 'a"b', "a,b", "a\nb", "\\", 'x\\"', "''", "NULL"]
    df = spark.createDataFrame([tuple(v if f.name == text else None for f in schema.fields) for v in values], schema)
    write_report_csv(df, str(tmp_path / "r.csv"))
    got = read_report_csv(spark, str(tmp_path / "r.csv"), "expired_coupons_report")
    assert sorted((r[text] for r in got.collect()), key=repr) == sorted(values, key=repr)


def fraud_rows(spark, labels):
    return spark.createDataFrame(
        [(i, [float(i % 7), float(i % 5), 1.0, 2.0, float(i % 3), 0.0, 1.0], y) for i, y in enumerate(labels)],
        f"txn_id long, features array<double>, {features.LABEL} int")


def test_training_layout_does_not_follow_the_cores(spark):
    rows = fraud_rows(spark, [i % 2 for i in range(100)])
    parts = [sorted((F_id, p) for F_id, p in models.training_layout(rows.repartition(n)).select(
        "txn_id", F.spark_partition_id()).collect()) for n in (4, 8)]
    assert parts[0] == parts[1]


def test_a_forest_of_one_class_finds_no_fraud(spark):
    rows = fraud_rows(spark, [0] * 40)
    model = models.fit_forest(models.training_layout(rows), trees=3)
    assert {r["prob_fraud"] for r in models.score(model, rows).collect()} == {0.0}


@pytest.mark.parametrize(("url", "want"), [
    ("jdbc:mariadb://h:3306/db", "jdbc:mysql://h:3306/db?permitMysqlScheme"),
    ("jdbc:mariadb://h/db?useSsl=true", "jdbc:mysql://h/db?useSsl=true&permitMysqlScheme"),
])
def test_mariadb_addresses_get_the_right_quoting(url, want):
    assert mysql_url(url) == want


def test_every_operational_table_has_a_database_table():
    assert set(DATABASE_TABLES) == set(OPERATIONAL_TABLES)

"""The extract over the database readers.  The databases are played by the test tables; only Spark's own reader is left out."""

from __future__ import annotations

import os

import pytest

from forecourt.__main__ import connection
from forecourt.plans import extract, jobs
from forecourt.sources import jdbc

MARIADB = {"url": "jdbc:mariadb://cards.example/fuel", "user": "reader"}
POSTGRES = {"url": "jdbc:postgresql://sites.example/fuel"}


@pytest.fixture()
def databases(spark, odd, monkeypatch):
    """Answers each query from the test tables, with a column more than declared, and keeps its options."""
    asked = []
    names = {(f"public.{table}" if server == "postgres" else table): name for name, (server, table) in jdbc.DATABASE_TABLES.items()}
    tables = extract.load_sources(spark, odd)

    def answer(_, opts):
        asked.append(opts)
        if opts["dbtable"].startswith("("):
            column, table = opts["dbtable"].split("min(")[1].split(")")[0], opts["dbtable"].split(" from ")[1].split(")")[0]
            return tables[names[table]].selectExpr(f"min({column}) as lo", f"max({column}) as hi")
        return tables[names[opts["dbtable"]]].selectExpr("1 as version", "*")

    monkeypatch.setattr(jdbc, "_read", answer)
    return asked


def test_extract_from_databases_equals_extract_from_files(spark, odd, scratch, databases):
    tables = jdbc.read_operational_tables(spark, MARIADB, POSTGRES, num_partitions=12)
    got = extract.run_extract(spark, tables, jobs.AS_OF, os.path.join(scratch, "databases")).collect()
    assert got == extract.run_extract(spark, extract.load_sources(spark, odd), jobs.AS_OF, os.path.join(scratch, "files")).collect()


def test_every_table_is_read_in_parts(spark, databases):
    jdbc.read_operational_tables(spark, MARIADB, POSTGRES, num_partitions=12)
    reads = [opts for opts in databases if not opts["dbtable"].startswith("(")]
    assert len(reads) == 10
    assert {opts["numPartitions"] for opts in reads} == {"12"}
    assert all(opts["lowerBound"] < opts["upperBound"] or opts["lowerBound"].isdigit() for opts in reads)
    assert {opts["url"].split(":")[1] for opts in databases} == {"mysql", "postgresql"}


def test_a_table_without_rows_is_read_whole(spark, databases, monkeypatch):
    monkeypatch.setattr(jdbc, "split_bounds", lambda *_: None)
    jdbc.read_operational_tables(spark, MARIADB, POSTGRES)
    assert all("partitionColumn" not in opts for opts in databases)


def test_passwords_come_from_the_environment(monkeypatch):
    monkeypatch.setenv("MARIADB_PASSWORD", "made-up")
    monkeypatch.delenv("MARIADB_USER", raising=False)
    assert connection("jdbc:x", "MARIADB") == {"url": "jdbc:x", "password": "made-up"}

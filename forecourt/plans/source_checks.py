"""Checks of the source tables before the extract, with the faulty rows written out for correction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.source_rows import missing_values, repeated_rows, unmatched_rows
from forecourt.plans.publish import latest, publish, start_run

#: Table and column that refer to another table's ``id``.
REFERENCES = (
    ("card_transaction", "company_id", "company"),
    ("card_transaction", "customer_id", "card_customer"),
    ("coupon_booklet", "company_id", "company"),
    ("coupon", "coupon_booklet_id", "coupon_booklet"),
)


def check_sources(spark: SparkSession, tables: Mapping[str, DataFrame], out_base: str,
                  references: Sequence[tuple[str, str, str]] = REFERENCES, parallelism: int = 4) -> DataFrame:
    """``(table_name, column_name, check, rows, total_rows)`` for every check, also where no row is faulty.

    ``missing`` counts NULLs in each column, ``unmatched`` rows whose id is unknown to
    the table that it refers to, ``repeated`` (column ``*``) rows beyond the first of
    equal ones.  Unmatched and repeated rows are written under ``out_base`` and published together once all
    checks are done; :func:`faulty_rows` reads them.  The sources stay as they are.
    """
    run_id, folder = start_run(out_base)

    def check(name: str) -> list[tuple[str, str, str, int, int]]:
        df = tables[name]
        counts = missing_values(df).first().asDict()
        total = counts.pop("total_rows")
        found = [(name, column, "missing", rows, total) for column, rows in counts.items()]
        for table, column, other in references:
            if table == name:
                path = f"{folder}/{name}/unmatched_{column}"
                unmatched_rows(df, column, tables[other]).write.parquet(path)
                found.append((name, column, "unmatched", spark.read.schema(df.schema).parquet(path).count(), total))
        path = f"{folder}/{name}/repeated"
        repeated = repeated_rows(df)
        repeated.write.parquet(path)
        extra = spark.read.schema(repeated.schema).parquet(path).agg(F.sum(F.col("copies") - 1)).first()[0]
        return [*found, (name, "*", "repeated", extra or 0, total)]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [row for found in pool.map(check, tables) for row in found]
    publish(spark, out_base, run_id, {"faulty": [[t, c, k] for t, c, k, n, _ in rows if n and k != "missing"]})
    return spark.createDataFrame(
        rows, "table_name string, column_name string, check string, rows bigint, total_rows bigint")


def faulty_rows(spark: SparkSession, out_base: str, table: str, check: str, column: str = "*") -> DataFrame:
    """The rows that the newest published run of :func:`check_sources` wrote for one check."""
    folder = latest(spark, out_base)["folder"]
    return spark.read.parquet(f"{folder}/{table}/{'repeated' if check == 'repeated' else f'unmatched_{column}'}")

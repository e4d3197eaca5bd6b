"""The nightly extract: read the ten operational tables, build and write the
eleven reports for ``as_of``, and publish them together.

Reports are written as CSV (header, no index, whole-second timestamps) into a
fresh run folder and published only when all eleven are written, so a stop
part-way leaves the previous set visible and the next run replaces every
report.  Reports are written by a few concurrent Spark jobs, so small
reports do not leave the cluster idle while a large one runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import as_date
from forecourt.operators import reports
from forecourt.plans.publish import latest, publish, start_run
from forecourt.schemas import OPERATIONAL_TABLES, REPORT_SCHEMAS, SOURCE_SCHEMAS
from forecourt.session import shared_root
from forecourt.sources.report_csv import read_report_csv, write_report_csv
from forecourt.sources.tables import read_table

# File stems of the eleven reports, in the order the extract writes them.
REPORT_STEMS = (
    "coupon_sales",
    "card_sales",
    "site_stock",
    "price_history",
    "swipe_sales",
    "cash_sales",
    "discounted_transactions",
    "expired_coupons_report",
    "lubricants_cash_report",
    "lubricants_card_report",
    "company_fuel_report",
)


class ExtractStopped(RuntimeError):
    """The extract was stopped before all reports were written."""


def load_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ten operational tables, each a lazy scan with its declared schema."""
    return {name: read_table(spark, data_dir, name) for name in OPERATIONAL_TABLES}


def source_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and declared column count of each source table, in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), "rows",
                       F.lit(len(SOURCE_SCHEMAS[name].fields)).alias("columns"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def build_reports(tables: dict[str, DataFrame], as_of: dt.date | str | None) -> dict[str, DataFrame]:
    """The eleven reports for ``as_of``, keyed by file stem."""
    as_of = as_date(as_of)
    t = tables
    out = {
        "coupon_sales": reports.coupon_sales(t["coupon_transaction"], as_of),
        "card_sales": reports.card_sales(t["card_transaction"], as_of),
        "site_stock": reports.closing_stock(t["site_stock"], as_of),
        "price_history": reports.price_history(t["price_comparisons"], as_of),
        "swipe_sales": reports.swipe_sales(t["swipe_transaction"], as_of),
        "cash_sales": reports.cash_sales(t["cash_sale"], as_of),
        "discounted_transactions": reports.discounted_transactions(
            t["card_transaction"], t["company"], t["card_customer"], as_of),
        "expired_coupons_report": reports.expired_coupons(
            t["coupon"], t["coupon_booklet"], t["company"], as_of),
        "lubricants_cash_report": reports.lubricants_cash(t["cash_sale"], as_of),
        "lubricants_card_report": reports.lubricants_card(t["card_transaction"], as_of),
        "company_fuel_report": reports.company_fuel(t["company"], t["card_transaction"], as_of),
    }
    return {stem: out[stem] for stem in REPORT_STEMS}


def report_path(folder: str, stem: str) -> str:
    return f"{folder}/{stem}.csv"


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    schema = T.StructType([T.StructField("report", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame([(s, counts[s]) for s in REPORT_STEMS if s in counts], schema)


def run_extract(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date | str | None,
                out_base: str, parallelism: int = 4, stop_after: int | None = None,
                built: dict[str, DataFrame] | None = None,
                stems: Sequence[str] = REPORT_STEMS) -> DataFrame:
    """Build, write and publish the reports ``stems``; returns ``(report, rows)``.

    Row counts are read back from the written files.  ``stop_after`` stops
    the run, as a crash would, after that many reports are written and
    before anything is published.  ``built`` are the reports, if the caller
    has them already.
    """
    as_of = as_date(as_of)
    built = built or build_reports(tables, as_of)
    run_id, folder = start_run(out_base)

    def write(stem: str) -> tuple[str, int]:
        path = report_path(folder, stem)
        write_report_csv(built[stem], path)
        return stem, read_report_csv(spark, path, stem).count()

    if stop_after is not None:
        for stem in stems[:stop_after]:
            write(stem)
        raise ExtractStopped(f"stopped after {stop_after} of {len(stems)} reports")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = dict(pool.map(write, stems))
    publish(spark, out_base, run_id, {"as_of": as_of.isoformat(), "rows": counts})
    return _counts_frame(spark, counts)


def published_reports(spark: SparkSession, out_base: str) -> dict[str, str]:
    """Paths of the reports of the newest published extract, keyed by stem."""
    manifest = latest(spark, out_base)
    if manifest is None:
        raise FileNotFoundError(f"no published extract under {out_base}")
    return {stem: report_path(manifest["folder"], stem) for stem in REPORT_STEMS
            if stem in manifest["rows"]}


def read_published_counts(spark: SparkSession, out_base: str) -> DataFrame:
    """``(report, rows)`` of the newest published extract, counted from its files."""
    paths = published_reports(spark, out_base)
    parts = [read_report_csv(spark, paths[stem], stem).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(stem).alias("report"), "rows") for stem in REPORT_STEMS]
    return reduce(DataFrame.unionByName, parts)


def extract_restart_drill(spark: SparkSession, tables: dict[str, DataFrame],
                          as_of: dt.date | str | None, out_base: str,
                          stop_after: int = 5) -> DataFrame:
    """Stop an extract part-way, start it again, and read back what is published.

    The stopped run publishes nothing; the rerun writes a complete new set
    and publishes it, so readers never see partial, doubled or stale rows.
    """
    try:
        run_extract(spark, tables, as_of, out_base, stop_after=stop_after)
    except ExtractStopped:
        pass
    run_extract(spark, tables, as_of, out_base)
    return read_published_counts(spark, out_base)


def _as_written(df: DataFrame) -> DataFrame:
    """A report as its CSV holds it: timestamps in whole seconds."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss").cast(T.TimestampNTZType())
        cols.append(c.alias(f.name))
    return df.select(*cols)


def compare_multisets(written: DataFrame, read: DataFrame) -> tuple[int, int, bool]:
    """Rows of each side and whether they are equal as multisets, in one job.

    Both sides are tagged, stacked and grouped by every column (NULLs group
    together); a group whose two counts differ is a mismatch.
    """
    cols = [f"`{c}`" for c in written.columns]
    one, zero = F.lit(1).cast(T.LongType()), F.lit(0).cast(T.LongType())
    stacked = (written.select(*cols, one.alias("_w"), zero.alias("_r"))
               .unionByName(read.select(*cols, zero.alias("_w"), one.alias("_r"))))
    groups = stacked.groupBy(*cols).agg(F.sum("_w").alias("_w"), F.sum("_r").alias("_r"))
    row = groups.agg(
        F.coalesce(F.sum("_w"), zero).alias("w"),
        F.coalesce(F.sum("_r"), zero).alias("r"),
        F.coalesce(F.sum(F.when(F.col("_w") != F.col("_r"), 1).otherwise(0)), zero).alias("bad"),
    ).collect()[0]
    return int(row["w"]), int(row["r"]), row["bad"] == 0


def csv_round_trip(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date | str | None,
                   out_base: str, parallelism: int = 4) -> DataFrame:
    """Write the reports as CSV, read them back typed, and compare as multisets.

    One row per report: rows written, rows read, and whether the rows read
    equal the rows written (as the file holds them) with repeats counted.
    """
    as_of = as_date(as_of)
    shared_root(spark)
    reports_now = build_reports(tables, as_of)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        # Computed once: the files are written from these rows and compared with them.
        built = dict(zip(reports_now, pool.map(lambda df: df.checkpoint(), reports_now.values()), strict=True))
    run_extract(spark, tables, as_of, out_base, parallelism=parallelism, built=built)
    paths = published_reports(spark, out_base)

    def check(stem: str) -> tuple[str, int, int, bool]:
        written = _as_written(built[stem])
        read = _as_written(read_report_csv(spark, paths[stem], stem))
        return (stem, *compare_multisets(written, read))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(check, REPORT_STEMS))
    schema = T.StructType([T.StructField("report", T.StringType()),
                           T.StructField("rows_written", T.LongType()),
                           T.StructField("rows_read", T.LongType()),
                           T.StructField("same", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def report_schema(stem: str) -> T.StructType:
    return REPORT_SCHEMAS[stem]

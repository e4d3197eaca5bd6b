"""Command line: run one job over a data folder and write or show its result.

    python -m forecourt list
    python -m forecourt run coupon_sales --data /data/fuel --out /data/out/coupon_sales
    python -m forecourt run sales_kpis --data /data/fuel --show 20
    python -m forecourt run card_sales --data /data/fuel --as-of 2026-06-30 --show 5
    python -m forecourt extract --mariadb jdbc:mariadb://host/fuel --postgres jdbc:postgresql://host/fuel --out /data/extract

``--data`` holds the tables as ``<name>.parquet``.  ``--out`` writes the
result as Parquet (``--format csv`` for report CSV).  ``extract`` reads the
tables from the two databases instead and publishes the reports under ``--out``; users and
passwords come from the environment (``MARIADB_USER``, ``MARIADB_PASSWORD``,
``POSTGRES_USER``, ``POSTGRES_PASSWORD``).  Spark settings come from
``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys

from forecourt.plans import jobs
from forecourt.plans.extract import run_extract
from forecourt.session import build_session
from forecourt.sources.jdbc import read_operational_tables
from forecourt.sources.report_csv import write_report_csv


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def set_dates(as_of: str | None, start: str | None, end: str | None) -> None:
    """Set the report date and dashboard range the jobs read when they run."""
    jobs.AS_OF = dt.date.fromisoformat(as_of) if as_of else dt.date.today()
    if not end:
        jobs.RANGE_END = jobs.AS_OF
    if start:
        jobs.RANGE_START = dt.date.fromisoformat(start)
    if end:
        jobs.RANGE_END = dt.date.fromisoformat(end)
    if jobs.RANGE_START > jobs.RANGE_END:
        raise SystemExit("the range starts after it ends")


def connection(url: str, name: str) -> dict[str, str]:
    """Address, user and password of a database; the last two from the environment, where they are set."""
    found = {"url": url, "user": os.environ.get(f"{name}_USER"), "password": os.environ.get(f"{name}_PASSWORD")}
    return {key: value for key, value in found.items() if value is not None}


def extract_databases(args: argparse.Namespace) -> None:
    """Publish the reports from the databases and print their row counts."""
    spark = build_session("forecourt-extract", conf=dict(item.split("=", 1) for item in args.conf))
    tables = read_operational_tables(spark, connection(args.mariadb, "MARIADB"), connection(args.postgres, "POSTGRES"),
                                     num_partitions=args.connections)
    run_extract(spark, tables, args.as_of, args.out).show(truncate=False)
    spark.stop()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forecourt")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    run.add_argument("--as-of", help="report date, yyyy-mm-dd (default: today)")
    run.add_argument("--start", help="dashboard range start, yyyy-mm-dd")
    run.add_argument("--end", help="dashboard range end, yyyy-mm-dd")
    databases = sub.add_parser("extract", help="publish the reports from the databases")
    databases.add_argument("--mariadb", required=True, help="JDBC address of the card and coupon database")
    databases.add_argument("--postgres", required=True, help="JDBC address of the cash, swipe, stock and price database")
    databases.add_argument("--out", required=True, help="publish the reports under this folder")
    databases.add_argument("--connections", type=int, default=64, help="parallel queries a table")
    databases.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    databases.add_argument("--as-of", help="report date, yyyy-mm-dd (default: today)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.command == "extract":
        extract_databases(args)
        return 0
    set_dates(args.as_of, args.start, args.end)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"forecourt-{args.job}", conf=conf)
    df = getattr(jobs, args.job)(spark, args.data)
    if args.out:
        if args.format == "csv":
            write_report_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

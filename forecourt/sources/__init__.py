"""Readers and writers: declared-schema tables, JDBC, report CSV, in-memory rows."""

from forecourt.sources.jdbc import jdbc_options, read_mariadb, read_postgres
from forecourt.sources.report_csv import coerce_dates, read_report_csv, write_report_csv
from forecourt.sources.rows import table_from_rows
from forecourt.sources.tables import load_tables, read_table

__all__ = [
    "coerce_dates",
    "jdbc_options",
    "load_tables",
    "read_mariadb",
    "read_postgres",
    "read_report_csv",
    "read_table",
    "table_from_rows",
    "write_report_csv",
]

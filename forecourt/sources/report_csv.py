"""Report CSV files, as the extract writes them and the dashboard loads them.

Reports are written with a header row and no index, replacing the previous
output, with timestamps as ``yyyy-MM-dd HH:mm:ss`` (whole seconds).  They are
read back with their declared schema; the date column is read as text and
parsed with ``try_cast``, so a value that does not parse becomes NULL
instead of failing the load, and a header-only file gives an empty, typed
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.schemas import REPORT_DATE_COLUMNS, REPORT_SCHEMAS

# Quotes in a value are doubled, as other CSV readers expect.  Written files
# leave NULL empty and put empty text in quotes; reading with a marker that no
# value has keeps the two apart.
QUOTING = {"quote": '"', "escape": '"'}
NO_VALUE = "\u0001"

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing whatever is at ``path``."""
    (df.write.mode("overwrite")
       .option("header", True)
       .options(**QUOTING)
       .option("timestampNTZFormat", TIMESTAMP_TEXT)
       .option("timestampFormat", TIMESTAMP_TEXT)
       .option("dateFormat", DATE_TEXT)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def coerce_dates(df: DataFrame, col: str, dtype: T.DataType = T.DateType()) -> DataFrame:
    """Parse a text column into ``dtype``; values that do not parse become NULL."""
    return df.withColumn(col, F.col(col).cast(T.StringType()).try_cast(dtype))


def read_report_csv(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Read a written report with its declared schema, parsing its date column."""
    schema = REPORT_SCHEMAS[report]
    date_col = REPORT_DATE_COLUMNS[report]
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == date_col else f.dataType, True)
        for f in schema.fields
    ])
    raw = (spark.read.schema(text_schema)
           .option("header", True)
           .option("mode", "PERMISSIVE")
           .option("multiLine", True)
           .options(**QUOTING)
           .option("nullValue", NO_VALUE)
           .csv(path))
    return coerce_dates(raw, date_col, schema[date_col].dataType)

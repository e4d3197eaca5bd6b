"""What changed between two published extracts: rows added, removed and corrected, per report and day.

Both versions of a report are stacked and grouped by all columns, so rows that are equal in both
cancel out before anything else happens, repeated ones as often as they are repeated.  Only what is
left over is matched by the report's key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import at_midnight
from forecourt.plans.extract import REPORT_STEMS, published_reports, run_extract
from forecourt.plans.publish import publish, start_run
from forecourt.schemas import REPORT_DATE_COLUMNS
from forecourt.sources.report_csv import read_report_csv

#: The columns that tell a report's rows apart; the other reports list single sales, which have no key.
REPORT_KEYS: dict[str, tuple[str, ...]] = {
    "coupon_sales": ("sale_date", "service_station_id", "service_station_name", "product"),
    "card_sales": ("sale_date", "service_station_id", "service_station_name", "product"),
    "site_stock": ("date", "service_station", "product"),
    "price_history": ("date", "site", "product"),
    "swipe_sales": ("sale_date", "site_id", "product"),
    "cash_sales": ("sale_date", "site_id", "site_name", "product"),
    "expired_coupons_report": ("barcode",),
    "company_fuel_report": ("date", "company_name"),
}
TOLERANCE = 1e-9


def entered_by(tables: Mapping[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The source tables as the extract of ``as_of`` found them: without cash sales that were entered later."""
    entered = F.col("created_at").isNull() | (F.col("created_at") <= at_midnight(as_of))
    return {**tables, "cash_sale": tables["cash_sale"].where(entered)}


def same_value(field: T.StructField) -> Column:
    """Whether a column is equal before and after: NULL equals NULL, and doubles may differ by rounding."""
    before, after = F.col("before")[field.name], F.col("after")[field.name]
    if not isinstance(field.dataType, T.DoubleType):
        return before.eqNullSafe(after)
    near = F.abs(before - after) <= TOLERANCE * F.greatest(F.abs(before), F.abs(after))
    return before.eqNullSafe(after) | F.coalesce(near, F.lit(False))


def report_changes(before: DataFrame, after: DataFrame, date_column: str, key: Sequence[str] = ()) -> DataFrame:
    """``(date, change, copies, before, after)``: the rows of one report that differ between two versions.

    ``change`` is ``added``, ``removed`` or ``changed``; ``before`` and ``after`` hold the row in either
    version, NULL where it has none.  ``copies`` says how many equal rows one stands for.  Rows
    with the same key are matched one to one, in the order of their columns; a NULL is a key value like any other.
    Without a key nothing counts as changed.  A row of which the day has moved counts on its new day.
    """
    columns = before.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    stacked = before.select(row.alias("row"), F.lit(-1).alias("n")).unionByName(
        after.select(*columns).select(row.alias("row"), F.lit(1).alias("n")))
    left = stacked.groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0")
    old, new = F.when(F.col("n") < 0, F.col("row")), F.when(F.col("n") > 0, F.col("row"))
    if key:
        values = [F.col("row")[k] for k in key]
        copies = left.select("row", F.signum("n").alias("n"), F.explode(F.sequence(F.lit(1), F.abs("n"))).alias("copy"))
        place = F.row_number().over(Window.partitionBy(*values, "n").orderBy("row", "copy"))
        pairs = (copies.withColumn("place", place).groupBy(*[v.alias(f"key{i}") for i, v in enumerate(values)], "place")
                 .agg(F.first(old, ignorenulls=True).alias("before"), F.first(new, ignorenulls=True).alias("after"))
                 .withColumn("copies", F.lit(1).cast("long")))
        same = reduce(Column.__and__, map(same_value, before.schema.fields))
        pairs = pairs.where(F.col("before").isNull() | F.col("after").isNull() | ~same)
    else:
        pairs = left.select(old.alias("before"), new.alias("after"), F.abs("n").alias("copies"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    day = F.to_date(F.coalesce("after", "before")[date_column])
    return pairs.select(day.alias("date"), change.alias("change"), "copies", "before", "after")


def count_changes(after: DataFrame, changes: DataFrame, date_column: str) -> DataFrame:
    """``(date, added, removed, changed, unchanged)``, from the later version's rows and its ``report_changes``."""
    kinds = ("added", "removed", "changed")
    rows = after.select(F.to_date(date_column).alias("date"), F.lit("rows").alias("change"), F.lit(1).cast("long").alias("copies"))
    counted = rows.unionByName(changes.select("date", "change", "copies")).groupBy("date").agg(
        *[F.sum(F.when(F.col("change") == kind, F.col("copies")).otherwise(0)).alias(kind) for kind in (*kinds, "rows")])
    return counted.select("date", *kinds, (F.col("rows") - F.col("added") - F.col("changed")).alias("unchanged"))


def compare_extracts(spark: SparkSession, before: Mapping[str, str], after: Mapping[str, str], out_base: str,
                     parallelism: int = 2) -> DataFrame:
    """Counts per report and day of what changed between two extracts, given as paths of their reports.

    The changed rows themselves are published under ``out_base``, one Parquet folder a report, with the
    counts beside them.
    """
    run_id, folder = start_run(out_base)

    def compare(stem: str) -> str:
        date_column = REPORT_DATE_COLUMNS[stem]
        later = read_report_csv(spark, after[stem], stem)
        report_changes(read_report_csv(spark, before[stem], stem), later, date_column,
                       REPORT_KEYS.get(stem, ())).write.parquet(f"{folder}/{stem}")
        counts = count_changes(later, spark.read.parquet(f"{folder}/{stem}"), date_column)
        counts.select(F.lit(stem).alias("report"), "*").write.parquet(f"{folder}/counts/{stem}")
        return f"{folder}/counts/{stem}"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(compare, [stem for stem in REPORT_STEMS if stem in before and stem in after]))
    publish(spark, out_base, run_id, {"before": dict(before), "after": dict(after)})
    return spark.read.parquet(*counts)


def extract_changes(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: dt.date, out_base: str,
                    previous_as_of: dt.date | None = None) -> DataFrame:
    """Publish the extract for two dates, by default ``as_of`` and the day before, and compare them."""
    published = []
    for day in (previous_as_of or as_of - dt.timedelta(days=1), as_of):
        run_extract(spark, entered_by(tables, day), day, f"{out_base}/extracts")
        published.append(published_reports(spark, f"{out_base}/extracts"))
    return compare_extracts(spark, *published, f"{out_base}/changes")

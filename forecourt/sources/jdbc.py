"""JDBC sources for the two operational databases.

Reads are split into ``num_partitions`` parallel range queries over a
numeric or time column (``partitionColumn`` with bounds), so a large table is
fetched by many executors at once instead of one.  The bounds only share out the rows; none are
left out.  Connection settings come from the caller; nothing is built in.  Timestamps are read without a zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.schemas import SOURCE_SCHEMAS


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, partition_column: str | None = None,
                 lower_bound: str | int | None = None, upper_bound: str | int | None = None,
                 num_partitions: int | None = None, fetch_size: int = 10_000,
                 custom_schema: str | None = None) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")``; a split read needs all four split options."""
    opts: dict[str, str] = {
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    if custom_schema is not None:
        opts["customSchema"] = custom_schema
    split = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(v is not None for v in split):
        if any(v is None for v in split):
            raise ValueError("a split read needs partition_column, both bounds and num_partitions")
        opts.update(
            partitionColumn=str(partition_column),
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


#: Server and table there of each operational table.
DATABASE_TABLES = {
    "coupon_transaction": ("mariadb", "coupon_transaction"),
    "card_transaction": ("mariadb", "transaction"),
    "company": ("mariadb", "company"),
    "card_customer": ("mariadb", "customer"),
    "coupon": ("mariadb", "coupon"),
    "coupon_booklet": ("mariadb", "coupon_booklet"),
    "cash_sale": ("postgres", "cash_sale"),
    "site_stock": ("postgres", "site_stock"),
    "swipe_transaction": ("postgres", "transactions"),
    "price_comparisons": ("postgres", "price_comparisons"),
}


#: The column by which each table's read is split.
SPLIT_COLUMNS = {
    "coupon_transaction": "id",
    "card_transaction": "id",
    "company": "id",
    "card_customer": "id",
    "coupon": "coupon_booklet_id",
    "coupon_booklet": "id",
    "cash_sale": "transacted_at",
    "site_stock": "date",
    "swipe_transaction": "created_at",
    "price_comparisons": "date",
}


def _read(spark: SparkSession, opts: dict[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**opts).load()


def mysql_url(url: str) -> str:
    """The ``jdbc:mysql:`` form of a MariaDB address, which the MariaDB driver accepts too.

    Spark picks its way of quoting names by the address: for ``jdbc:mariadb:``
    it puts columns in double quotes, which MariaDB reads as text.
    """
    if not url.startswith("jdbc:mariadb:"):
        return url
    joint = "&" if "?" in url else "?"
    return f"jdbc:mysql:{url.removeprefix('jdbc:mariadb:')}{joint}permitMysqlScheme"


def with_declared_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns, cast to their declared types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def split_bounds(spark: SparkSession, conn: Mapping[str, str | int], table: str, column: str) -> tuple[str, str] | None:
    """Least and greatest value of a column, asked of the database; None if it has no two different ones.

    ``table`` is the name there, with its schema where it needs one.
    """
    usual = "org.mariadb.jdbc.Driver" if str(conn["url"]).startswith("jdbc:mariadb:") else "org.postgresql.Driver"
    ends = _read(spark, jdbc_options(mysql_url(str(conn["url"])), f"(select min({column}) as lo, max({column}) as hi from {table}) ends",
                                     user=conn.get("user"), password=conn.get("password"),
                                     driver=str(conn.get("driver", usual)))).first()
    return None if ends is None or ends["lo"] == ends["hi"] else (str(ends["lo"]), str(ends["hi"]))


def read_operational_tables(spark: SparkSession, mariadb: Mapping[str, str | int], postgres: Mapping[str, str | int],
                            num_partitions: int = 64) -> dict[str, DataFrame]:
    """The ten operational tables by the names and types that the extract uses, as lazy reads.

    Each is read by ``num_partitions`` queries over ranges of its column in :data:`SPLIT_COLUMNS`; its ends are asked
    first.  That is also how many connections a server gets for one table.
    """
    found = {}
    for name, (server, table) in DATABASE_TABLES.items():
        conn, read, place = (mariadb, read_mariadb, table) if server == "mariadb" else (postgres, read_postgres, f"public.{table}")
        ends = split_bounds(spark, conn, place, SPLIT_COLUMNS[name]) if num_partitions > 1 else None
        split = {} if ends is None else {"partition_column": SPLIT_COLUMNS[name], "lower_bound": ends[0],
                                         "upper_bound": ends[1], "num_partitions": num_partitions}
        found[name] = with_declared_types(read(spark, conn, table, **split), SOURCE_SCHEMAS[name])
    return found


def read_mariadb(spark: SparkSession, conn: Mapping[str, str | int], table: str, **split) -> DataFrame:
    """Read a MariaDB table (card, coupon, company, customer and booklet tables).

    ``conn`` holds ``url`` (``jdbc:mariadb://host:port/db``) and optionally
    ``user``, ``password`` and ``driver``.
    """
    opts = jdbc_options(mysql_url(str(conn["url"])), table,
                        user=conn.get("user"), password=conn.get("password"),
                        driver=str(conn.get("driver", "org.mariadb.jdbc.Driver")), **split)
    return _read(spark, opts)


def read_postgres(spark: SparkSession, conn: Mapping[str, str | int], table: str,
                  schema: str = "public", **split) -> DataFrame:
    """Read a PostgreSQL table (cash, stock, swipe and price tables) from ``schema``."""
    opts = jdbc_options(str(conn["url"]), f"{schema}.{table}",
                        user=conn.get("user"), password=conn.get("password"),
                        driver=str(conn.get("driver", "org.postgresql.Driver")), **split)
    return _read(spark, opts)

"""Declared schemas of the operational tables and of the written reports.

Every source is read with these schemas instead of inferring them.  Money
held in whole cents is ``bigint``; litres are exact ``decimal(18,6)``;
timestamps carry no time zone (``timestamp_ntz``).  A user with the real
database DDL changes the types here, in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
CENTS = T.LongType()
VOLUME = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "company": _schema(("id", T.LongType()), ("name", T.StringType())),
    "card_customer": _schema(("id", T.LongType()), ("first_name", T.StringType())),
    "coupon_booklet": _schema(
        ("id", T.LongType()),
        ("booklet_number", T.StringType()),
        ("company_id", T.LongType()),
    ),
    "coupon": _schema(
        ("barcode", T.StringType()),
        ("coupon_booklet_id", T.LongType()),
        ("activation_date", TS),
        ("status", T.StringType()),
    ),
    "card_transaction": _schema(
        ("id", T.LongType()),
        ("created_at", TS),
        ("service_station_id", T.LongType()),
        ("service_station", T.StringType()),
        ("product", T.StringType()),
        ("litres", VOLUME),
        ("amount", CENTS),
        ("unit_price", CENTS),
        ("deleted", T.IntegerType()),
        ("debit_txn", T.IntegerType()),
        ("company_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("description", T.StringType()),
        ("discount", CENTS),
        ("discount_type", T.StringType()),
        ("discount_litre", T.DecimalType(12, 2)),
        ("pan", T.StringType()),
        ("tid", T.StringType()),
        ("transaction_type", T.StringType()),
    ),
    "coupon_transaction": _schema(
        ("id", T.LongType()),
        ("created_at", TS),
        ("service_station_id", T.LongType()),
        ("service_station_name", T.StringType()),
        ("product", T.StringType()),
        ("litres", VOLUME),
        ("amount", CENTS),
        ("unit_price", CENTS),
        ("deleted", T.IntegerType()),
        ("response_description", T.StringType()),
    ),
    "cash_sale": _schema(
        ("transacted_at", TS),
        ("created_at", TS),
        ("service_stationid", T.LongType()),
        ("service_station", T.StringType()),
        ("product", T.StringType()),
        ("litres", VOLUME),
        ("amount", CENTS),
    ),
    "swipe_transaction": _schema(
        ("created_at", TS),
        ("site", T.StringType()),
        ("product", T.StringType()),
        ("litres", T.LongType()),
        ("amount", CENTS),
        ("type", T.StringType()),
    ),
    "site_stock": _schema(
        ("date", T.DateType()),
        ("service_station", T.StringType()),
        ("product", T.StringType()),
        ("amount", VOLUME),
    ),
    "price_comparisons": _schema(
        ("date", T.DateType()),
        ("site", T.StringType()),
        ("product", T.StringType()),
        ("competitor_price", T.DecimalType(12, 4)),
        ("competitor", T.StringType()),
    ),
}

FRAUD_SCHEMA = _schema(
    ("txn_id", T.LongType()),
    ("transaction_amount", T.DoubleType()),
    ("account_age_days", T.LongType()),
    ("num_transactions_today", T.LongType()),
    ("avg_transaction_amount", T.DoubleType()),
    ("time_since_last_transaction", T.DoubleType()),
    ("merchant_category", T.StringType()),
    ("weekend_transaction", T.IntegerType()),
    ("is_fraud", T.IntegerType()),
)

ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, "fraud_txn": FRAUD_SCHEMA}

# The ten operational tables the nightly extract reads.
OPERATIONAL_TABLES = (
    "coupon_transaction",
    "card_transaction",
    "cash_sale",
    "swipe_transaction",
    "site_stock",
    "price_comparisons",
    "company",
    "card_customer",
    "coupon",
    "coupon_booklet",
)

D = T.DoubleType()
_STATION_REPORT = (
    ("sale_date", T.DateType()),
    ("service_station_id", T.LongType()),
    ("service_station_name", T.StringType()),
    ("product", T.StringType()),
    ("total_litres", D),
    ("total_amount", D),
    ("avg_price", D),
)

# Column layout of each written report, keyed by the report's file stem.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "coupon_sales": _schema(*_STATION_REPORT),
    "card_sales": _schema(*_STATION_REPORT),
    "cash_sales": _schema(
        ("sale_date", T.DateType()),
        ("site_id", T.LongType()),
        ("site_name", T.StringType()),
        ("product", T.StringType()),
        ("total_litres", D),
        ("total_amount", D),
        ("avg_price", D),
    ),
    "swipe_sales": _schema(
        ("sale_date", T.DateType()),
        ("site_id", T.StringType()),
        ("site_name", T.StringType()),
        ("product", T.StringType()),
        ("total_litres", D),
        ("total_amount", D),
        ("avg_price", D),
    ),
    "site_stock": _schema(
        ("date", T.DateType()),
        ("service_station", T.StringType()),
        ("product", T.StringType()),
        ("closing_stock_litres", D),
    ),
    "price_history": _schema(
        ("date", T.DateType()),
        ("site", T.StringType()),
        ("product", T.StringType()),
        ("price", D),
    ),
    "discounted_transactions": _schema(
        ("created_at", TS),
        ("name", T.StringType()),
        ("first_name", T.StringType()),
        ("description", T.StringType()),
        ("amount", D),
        ("discount", D),
        ("discount_type", T.StringType()),
        ("litres", D),
        ("pan", T.StringType()),
        ("unit_price", D),
        ("discount_litre", D),
    ),
    "expired_coupons_report": _schema(
        ("barcode", T.StringType()),
        ("booklet_number", T.StringType()),
        ("activation_date", TS),
        ("company_name", T.StringType()),
        ("coupon_status", T.StringType()),
    ),
    "lubricants_cash_report": _schema(
        ("created_at", TS), ("product", T.StringType()), ("amount", T.LongType())
    ),
    "lubricants_card_report": _schema(
        ("created_at", TS),
        ("description", T.StringType()),
        ("product", T.StringType()),
        ("amount", D),
    ),
    "company_fuel_report": _schema(
        ("date", T.DateType()),
        ("company_name", T.StringType()),
        *[
            (f"{bucket}_{measure}", D)
            for bucket in ("diesel_usd", "diesel_litres", "petrol_usd", "petrol_litres")
            for measure in ("amount", "litres")
        ],
    ),
}

# The date or time column the dashboard parses when it loads each report.
REPORT_DATE_COLUMNS: dict[str, str] = {
    "coupon_sales": "sale_date",
    "card_sales": "sale_date",
    "cash_sales": "sale_date",
    "swipe_sales": "sale_date",
    "site_stock": "date",
    "price_history": "date",
    "discounted_transactions": "created_at",
    "expired_coupons_report": "activation_date",
    "lubricants_cash_report": "created_at",
    "lubricants_card_report": "created_at",
    "company_fuel_report": "date",
}

"""The eleven operational reports of the nightly extract.

Each report takes its source tables and ``as_of`` (the report date) and
returns a lazy DataFrame.  ``lo`` is ``as_of`` minus ``look_back_days``
(300).  The filters differ from report to report on purpose, as the source
systems differ:

* Card and coupon sales end at ``as_of 00:00:00``; cash and swipe sales have
  no upper bound, so later rows stay.
* Card and coupon text tests ignore case; cash and swipe tests keep it.
* Coupon and card ``avg_price`` is the plain mean of ``unit_price``; cash and
  swipe ``avg_price`` is a ratio of sums rounded half away from zero.
* Units are those of each source: cash ``avg_price`` stays in cents per
  litre, swipe amounts are local currency.

Filters are plain column predicates, so timestamp ranges and equality tests
reach the Parquet scan; aggregations are map-side combined before the
shuffle on the report key, which keeps hot stations or companies cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import (
    as_date,
    at_midnight,
    cents_to_units,
    contains_any_case,
    contains_exact_case,
    decimal_sum,
    from_look_back,
    in_look_back,
    months_before,
    rounded_ratio,
)
from forecourt.functions.dates import DEFAULT_LOOK_BACK_DAYS
from forecourt.operators.joins import left_join_spreading_nulls

DateLike = dt.date | str | None

# Product rules of the company fuel buckets, matched ignoring case.  A product
# may fall in several buckets; a product in none adds zeros.
COMPANY_FUEL_BUCKETS: dict[str, dict[str, tuple[str, ...]]] = {
    "diesel_usd": {
        "contains": ("USD DIESEL",),
        "equals": ("CRIPPS DIESEL USD", "GRANITESIDE DIESEL USD"),
    },
    "diesel_litres": {"contains": ("DIESEL LITRES",), "equals": ()},
    "petrol_usd": {"contains": ("USD PETROL",), "equals": ()},
    "petrol_litres": {"contains": ("PETROL LITRES",), "equals": ()},
}


def _station_day_measures(price_col: str = "unit_price") -> list:
    return [
        decimal_sum("litres").alias("total_litres"),
        cents_to_units(F.sum("amount")).alias("total_amount"),
        cents_to_units(F.avg(price_col)).alias("avg_price"),
    ]


def coupon_sales_rows(coupon_transaction: DataFrame, as_of: DateLike = None,
                      look_back_days: int = DEFAULT_LOOK_BACK_DAYS,
                      success_text: str = "success") -> DataFrame:
    """Redemptions that the coupon sales report sums.

    Keeps undeleted redemptions whose response contains ``success`` in any
    case (``'Unsuccessful'`` passes, as in the source system) and whose
    ``created_at`` lies in the look-back.  Resubmitted redemptions count each
    time.
    """
    return coupon_transaction.filter(
        (F.col("deleted") == 0)
        & contains_any_case(F.col("response_description"), success_text)
        & in_look_back(F.col("created_at"), as_date(as_of), look_back_days)
    )


def coupon_sales(coupon_transaction: DataFrame, as_of: DateLike = None,
                 look_back_days: int = DEFAULT_LOOK_BACK_DAYS,
                 success_text: str = "success") -> DataFrame:
    """Daily coupon fuel sales per station and product, over :func:`coupon_sales_rows`."""
    kept = coupon_sales_rows(coupon_transaction, as_of, look_back_days, success_text)
    return (kept.groupBy(F.to_date("created_at").alias("sale_date"), "service_station_id",
                         "service_station_name", "product")
                .agg(*_station_day_measures()))


def card_sales_rows(card_transaction: DataFrame, as_of: DateLike = None,
                    look_back_days: int = DEFAULT_LOOK_BACK_DAYS) -> DataFrame:
    """Card rows that the card sales report sums, any product.

    Keeps undeleted debit transactions in the look-back; double postings
    count twice, as the source holds them.
    """
    return card_transaction.filter(
        (F.col("deleted") == 0)
        & (F.col("debit_txn") == 1)
        & in_look_back(F.col("created_at"), as_date(as_of), look_back_days)
    )


def card_sales(card_transaction: DataFrame, as_of: DateLike = None,
               look_back_days: int = DEFAULT_LOOK_BACK_DAYS) -> DataFrame:
    """Daily card sales per station and product, over :func:`card_sales_rows`."""
    kept = card_sales_rows(card_transaction, as_of, look_back_days)
    return (kept.groupBy(F.to_date("created_at").alias("sale_date"), "service_station_id",
                         F.col("service_station").alias("service_station_name"), "product")
                .agg(*_station_day_measures()))


def cash_sales_rows(cash_sale: DataFrame, as_of: DateLike = None,
                    look_back_days: int = DEFAULT_LOOK_BACK_DAYS) -> DataFrame:
    """Cash rows since ``lo``, with no upper bound."""
    return cash_sale.filter(from_look_back(F.col("transacted_at"), as_date(as_of), look_back_days))


def cash_sales(cash_sale: DataFrame, as_of: DateLike = None,
               look_back_days: int = DEFAULT_LOOK_BACK_DAYS, ordered: bool = True) -> DataFrame:
    """Daily cash sales per site and product since ``lo``, with no upper bound.

    ``avg_price`` is ``sum(amount) / sum(litres)`` rounded to two places,
    computed exactly; it stays in cents per litre and is NULL when the
    litres add up to zero.
    """
    kept = cash_sales_rows(cash_sale, as_of, look_back_days)
    out = (kept.groupBy(F.to_date("transacted_at").alias("sale_date"),
                        F.col("service_stationid").alias("site_id"),
                        F.col("service_station").alias("site_name"), "product")
               .agg(F.sum("litres").alias("_litres"), F.sum("amount").alias("_cents"))
               .select("sale_date", "site_id", "site_name", "product",
                       F.col("_litres").cast(T.DoubleType()).alias("total_litres"),
                       cents_to_units("_cents").alias("total_amount"),
                       rounded_ratio(F.col("_cents"), F.col("_litres"), den_scale=6)
                       .alias("avg_price")))
    return out.orderBy("sale_date") if ordered else out


def swipe_sales_rows(swipe_transaction: DataFrame, as_of: DateLike = None,
                     look_back_days: int = DEFAULT_LOOK_BACK_DAYS,
                     swipe_text: str = "SWIPE") -> DataFrame:
    """Rows since ``lo`` whose type contains ``swipe_text`` in exactly that case."""
    return swipe_transaction.filter(
        contains_exact_case(F.col("type"), swipe_text)
        & from_look_back(F.col("created_at"), as_date(as_of), look_back_days)
    )


def swipe_sales(swipe_transaction: DataFrame, as_of: DateLike = None,
                look_back_days: int = DEFAULT_LOOK_BACK_DAYS, swipe_text: str = "SWIPE",
                ordered: bool = True) -> DataFrame:
    """Daily swipe sales per site and product since ``lo``, swipe types only.

    The type must contain ``SWIPE`` in exactly that case.  Litres arrive in
    hundredths.  ``site`` fills both ``site_id`` and ``site_name``; amounts
    are local-currency units.
    """
    kept = swipe_sales_rows(swipe_transaction, as_of, look_back_days, swipe_text)
    out = (kept.groupBy(F.to_date("created_at").alias("sale_date"), "site", "product")
               .agg(F.sum("litres").alias("_litres"), F.sum("amount").alias("_cents"))
               .select("sale_date",
                       F.col("site").alias("site_id"),
                       F.col("site").alias("site_name"),
                       "product",
                       cents_to_units("_litres").alias("total_litres"),
                       cents_to_units("_cents").alias("total_amount"),
                       rounded_ratio(F.col("_cents"), F.col("_litres")).alias("avg_price")))
    return out.orderBy("sale_date") if ordered else out


def closing_stock(site_stock: DataFrame, as_of: DateLike = None,
                  look_back_days: int = DEFAULT_LOOK_BACK_DAYS, ordered: bool = True) -> DataFrame:
    """Tank stock per day, station and product: the sum of all readings that day.

    Covers ``lo`` through ``as_of`` (301 days).  Product spellings are kept
    apart.  Newest day first.
    """
    as_of = as_date(as_of)
    lo = as_of - dt.timedelta(days=look_back_days)
    out = (site_stock.filter(F.col("date").between(F.lit(lo), F.lit(as_of)))
                     .groupBy("date", "service_station", "product")
                     .agg(decimal_sum("amount").alias("closing_stock_litres")))
    return out.orderBy(F.desc("date")) if ordered else out


def price_history(price_comparisons: DataFrame, as_of: DateLike = None,
                  look_back_days: int = DEFAULT_LOOK_BACK_DAYS, ordered: bool = True) -> DataFrame:
    """Mean competitor price per day, site and product over ``lo`` .. ``as_of``.

    Prices are currency units per litre.  The mean is the exact decimal sum
    over the count of non-NULL prices.  Newest day first.
    """
    as_of = as_date(as_of)
    lo = as_of - dt.timedelta(days=look_back_days)
    out = (price_comparisons.filter(F.col("date").between(F.lit(lo), F.lit(as_of)))
                            .groupBy("date", "site", "product")
                            .agg(F.try_divide(decimal_sum("competitor_price"),
                                              F.count("competitor_price")).alias("price")))
    return out.orderBy(F.desc("date")) if ordered else out


def discounted_rows(card_transaction: DataFrame, as_of: DateLike = None,
                    look_back_days: int = DEFAULT_LOOK_BACK_DAYS,
                    numeric_test: bool = False) -> DataFrame:
    """Card rows with a per-litre discount, still in source units.

    The discount test is a text test on the two-place value, as in the source
    system: ``'0.00'`` anywhere in the text drops the row, so 0.00, 10.00 and
    20.00 drop along with NULL.  ``numeric_test=True`` tests ``!= 0``
    instead.  ``deleted`` is not checked.
    """
    as_of = as_date(as_of)
    dl = F.col("discount_litre")
    has_discount = (dl != 0) if numeric_test else ~dl.cast(T.StringType()).contains("0.00")
    return card_transaction.filter(
        in_look_back(F.col("created_at"), as_of, look_back_days)
        & F.col("tid").isNotNull()
        & has_discount
    )


def discounted_transactions(card_transaction: DataFrame, company: DataFrame,
                            card_customer: DataFrame, as_of: DateLike = None,
                            look_back_days: int = DEFAULT_LOOK_BACK_DAYS,
                            numeric_test: bool = False, ordered: bool = True) -> DataFrame:
    """Discounted card transactions with company and card-holder names.

    Rows with an unknown company or customer stay, with a NULL name.  Money
    columns are divided by 100.  Newest first.  The joins are left outer on
    unique ids; Spark broadcasts a side only when its measured size is
    under the broadcast threshold; rows without an id are spread over many
    join partitions instead of landing in one.
    """
    t = discounted_rows(card_transaction, as_of, look_back_days, numeric_test).alias("t")
    c = company.select(F.col("id").alias("_company_id"), "name")
    k = card_customer.select(F.col("id").alias("_customer_id"), "first_name")
    spread = ("id", "created_at")
    with_company = left_join_spreading_nulls(t, c, "company_id", "_company_id", spread)
    joined = left_join_spreading_nulls(with_company, k, "customer_id", "_customer_id", spread)
    out = joined.select(
        "created_at", "name", "first_name", "description",
        cents_to_units("amount").alias("amount"),
        cents_to_units("discount").alias("discount"),
        "discount_type",
        F.col("litres").cast(T.DoubleType()).alias("litres"),
        "pan",
        cents_to_units("unit_price").alias("unit_price"),
        cents_to_units(F.col("discount_litre").cast(T.DoubleType())).alias("discount_litre"),
    )
    return out.orderBy(F.desc("created_at")) if ordered else out


def expired_coupons(coupon: DataFrame, coupon_booklet: DataFrame, company: DataFrame,
                    as_of: DateLike = None, months: int = 3,
                    status_text: str = "active") -> DataFrame:
    """Coupons still marked active and activated over three calendar months ago.

    The cut is strict: activation before ``as_of`` minus three months, at
    midnight, clamped to month end.  The status test ignores case and
    over-matches (``INACTIVE`` passes, ``DEACTIVATED`` does not contain the
    word).  Coupons whose booklet or company is unknown are left out.
    """
    as_of = as_date(as_of)
    kept = coupon.filter(
        F.col("activation_date").isNotNull()
        & (F.col("activation_date") < months_before(as_of, months))
        & contains_any_case(F.col("status"), status_text)
    )
    b = coupon_booklet.select(F.col("id").alias("_booklet_id"), "booklet_number",
                              F.col("company_id").alias("_booklet_company"))
    c = company.select(F.col("id").alias("_company_id"), F.col("name").alias("company_name"))
    joined = (kept.join(b, kept["coupon_booklet_id"] == b["_booklet_id"], "inner")
                  .join(c, F.col("_booklet_company") == c["_company_id"], "inner"))
    return joined.select("barcode", "booklet_number", "activation_date", "company_name",
                         F.col("status").alias("coupon_status"))


def lubricants_cash(cash_sale: DataFrame, as_of: DateLike = None, years: int = 5,
                    excluded: tuple[str, ...] = ("PETROL", "DIESEL", "BATT")) -> DataFrame:
    """Cash sales of non-fuel, non-battery products entered in the last five years.

    The product tests keep case (``'Petrol'`` and ``'Diesel additive'``
    stay).  Dated by entry time (``created_at``).  Amounts stay in cents.
    """
    as_of = as_date(as_of)
    product = F.col("product")
    keep = product.isNotNull()
    for word in excluded:
        keep = keep & ~contains_exact_case(product, word)
    kept = cash_sale.filter(
        keep & F.col("created_at").between(months_before(as_of, 12 * years), at_midnight(as_of))
    )
    return kept.select("created_at", "product", "amount")


def lubricants_card(card_transaction: DataFrame, as_of: DateLike = None, years: int = 5,
                    excluded: tuple[str, ...] = ("petrol", "diesel")) -> DataFrame:
    """Card sales of non-fuel products at a terminal in the last five years.

    The description must contain ``sale`` and the product neither fuel
    word, ignoring case; batteries stay.  Amounts are divided by 100.
    """
    as_of = as_date(as_of)
    product = F.col("product")
    keep = (F.col("tid").isNotNull()
            & contains_any_case(F.col("description"), "sale")
            & product.isNotNull())
    for word in excluded:
        keep = keep & ~contains_any_case(product, word)
    kept = card_transaction.filter(
        keep & F.col("created_at").between(months_before(as_of, 12 * years), at_midnight(as_of))
    )
    return kept.select("created_at", "description", "product",
                       cents_to_units("amount").alias("amount"))


def _bucket_rule(product, rule: dict[str, tuple[str, ...]]):
    up = F.upper(product)
    cond = F.lit(False)
    for text in rule["contains"]:
        cond = cond | up.contains(text.upper())
    for text in rule["equals"]:
        cond = cond | (up == text.upper())
    return cond


def company_fuel_rows(company: DataFrame, card_transaction: DataFrame, as_of: DateLike = None,
                      look_back_days: int = DEFAULT_LOOK_BACK_DAYS) -> DataFrame:
    """Card sales rows of known companies that the company fuel report sums.

    Keeps debit transactions whose type is ``SALE`` ignoring case and
    trailing blanks, in the look-back, joined to the company table (inner:
    a company id that matches nothing drops the row).
    """
    as_of = as_date(as_of)
    kept = card_transaction.filter(
        (F.col("debit_txn") == 1)
        & (F.upper(F.rtrim(F.col("transaction_type"))) == "SALE")
        & in_look_back(F.col("created_at"), as_of, look_back_days)
    ).select("created_at", "company_id", "product", "amount", "litres")
    c = company.select(F.col("id").alias("_company_id"), F.col("name").alias("company_name"))
    return kept.join(c, kept["company_id"] == c["_company_id"], "inner")


def company_fuel(company: DataFrame, card_transaction: DataFrame, as_of: DateLike = None,
                 look_back_days: int = DEFAULT_LOOK_BACK_DAYS,
                 buckets: dict[str, dict[str, tuple[str, ...]]] = COMPANY_FUEL_BUCKETS,
                 ordered: bool = True) -> DataFrame:
    """Daily card fuel sales per company name, in four overlapping product buckets.

    Per bucket: amount (units) and litres, 0 when no row falls in it.  Equal
    company names merge; companies without sales are absent.  Sorted by
    date, then company name.  Conditional sums, not a pivot, because the
    buckets overlap.
    """
    rows = company_fuel_rows(company, card_transaction, as_of, look_back_days)
    measures = []
    for name, rule in buckets.items():
        hit = _bucket_rule(F.col("product"), rule)
        measures.append(cents_to_units(F.sum(F.when(hit, F.col("amount")).otherwise(F.lit(0))))
                        .alias(f"{name}_amount"))
        measures.append(decimal_sum(F.when(hit, F.col("litres"))
                                    .otherwise(F.lit(0).cast(T.DecimalType(18, 6))))
                        .alias(f"{name}_litres"))
    out = (rows.groupBy(F.to_date("created_at").alias("date"), "company_name")
               .agg(*measures))
    return out.orderBy("date", "company_name") if ordered else out

"""Fraud features of card sales from each card holder's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import cents_to_units
from forecourt.operators import models
from forecourt.operators.features import FEATURES

HOUR = 3_600 * 10**6


def history_features(card_transaction: DataFrame) -> DataFrame:
    """Per undeleted debit sale of a known card holder: what the history up to it says.

    Sales are ordered by ``created_at``, then ``id``.  History is summed per card holder and day first,
    and the running values within a day start from the sums of the days before.  So no
    task holds more than a day of a card holder, however many sales they have.
    On a card holder's first sale the mean and the time since the last one are NULL.
    """
    sales = (card_transaction.where("deleted = 0 and debit_txn = 1 and customer_id is not null")
             .select("id", "customer_id", "created_at", "amount", F.to_date("created_at").alias("day")))
    days = sales.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("cents"), F.max("created_at").alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        F.col("customer_id").alias("_customer"), F.col("day").alias("_day"),
        F.coalesce(F.min("day").over(earlier), "day").alias("first_day"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("cents").over(earlier), F.lit(0)).alias("cents_before"), F.max("last").over(earlier).alias("last_before"))
    today = Window.partitionBy("customer_id", "day").orderBy("created_at", "id")
    before = today.rowsBetween(Window.unboundedPreceding, -1)
    running = sales.select(
        "*", F.row_number().over(today).alias("today"), F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("cents"),
        F.lag("created_at").over(today).alias("last"))
    joined = running.join(carried, (F.col("customer_id") == F.col("_customer")) & (F.col("day") == F.col("_day")))
    earlier_sales = F.col("n_before") + F.col("today") - 1
    since = F.timestamp_diff("MICROSECOND", F.coalesce("last", "last_before"), F.col("created_at"))
    return joined.select(
        "id", "customer_id", cents_to_units("amount").alias("transaction_amount"),
        F.datediff("day", "first_day").cast(T.LongType()).alias("account_age_days"),
        F.col("today").cast(T.LongType()).alias("num_transactions_today"),
        cents_to_units(F.try_divide(F.col("cents_before") + F.col("cents"), earlier_sales)).alias("avg_transaction_amount"),
        (since / F.lit(HOUR)).alias("time_since_last_transaction"),
        F.dayofweek("day").isin(1, 7).cast(T.IntegerType()).alias("weekend_transaction"))


def score_card_sales(features: DataFrame, model: models.Model, category_code: int) -> DataFrame:
    """``features`` with the model's fraud probability, prediction and status; NULL on a card holder's first sale."""
    known = F.col("avg_transaction_amount").isNotNull()
    values = {**{c: F.col(c) for c in features.columns}, "merchant_category_encoded": F.lit(category_code)}
    vector = F.array(*[F.coalesce(values[c].cast("double"), F.lit(0.0)) for c in FEATURES])
    rows = features.select(F.struct("*", known.alias("_known")).alias("sale"), vector.alias("features"))
    scored = models.score(model, rows, id_col="sale")
    return scored.select(*[F.col(f"sale.{c}") for c in features.columns],
                         *[F.when(F.col("sale._known"), F.col(c)).alias(c) for c in ("prob_fraud", "prediction", "status")])

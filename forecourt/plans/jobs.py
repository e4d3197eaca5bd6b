"""One entry per query: ``job(spark, data_dir)`` reads the tables it needs from
``data_dir`` with their declared schemas and returns the query's DataFrame.

The report date of these entries is :data:`AS_OF`; dashboard entries use the
date range :data:`RANGE_START` .. :data:`RANGE_END`.  Jobs that write tables
write them under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.dates import DEFAULT_LOOK_BACK_DAYS
from forecourt.operators import (
    card_history,
    dashboard,
    evaluation,
    features,
    forecast,
    models,
    profiling,
    quality,
    reports,
    rollups,
    sketches,
    stations,
)
from forecourt.plans import dashboard_refresh as dashboard_refresh_plan
from forecourt.plans import extract
from forecourt.plans import extract_changes as extract_changes_plan
from forecourt.plans import fraud_model_search as fraud_model_search_plan
from forecourt.plans import fraud_study as fraud_study_plan
from forecourt.plans import sales_history as sales_history_plan
from forecourt.plans import source_checks as source_checks_plan
from forecourt.plans.publish import latest, publish, start_run, write_published_table
from forecourt.session import data_tag, new_run_id, shared_path, shared_root
from forecourt.sources.files import content_tag, is_dir
from forecourt.sources.rows import table_from_rows
from forecourt.sources.tables import load_tables, read_table
from forecourt.streaming import reports as stream_reports
from forecourt.streaming import scoring as stream_scoring
from forecourt.streaming import visits

# Report date and dashboard range of the registered query entries.  The jobs
# read them when they run, so a caller (such as the command line) may set them.
AS_OF = dt.date(2026, 3, 31)
RANGE_START = dt.date(2025, 10, 1)
RANGE_END = AS_OF


def _t(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, names)


# --- extract reports -------------------------------------------------------

def coupon_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily coupon fuel sales per station and product for :data:`AS_OF`."""
    return reports.coupon_sales(read_table(spark, data_dir, "coupon_transaction"), AS_OF)


def card_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily card sales per station and product for :data:`AS_OF`."""
    return reports.card_sales(read_table(spark, data_dir, "card_transaction"), AS_OF)


def cash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cash sales per site and product since the look-back start."""
    return reports.cash_sales(read_table(spark, data_dir, "cash_sale"), AS_OF)


def swipe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily swipe sales per site and product since the look-back start."""
    return reports.swipe_sales(read_table(spark, data_dir, "swipe_transaction"), AS_OF)


def closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed tank readings per day, station and product."""
    return reports.closing_stock(read_table(spark, data_dir, "site_stock"), AS_OF)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean competitor price per day, site and product."""
    return reports.price_history(read_table(spark, data_dir, "price_comparisons"), AS_OF)


def discounted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted card transactions with company and card-holder names."""
    t = _t(spark, data_dir, "card_transaction", "company", "card_customer")
    return reports.discounted_transactions(t["card_transaction"], t["company"],
                                           t["card_customer"], AS_OF)


def expired_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue active coupons with booklet and company."""
    t = _t(spark, data_dir, "coupon", "coupon_booklet", "company")
    return reports.expired_coupons(t["coupon"], t["coupon_booklet"], t["company"], AS_OF)


def lubricants_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash lubricant and other non-fuel sales of the last five years."""
    return reports.lubricants_cash(read_table(spark, data_dir, "cash_sale"), AS_OF)


def lubricants_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card lubricant and other non-fuel sales of the last five years."""
    return reports.lubricants_card(read_table(spark, data_dir, "card_transaction"), AS_OF)


def company_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily company fuel sales in four product buckets."""
    t = _t(spark, data_dir, "company", "card_transaction")
    return reports.company_fuel(t["company"], t["card_transaction"], AS_OF)


# --- dashboard -------------------------------------------------------------

def _channels(spark: SparkSession, data_dir: str, start: dt.date | None = None,
              end: dt.date | None = None) -> dict[str, DataFrame]:
    t = _t(spark, data_dir, "coupon_transaction", "card_transaction", "cash_sale",
           "swipe_transaction")
    return dashboard.sales_channels(t["coupon_transaction"], t["card_transaction"],
                                    t["cash_sale"], t["swipe_transaction"], AS_OF, start, end)


def _ranged_channels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _channels(spark, data_dir, RANGE_START, RANGE_END)


def sales_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default dashboard range: earliest sale in any channel through :data:`AS_OF`."""
    t = _t(spark, data_dir, "coupon_transaction", "card_transaction", "cash_sale",
           "swipe_transaction")
    dates = dashboard.channel_sale_dates(t["coupon_transaction"], t["card_transaction"],
                                         t["cash_sale"], t["swipe_transaction"], AS_OF)
    return dashboard.sales_date_bounds(dates, AS_OF)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline litres per channel, total litres and revenue in the range."""
    return dashboard.sales_kpis(_ranged_channels(spark, data_dir), RANGE_START, RANGE_END)


def combined_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four channels in range, stacked and tagged."""
    return dashboard.combine_channels(_ranged_channels(spark, data_dir), RANGE_START, RANGE_END)


def daily_litres_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per day and channel in the range."""
    return dashboard.daily_litres_by_channel(combined_channels(spark, data_dir))


def litres_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per channel in the range."""
    return dashboard.litres_by_channel(combined_channels(spark, data_dir))


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four channels in range, stacked without a tag."""
    return dashboard.sales_detail(_ranged_channels(spark, data_dir), RANGE_START, RANGE_END)


def daily_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per day over all channels in the range."""
    return dashboard.daily_litres(sales_detail(spark, data_dir))


def company_usd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily diesel and petrol USD-bucket amounts in the range."""
    return dashboard.company_usd_trend(company_fuel(spark, data_dir), RANGE_START, RANGE_END)


def _fuel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.fuel_sales(_channels(spark, data_dir))


def fuel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed sales table, written by year (replacing the last one) and read back."""
    base = shared_path(spark, "fuel_sales", data_tag(data_dir))
    return write_published_table(spark, _fuel_sales(spark, data_dir), base, partition_by=("year",))


def fuel_sales_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres and amount per year and product, written as the yearly table."""
    base = shared_path(spark, "fuel_sales_yoy", data_tag(data_dir))
    yoy = dashboard.fuel_sales_yoy(_fuel_sales(spark, data_dir))
    return write_published_table(spark, yoy, base)


# --- roll-ups ----------------------------------------------------------------

def station_daily_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres, amount and channels per station and day."""
    return rollups.station_daily_litres(_fuel_sales(spark, data_dir))


def monthly_channel_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly litres, amount and report rows per channel."""
    return rollups.monthly_channel_litres(_fuel_sales(spark, data_dir))


def top_stations_by_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stations with the most litres per channel, ties kept."""
    return rollups.top_stations_by_litres(_fuel_sales(spark, data_dir))


def fuel_sales_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per product with change on the previous year."""
    return rollups.fuel_sales_yoy_growth(dashboard.fuel_sales_yoy(_fuel_sales(spark, data_dir)))


def price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon pump price against the competitor mean of the same day."""
    return rollups.price_gap(coupon_sales(spark, data_dir),
                             read_table(spark, data_dir, "price_comparisons"), AS_OF)


def expired_coupons_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue active coupons per company."""
    return rollups.expired_coupons_by_company(expired_coupons(spark, data_dir))


def discount_by_company_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly discount per company over discounted card sales."""
    t = _t(spark, data_dir, "card_transaction", "company")
    return rollups.discount_by_company_month(reports.discounted_rows(t["card_transaction"], AS_OF),
                                             t["company"])


def company_fuel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly company fuel roll-up per company name."""
    t = _t(spark, data_dir, "company", "card_transaction")
    daily = reports.company_fuel(t["company"], t["card_transaction"], AS_OF, ordered=False)
    return rollups.company_fuel_monthly(daily)


def lubricants_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly non-fuel sales from cash and card."""
    return rollups.lubricants_monthly(lubricants_cash(spark, data_dir),
                                      lubricants_card(spark, data_dir))


def card_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, litres and discount per card holder."""
    t = _t(spark, data_dir, "card_transaction", "card_customer")
    return rollups.card_customer_spend(t["card_transaction"], t["card_customer"], AS_OF)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per station name with its id, spellings and sources."""
    return stations.station_directory(_t(spark, data_dir, *stations.STATION_COLUMNS))


def stock_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tank stock change between readings against the litres sold."""
    stock = reports.closing_stock(read_table(spark, data_dir, "site_stock"), AS_OF, ordered=False)
    return stations.stock_vs_sales(stock, _fuel_sales(spark, data_dir), AS_OF)


def fuel_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per station and fuel forecast for the two weeks from :data:`AS_OF`, and for the two before it."""
    return forecast.fuel_demand_forecast(_fuel_sales(spark, data_dir), AS_OF)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with every subtotal by channel, station, product and month."""
    return stations.sales_subtotals(_fuel_sales(spark, data_dir))


def competitor_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and coupon fuel sales with the competitor price in force."""
    t = _t(spark, data_dir, "card_transaction", "coupon_transaction", "price_comparisons")
    return stations.competitor_price_at_sale(t["card_transaction"], t["coupon_transaction"], t["price_comparisons"])


def sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new lasting sales table after six extract runs, 300 days apart, the last for :data:`AS_OF`."""
    base = shared_path(spark, "sales_history", data_tag(data_dir), new_run_id())
    t = _t(spark, data_dir, "coupon_transaction", "card_transaction", "cash_sale", "swipe_transaction")
    for days in range(1500, -1, -300):
        run_date = AS_OF - dt.timedelta(days=days)
        sales = dashboard.fuel_sales(dashboard.sales_channels(
            t["coupon_transaction"], t["card_transaction"], t["cash_sale"], t["swipe_transaction"], run_date))
        sales_history_plan.replace_days(spark, base, sales, run_date - dt.timedelta(days=DEFAULT_LOOK_BACK_DAYS))
    return sales_history_plan.read_history(spark, base, sales.schema)


# --- fraud study -------------------------------------------------------------

EXAMPLE_TRANSACTIONS = (
    # row_no, then amount, account age, transactions today, average amount,
    # hours since last, category code, weekend flag.
    (1, (25.50, 1200.0, 2.0, 30.00, 12.5, 0.0, 0.0)),
    (2, (1200.00, 45.0, 15.0, 200.00, 2.0, 3.0, 1.0)),
    (3, (45.75, 800.0, 3.0, 50.00, 24.0, 1.0, 0.0)),
)

_STUDIES: dict[tuple[str, str], fraud_study_plan.FraudStudy] = {}


def _fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_txn")


def _fraud_tag(spark: SparkSession, data_dir: str) -> str:
    return content_tag(spark, f"{data_dir}/fraud_txn.parquet")


def _study(spark: SparkSession, data_dir: str) -> fraud_study_plan.FraudStudy:
    """The fitted study for ``data_dir``, fitted once per session for the table's present files."""
    key = (spark.sparkContext.applicationId, _fraud_tag(spark, data_dir))
    if key not in _STUDIES:
        _STUDIES[key] = fraud_study_plan.fit_study(_fraud(spark, data_dir))
    return _STUDIES[key]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and non-NULL counts of the fraud table."""
    return profiling.table_profile(_fraud(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five fraud rows with the smallest ids."""
    return profiling.preview(_fraud(spark, data_dir), "txn_id")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of legitimate and fraudulent rows."""
    return profiling.class_distribution(_fraud(spark, data_dir))


def amount_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin amount histogram per class."""
    return profiling.histogram_by_class(_fraud(spark, data_dir))


def account_age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of account age per class."""
    return profiling.box_stats_by_class(_fraud(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of five features and the label."""
    return profiling.correlation_matrix(_fraud(spark, data_dir))


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share per merchant category."""
    return profiling.fraud_rate_by_merchant(_fraud(spark, data_dir))


def fraud_rate_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share on weekends and weekdays."""
    return profiling.fraud_rate_by_weekend(_fraud(spark, data_dir))


def approx_amount_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per class."""
    return sketches.approx_amount_quantiles_by_class(_fraud(spark, data_dir))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per station and month."""
    return sketches.approx_distinct_cards(read_table(spark, data_dir, "card_transaction"))


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate unit price quantiles per card product."""
    return sketches.approx_unit_price_quantiles(read_table(spark, data_dir, "card_transaction"))


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-set risk score and rule flag per transaction."""
    return features.rule_risk_score(_fraud(spark, data_dir))


def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return (features.with_rule_score(_fraud(spark, data_dir))
            .withColumnRenamed("rule_flag", "prediction"))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the rule flag as a fraud prediction."""
    return evaluation.accuracy(_rule_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the rule flag against the label."""
    return evaluation.confusion_matrix(_rule_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the rule flag against the label."""
    return evaluation.classification_report(_rule_scored(spark, data_dir))


def encode_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical integer code of the merchant category."""
    fraud = _fraud(spark, data_dir)
    return features.encode_category(fraud).select("txn_id", "merchant_category",
                                                  "merchant_category_encoded")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows: seven features in order and the label."""
    return features.assemble_features(features.encode_category(_fraud(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, class-preserving 80/20 split of the feature rows."""
    rows = features.stratified_split(assemble_features(spark, data_dir))
    return rows.select("txn_id", "is_fraud", "split")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows z-scored with training statistics."""
    shared_root(spark)
    # The statistics and the scaled rows both read the split: checkpoint it once.
    rows = features.stratified_split(assemble_features(spark, data_dir)).checkpoint()
    scaled, _ = features.standard_scale(rows)
    return scaled.select("txn_id", "split", "scaled")


def logistic_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model predictions on the test rows."""
    study = _study(spark, data_dir)
    return models.predict(study.logistic, study.rows("test"))


def forest_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions on the test rows."""
    study = _study(spark, data_dir)
    return models.predict(study.forest, study.rows("test"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both test accuracies and the chosen model."""
    return fraud_study_plan.model_choice(spark, _study(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the forest."""
    return models.feature_importance(_study(spark, data_dir).forest, spark=spark)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored with the chosen model."""
    study = _study(spark, data_dir)
    return models.score(study.best, study.split_rows)


def score_example_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three new transactions scored with the chosen model."""
    schema = T.StructType([T.StructField("row_no", T.IntegerType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = table_from_rows(spark, [(n, list(f)) for n, f in EXAMPLE_TRANSACTIONS], schema)
    scored = models.score(_study(spark, data_dir).best, rows, id_col="row_no")
    return scored.select("row_no", "prediction", "status", "confidence")


def fraud_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds caught and false alarms of the chosen model at each probability threshold."""
    study = _study(spark, data_dir)
    return evaluation.threshold_table(models.predict(study.best, study.rows("test")))


def card_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card sales scored with the chosen model, on features from each card holder's history."""
    study = _study(spark, data_dir)
    gas = study.codes.where("value = 'gas'").first()
    features_of = card_history.history_features(read_table(spark, data_dir, "card_transaction"))
    return card_history.score_card_sales(features_of, study.best, gas["code"] if gas else -1)


def fraud_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate fraud models compared on the training rows; the best is saved and tried on the test rows."""
    base = shared_path(spark, "fraud_model_search", data_tag(data_dir))
    return fraud_model_search_plan.search_fraud_model(_fraud(spark, data_dir), base)


def _model_base(spark: SparkSession, data_dir: str) -> str:
    return shared_path(spark, "fraud_model", data_tag(data_dir), _fraud_tag(spark, data_dir))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the chosen model, load it back and compare its test predictions."""
    study = _study(spark, data_dir)
    base = _model_base(spark, data_dir)
    run_id, folder = start_run(base)
    fraud_study_plan.save_bundle(study, folder)
    publish(spark, base, run_id, {"best_model": study.best_name})
    loaded, _ = fraud_study_plan.load_bundle(spark, folder)
    test = study.rows("test")
    before = models.predict(study.best, test).select("txn_id",
                                                     F.col("prediction").alias("prediction_before"))
    after = models.predict(loaded, test).select(F.col("txn_id").alias("_id"),
                                                F.col("prediction").alias("prediction_after"))
    joined = before.join(after, before["txn_id"] == after["_id"], "inner")
    return joined.select("txn_id", "prediction_before", "prediction_after",
                         (F.col("prediction_before") == F.col("prediction_after")).alias("same"))


def fraud_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study, written as a published run; returns the summary row."""
    study = _study(spark, data_dir)
    out_base = shared_path(spark, "fraud_study", data_tag(data_dir))
    summary, _ = fraud_study_plan.run_fraud_study(spark, _fraud(spark, data_dir), out_base, study)
    return summary


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study summary with its figures formatted as text, also written as text."""
    study = _study(spark, data_dir)
    out = fraud_study_plan.run_summary(fraud_study_plan.summary(spark, study))
    base = shared_path(spark, "run_summary", data_tag(data_dir))
    run_id, folder = start_run(base)
    text = out.select(F.concat_ws(" | ", "model_name", "accuracy_text", "dataset_size",
                                  "train_size", "test_size", "fraud_rate_text",
                                  F.array_join("features", ", ")).alias("value"))
    text.coalesce(1).write.mode("errorifexists").text(folder)
    publish(spark, base, run_id, {})
    return out


# --- extract, CSV and dashboard load -----------------------------------------

def _extract_base(spark: SparkSession, data_dir: str, name: str = "extract") -> str:
    return shared_path(spark, name, data_tag(data_dir))


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and declared column count of each of the ten operational tables."""
    return extract.source_table_counts(extract.load_sources(spark, data_dir))


def extract_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and publish the eleven reports; one row per report with its rows."""
    return extract.run_extract(spark, extract.load_sources(spark, data_dir), AS_OF,
                               _extract_base(spark, data_dir))


def extract_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the extract part-way, rerun it, and count what is published."""
    return extract.extract_restart_drill(spark, extract.load_sources(spark, data_dir), AS_OF,
                                         _extract_base(spark, data_dir, "extract_restart"))


def report_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports as CSV, read them back typed, and compare."""
    return extract.csv_round_trip(spark, extract.load_sources(spark, data_dir), AS_OF,
                                  _extract_base(spark, data_dir, "extract_round_trip"))


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, removed and corrected since the extract of the day before, per report and day."""
    return extract_changes_plan.extract_changes(spark, extract.load_sources(spark, data_dir), AS_OF,
                                                _extract_base(spark, data_dir, "extract_changes"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reports the dashboard shows, then load it from the saved files."""
    base = _extract_base(spark, data_dir, "extract_dashboard")
    extract.run_extract(spark, extract.load_sources(spark, data_dir), AS_OF, base,
                        stems=dashboard_refresh_plan.REPORTS)
    return dashboard_refresh_plan.refresh(spark, base, _extract_base(spark, data_dir, "dashboard"),
                                          AS_OF)


# --- streaming -----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, data_dir: str, name: str, tag: str) -> tuple[str, str]:
    base = shared_path(spark, "streaming", name, data_tag(data_dir), tag)
    return f"{base}/out", f"{base}/checkpoint"


def _feed_tag(spark: SparkSession, data_dir: str, table: str) -> str:
    """Tells a replaced single-file feed from the one before; folders only grow and have none."""
    path = f"{data_dir}/{table}.parquet"
    return "" if is_dir(spark, path) else content_tag(spark, path)


def _keep_current(spark: SparkSession, data_dir: str, name: str, aggregated: DataFrame,
                  keys: tuple[str, ...], table: str) -> DataFrame:
    tag = stream_reports.stream_tag(aggregated, AS_OF, _feed_tag(spark, data_dir, table))
    out, ckpt = _stream_dirs(spark, data_dir, name, tag)
    return stream_reports.keep_current(spark, aggregated, keys, out, ckpt)


def streaming_card_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card sales report kept current from the card feed."""
    feed = stream_reports.read_feed(spark, data_dir, "card_transaction")
    return _keep_current(spark, data_dir, "card_sales",
                         stream_reports.card_sales_stream(feed, AS_OF),
                         stream_reports.CARD_SALES_KEYS, "card_transaction")


def streaming_coupon_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon sales report kept current from the redemption feed."""
    feed = stream_reports.read_feed(spark, data_dir, "coupon_transaction")
    return _keep_current(spark, data_dir, "coupon_sales",
                         stream_reports.coupon_sales_stream(feed, AS_OF),
                         stream_reports.COUPON_SALES_KEYS, "coupon_transaction")


def streaming_swipe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipe sales report kept current from the point-of-sale feed."""
    feed = stream_reports.read_feed(spark, data_dir, "swipe_transaction")
    return _keep_current(spark, data_dir, "swipe_sales",
                         stream_reports.swipe_sales_stream(feed, AS_OF),
                         stream_reports.SWIPE_SALES_KEYS, "swipe_transaction")


def streaming_station_hourly_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly card litres and transactions per station from the card feed."""
    feed = stream_reports.read_feed(spark, data_dir, "card_transaction")
    return _keep_current(spark, data_dir, "station_hourly_litres",
                         stream_reports.station_hourly_litres(feed),
                         stream_reports.HOURLY_KEYS, "card_transaction")


def streaming_card_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station visits of each card, kept current from the card feed."""
    slots = visits.visit_slots(stream_reports.read_feed(spark, data_dir, "card_transaction"))
    return visits.join_visits(_keep_current(spark, data_dir, "card_visits", slots, visits.SLOT_KEYS, "card_transaction"))


def streaming_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving fraud-table rows with the saved model."""
    base = _model_base(spark, data_dir)
    manifest = latest(spark, base)
    if manifest is None:
        model_save_load(spark, data_dir).count()
        manifest = latest(spark, base)
    model, codes = fraud_study_plan.load_bundle(spark, manifest["folder"])
    feed = stream_reports.read_feed(spark, data_dir, "fraud_txn")
    scored = stream_scoring.score_stream(feed, model, codes)
    out, ckpt = _stream_dirs(spark, data_dir, "fraud_scores",
                             stream_reports.stream_tag(scored, manifest["run_id"],
                                                       _feed_tag(spark, data_dir, "fraud_txn")))
    return stream_scoring.run_scoring(spark, feed, model, codes, out, ckpt)


# --- data quality ----------------------------------------------------------------

def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows repeating a sale within two minutes."""
    return quality.suspected_double_postings(read_table(spark, data_dir, "card_transaction"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows per sale day that arrived a day or more late."""
    return quality.late_arrivals(read_table(spark, data_dir, "card_transaction"))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, unknown ids and repeated rows in the ten source tables; faulty rows are written out."""
    return source_checks_plan.check_sources(spark, extract.load_sources(spark, data_dir),
                                            _extract_base(spark, data_dir, "source_checks"))

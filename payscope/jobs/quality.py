"""Data-quality and profiling jobs over the raw tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.jobs.common import loaded
from payscope.operators.enrich import analysis_table
from payscope.operators import joins, profile, quality
from payscope.plans.summaries import monthly_summary
from payscope.sources.schemas import SCHEMAS
from payscope.sources.tables import Tables


def _all(t: Tables) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in SCHEMAS}


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joins.orphan_payments(t.payments, t.merchants, t.customers)


def payments_before_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joins.payments_before_account(t.payments, t.customers)


def disputes_on_approved(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joins.disputes_on_approved(t.disputes, t.payments)


def join_cardinality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.join_cardinality_check(t.payments, t.merchants, t.customers, t.disputes)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_constraints(t.payments, t.merchants, t.customers, t.disputes)


def check_dictionary_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_dictionary_rules(t.payments, t.disputes, t.customers, t.currency_rates)


def check_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    lt = loaded(spark, tables_dir)
    return quality.check_analysis_run(analysis_table(lt), lt.payments_keyed, monthly_summary(analysis_table(lt, customers=False)), lt.disputes)


def validate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.validate_payments(t.payments, t.merchants, t.customers)


def delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.delivery_quality(t.payment_files, t.merchants, t.customers)


def validate_disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.validate_disputes(t.disputes, t.payments)


def validate_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_merchants(Tables(spark, tables_dir).merchants)


def validate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_customers(Tables(spark, tables_dir).customers)


def time_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.time_range_check(Tables(spark, tables_dir).payments)


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.schema_diff(spark, _all(Tables(spark, tables_dir)))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_profile(_all(Tables(spark, tables_dir)))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_rows(_all(Tables(spark, tables_dir)))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.duplicate_keys([
        ("merchants", "merchant_id", t.merchants), ("customers", "customer_id", t.customers),
        ("payments", "payment_id", t.payments), ("disputes", "dispute_id", t.disputes),
        ("disputes", "payment_id", t.disputes)])


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.value_counts([
        ("payments", t.payments, ["authorisation_status", "authentication_result",
                                  "confirmed_fraud", "refund_status", "payment_method",
                                  "currency"]),
        ("disputes", t.disputes, ["dispute_status", "dispute_reason"]),
        ("customers", t.customers, ["customer_segment", "historical_chargebacks"]),
        ("merchants", t.merchants, ["industry"]),
    ])


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.describe_numeric([
        ("payments", t.payments, ["amount", "processing_fee", "risk_score", "velocity_1h"]),
        ("customers", t.customers, ["historical_orders", "lifetime_value"]),
    ])


def category_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.category_domains(Tables(spark, tables_dir).payments)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every raw table and of each loaded star-schema table."""
    from pyspark.sql import functions as F

    t = Tables(spark, tables_dir)
    lt = loaded(spark, tables_dir)
    raw = profile.table_row_counts(_all(t)).withColumn("layer", F.lit("raw"))
    kept = profile.table_row_counts({"merchants": lt.merchants, "customers": lt.customers,
                                     "payments": lt.payments, "disputes": lt.disputes}) \
        .withColumn("layer", F.lit("loaded"))
    return raw.unionByName(kept).select("layer", "table_name", "row_count")


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows spanning the first to the last payment day."""
    from payscope.operators.calendar import payment_calendar

    return payment_calendar(Tables(spark, tables_dir).payments)

"""Risk feature, scoring, dispute-rule and currency jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.jobs.common import enriched, loaded
from payscope.operators.enrich import enriched_payments
from payscope.plans.model import train_and_score
from payscope.session import folder_key, job_dir
from payscope.operators import currency, disputes, features
from payscope.operators.quality import validate_disputes
from payscope.sources.tables import Tables
from payscope.storage import Versions


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_table(loaded(spark, tables_dir))


def payment_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.payment_velocity(Tables(spark, tables_dir).payments)


def risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.risk_features(_features(spark, tables_dir))


def risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every payment and store the scores, partitioned by month, as a new version."""
    scored = features.scored_payments(_features(spark, tables_dir))
    folder = Versions(spark, job_dir(spark, f"scored_payments/{folder_key(tables_dir)}")).write(
        {"scores": lambda path: scored.write.partitionBy("transaction_month").parquet(path)})
    return spark.read.schema(scored.schema).parquet(f"{folder}/scores").drop("transaction_month")


def payment_propensities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.payment_propensities(_features(spark, tables_dir))


def flag_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.flag_consistency_check(_features(spark, tables_dir))


def decline_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.decline_reasons(Tables(spark, tables_dir).payments)


def authorisation_outcome_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.authorisation_outcome_rules(t.payments, t.authorisation_events)


def dispute_eligible_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disputes.dispute_eligible(Tables(spark, tables_dir).payments)


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).payments
    eligible = disputes.dispute_eligible(raw, repeats=True)
    return disputes.amount_outliers(eligible, loaded(spark, tables_dir).merchants, key_source=raw)


def approx_industry_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).payments
    eligible = disputes.dispute_eligible(raw, repeats=True)
    return disputes.approx_amount_outliers(eligible, loaded(spark, tables_dir).merchants,
                                           key_source=raw)


def dispute_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    lt = loaded(spark, tables_dir)
    raw = Tables(spark, tables_dir).payments
    eligible = disputes.dispute_eligible(raw, repeats=True)
    outliers = disputes.amount_outliers(eligible, lt.merchants, key_source=raw)
    return disputes.dispute_propensity(outliers, eligible, lt.customers, key_source=raw)


def chargeback_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disputes.chargeback_propensity(loaded(spark, tables_dir).customers)


def settle_disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the disputes' amounts and timeline, then store the settled rows beside what failed."""
    lt = loaded(spark, tables_dir)
    settled = disputes.settle_disputes(lt.disputes, lt.payments)
    failed = validate_disputes(lt.disputes, lt.payments).where("violations > 0")
    folder = Versions(spark, job_dir(spark, f"settled_disputes/{folder_key(tables_dir)}")).write(
        {"failed_checks": failed, "disputes": settled})
    return spark.read.schema(settled.schema).parquet(f"{folder}/disputes")


def assign_dispute_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disputes.assign_dispute_ids(loaded(spark, tables_dir).disputes)


def apply_dispute_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the updated disputes and the updates of unknown disputes; return the former.

    Each run starts from the delivered disputes, so a rerun stores the same rows.
    """
    t = Tables(spark, tables_dir)
    updated = disputes.apply_dispute_updates(t.disputes, t.dispute_updates)
    folder = Versions(spark, job_dir(spark, f"dispute_updates/{folder_key(tables_dir)}")).write({
        "disputes": updated,
        "unknown_updates": disputes.unknown_dispute_updates(t.disputes, t.dispute_updates)})
    return spark.read.schema(updated.schema).parquet(f"{folder}/disputes")


def expected_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.expected_currency(enriched(spark, tables_dir))


def convert_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.convert_currency(enriched(spark, tables_dir),
                                     Tables(spark, tables_dir).currency_rates)


def gbp_combined_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.gbp_combined_performance(convert_currency(spark, tables_dir))


def approx_amount_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.approx_amount_quartiles(enriched(spark, tables_dir))


def fraud_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the fraud classifier, save it with its held-out AUC, and score Oct-Dec."""
    lt = loaded(spark, tables_dir).materialized()
    return train_and_score(enriched_payments(lt), features.feature_table(lt),
                           job_dir(spark, f"fraud_model/{folder_key(tables_dir)}"))

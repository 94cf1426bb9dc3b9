"""Performance report jobs over the enriched payments of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.jobs.common import enriched
from payscope.plans import decisions
from payscope.plans import reports as r


def currency_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.currency_performance(enriched(spark, tables_dir, customers=False))


def monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.monthly_performance(enriched(spark, tables_dir, customers=False))


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.monthly_report(enriched(spark, tables_dir, customers=False))


def merchant_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.merchant_performance(enriched(spark, tables_dir, customers=False))


def country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.country_performance(enriched(spark, tables_dir, customers=False))


def merchant_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.merchant_profitability(merchant_performance(spark, tables_dir))


def industry_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.industry_fraud(enriched(spark, tables_dir, customers=False))


def industry_disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.industry_disputes(enriched(spark, tables_dir, customers=False))


def new_customer_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.new_customer_risk(enriched(spark, tables_dir, customers=False))


def new_device_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.new_device_risk(enriched(spark, tables_dir, customers=False))


def country_mismatch_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.country_mismatch_risk(enriched(spark, tables_dir, customers=False))


def authentication_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.authentication_performance(enriched(spark, tables_dir, customers=False))


def payment_method_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.payment_method_performance(enriched(spark, tables_dir, customers=False))


def monthly_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.monthly_fraud_trend(enriched(spark, tables_dir, customers=False))


def approval_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approval_drift(enriched(spark, tables_dir, customers=False))


def merchants_to_investigate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.merchants_to_investigate(merchant_performance(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.revenue_reconciliation(enriched(spark, tables_dir, customers=False))


def gross_loss_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.gross_loss_model(enriched(spark, tables_dir, customers=False))


def decision_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.decision_funnel(enriched(spark, tables_dir, customers=False))


def approval_by_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approval_by_device_type(enriched(spark, tables_dir, customers=False))


def october_fraud_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.fraud_breakdown(enriched(spark, tables_dir, customers=False), month="2025-10")


def merchant_monthly_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.merchant_monthly_detail(enriched(spark, tables_dir, customers=False), merchant_id="M00000000")


def executive_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.executive_overview(enriched(spark, tables_dir, customers=False), currency="GBP")


def signal_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.signal_lift(enriched(spark, tables_dir, customers=False))


def merchant_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.merchant_risk_summary(enriched(spark, tables_dir, customers=False))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.refund_summary(enriched(spark, tables_dir, customers=False))


def recovered_declines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.recovered_declines(enriched(spark, tables_dir, customers=False))


def risk_policy_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.risk_policy_impact(enriched(spark, tables_dir))


def dispute_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.dispute_cohorts(enriched(spark, tables_dir, customers=False))

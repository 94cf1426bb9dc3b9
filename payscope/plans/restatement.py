"""Bring the tables up to date from what was delivered, and tell which months' results changed.

A refresh lays delivered payment lines and dispute updates over the current
tables, loads the star schema again and compares the monthly report with the one
before. Each step is stored as a version of its own, so a failed refresh leaves
the last complete one in place and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.disputes import apply_dispute_updates, unknown_dispute_updates
from payscope.operators.enrich import enriched_payments
from payscope.plans.reports import monthly_report
from payscope.sources.loader import load_star_schema
from payscope.sources.payment_files import ingest_payment_files, quarantine_lines
from payscope.sources.star import load, read_loaded
from payscope.sources.tables import Tables
from payscope.storage import Versions

MONTH_KEYS = ["transaction_month", "currency"]
COMPARED = ["total_attempts", "approved_volume", "total_losses", "net_revenue"]


def updated_tables(tables: Tables, target_dir: str) -> Tables:
    """Store and return the payments and disputes after all deliveries.

    Rejected lines and updates of unknown disputes are stored beside them.
    """
    folder = Versions(tables.spark, f"{target_dir}/tables").write({
        "payments": ingest_payment_files(tables.payments, tables.payment_files),
        "disputes": apply_dispute_updates(tables.disputes, tables.dispute_updates),
        "quarantined_lines": quarantine_lines(tables.payment_files),
        "unknown_updates": unknown_dispute_updates(tables.disputes, tables.dispute_updates)})
    return tables.replaced(**{name: tables.spark.read.parquet(f"{folder}/{name}") for name in ("payments", "disputes")})


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two monthly reports side by side; a month and currency found in one alone counts 0 in the other."""
    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(*MONTH_KEYS, *[F.col(c).alias(f"{c}_{name}") for c in COMPARED])

    both = side(before, "before").join(side(after, "after"), MONTH_KEYS, "full").fillna(0)
    changed = [F.col(f"{c}_before") != F.col(f"{c}_after") for c in COMPARED]
    return both.select(
        *MONTH_KEYS, *[f"{c}_{name}" for c in COMPARED for name in ("before", "after")],
        (F.col("net_revenue_after") - F.col("net_revenue_before")).cast("decimal(25,2)").alias("net_revenue_change"),
        (changed[0] | changed[1] | changed[2] | changed[3]).alias("restated"))


def refresh(tables: Tables, target_dir: str) -> DataFrame:
    """Apply all deliveries, reload the star schema below ``target_dir`` and compare the monthly results."""
    current = updated_tables(tables, target_dir)
    load_star_schema(current, f"{target_dir}/star_schema", database=None)
    report = monthly_report(enriched_payments(read_loaded(tables.spark, f"{target_dir}/star_schema"), customers=False))
    reports = Versions(tables.spark, f"{target_dir}/monthly_report")
    reports.write({"report": report})
    before = monthly_report(enriched_payments(load(tables), customers=False))
    return restated_months(before, reports.read("report", schema=report.schema))

"""Loading and ingestion jobs: the keyed star schema and delivered payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.plans.restatement import refresh
from payscope.session import folder_key, job_dir
from payscope.sources import loader, payment_files
from payscope.sources.tables import Tables
from payscope.storage import Versions


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four tables under the shared folder; a rerun overwrites them identically."""
    target = job_dir(spark, f"star_schema/{folder_key(tables_dir)}")
    return loader.load_star_schema(Tables(spark, tables_dir), target)


def ingest_payment_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the valid delivered payments and the rejected lines; return the upserted table.

    The payments table itself is not rewritten: the stored winning lines
    replace its rows when it is read. A rerun stores the same rows.
    """
    t = Tables(spark, tables_dir)
    winners = payment_files.latest_valid_lines(t.payment_files)
    folder = Versions(spark, job_dir(spark, f"payment_files/{folder_key(tables_dir)}")).write({
        "winners": winners, "quarantine": payment_files.quarantine_lines(t.payment_files)})
    return payment_files.upsert_payments(
        t.payments, spark.read.schema(winners.schema).parquet(f"{folder}/winners"))


def restate_monthly_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all tables from the deliveries of the folder and compare each month's results."""
    return refresh(Tables(spark, tables_dir), job_dir(spark, f"refresh/{folder_key(tables_dir)}"))


def quarantine_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_files.quarantine_lines(Tables(spark, tables_dir).payment_files)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loaded tables as CSV and read them back typed; count differing rows."""
    from payscope.jobs.common import loaded
    from payscope.sources.export import round_trip
    from payscope.sources.loader import typed
    from payscope.sources.schemas import SCHEMAS

    lt = loaded(spark, tables_dir).materialized()
    tables = {"merchants": lt.merchants, "customers": lt.customers,
              "payments": lt.payments, "disputes": lt.disputes}
    tables = {k: typed(v, k) for k, v in tables.items()}
    return round_trip(tables, job_dir(spark, f"csv_round_trip/{folder_key(tables_dir)}"),
                      SCHEMAS)

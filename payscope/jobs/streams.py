"""Streaming jobs over a table folder, each run until its input is consumed.

Every call keeps its state and stream checkpoint in a fresh folder below the
shared checkpoint folder; to resume an interrupted run, call the functions in
``payscope.streaming.jobs`` with the same ``state_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.session import run_dir
from payscope.sources.tables import Tables
from payscope.streaming import jobs as s


def _source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_payment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.stream_payment_ingest(spark, Tables(spark, tables_dir).payments,
                                   _source(tables_dir, "payment_files"),
                                   run_dir(spark, "stream_payment_ingest"))


def stream_dispute_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.stream_dispute_updates(spark, Tables(spark, tables_dir).disputes,
                                    _source(tables_dir, "dispute_updates"),
                                    run_dir(spark, "stream_dispute_updates"))


def stream_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return s.stream_monthly_performance(spark, _source(tables_dir, "payments"), t.merchants,
                                        t.customers, t.disputes,
                                        run_dir(spark, "stream_monthly_performance"))


def stream_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.stream_velocity_alerts(spark, _source(tables_dir, "payments"),
                                    run_dir(spark, "stream_velocity_alerts"))

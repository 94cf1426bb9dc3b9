"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.enrich import analysis_table, enriched_payments
from payscope.sources.star import LoadedTables, load
from payscope.sources.tables import Tables


def loaded(spark: SparkSession, tables_dir: str) -> LoadedTables:
    return load(Tables(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str, customers: bool = True) -> DataFrame:
    return enriched_payments(loaded(spark, tables_dir), customers)


def analysis(spark: SparkSession, tables_dir: str, customers: bool = True) -> DataFrame:
    return analysis_table(loaded(spark, tables_dir), customers)

"""A calendar dimension spanning the days a payments table covers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _calendar(days: DataFrame) -> DataFrame:
    d = F.col("date_key")
    return days.select(
        d, F.year(d).cast("smallint").alias("calendar_year"),
        F.quarter(d).cast("tinyint").alias("calendar_quarter"),
        F.month(d).cast("tinyint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    span = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_key"))
    return _calendar(span)


def payment_calendar(p: DataFrame) -> DataFrame:
    """One row per day from the first to the last payment date.

    The span is one aggregate row; the days are generated from it, so the
    output grows with the number of days covered, not with the payments.
    """
    day = F.to_date("transaction_timestamp")
    bounds = p.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = bounds.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("date_key"))
    return _calendar(days)

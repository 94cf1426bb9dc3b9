"""Rates and the shared measures of the performance reports.

Rates are computed exactly from integers so a published two-place rate never
depends on floating-point division: 141 of 160 is 88.13 and 201 of 20,000 is
1.01, with halves rounded away from zero. A zero or null denominator gives
NULL instead of raising, as the reports require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
SUM_MONEY = "decimal(25,2)"


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` must hold whole numbers (counts, or money in cents).
    The quotient is formed in 38-digit integers, so the result is the exact
    decimal rounding; NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    a = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    quotient = ((a - F.pmod(a, b)) / b).cast(WIDE)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL on a zero whole."""
    return rounded_ratio(part.cast(WIDE) * F.lit(100), whole, places)


def fraction(part: Column, whole: Column) -> Column:
    """Unrounded ``part / whole`` as double; NULL on a zero or null whole."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def cents(money: Column) -> Column:
    """Money as a whole number of cents, for exact ratios of amounts."""
    return (money * F.lit(100)).cast(WIDE)


def money_sum(column: str | Column) -> Column:
    """Sum of a ``decimal(15,2)`` column as ``decimal(25,2)``."""
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col).cast(SUM_MONEY)


def as_money(column: Column) -> Column:
    """Cast a money expression (a sum or difference of sums) to ``decimal(25,2)``."""
    return column.cast(SUM_MONEY)


def count_if(condition: Column) -> Column:
    """Rows where ``condition`` is true, as bigint (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False))).cast("long")


def core_sums() -> list[Column]:
    """Base aggregates behind every performance report.

    They are computed once per group; rates and net figures are then derived
    from them by :func:`core_derived`.
    """
    return [
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        F.sum("declined_flag").cast("long").alias("declined_payments"),
        money_sum("approved_amount").alias("approved_volume"),
        count_if(F.col("confirmed_fraud") == 1).alias("fraud_payments"),
        F.sum("has_dispute").cast("long").alias("disputed_payments"),
        money_sum("gross_processing_revenue").alias("gross_processing_revenue"),
        money_sum("modelled_fraud_loss").alias("fraud_losses"),
        money_sum("modelled_nonfraud_dispute_loss").alias("nonfraud_dispute_losses"),
    ]


def core_derived() -> dict[str, Column]:
    """Rates, total losses and net revenue from the columns of :func:`core_sums`."""
    c = F.col
    return {
        "approval_rate_pct": pct(c("approved_payments"), c("total_attempts")),
        "fraud_rate_pct": pct(c("fraud_payments"), c("approved_payments")),
        "dispute_rate_pct": pct(c("disputed_payments"), c("approved_payments")),
        "total_losses": as_money(c("fraud_losses") + c("nonfraud_dispute_losses")),
        "net_revenue": as_money(c("gross_processing_revenue") - c("fraud_losses")
                                - c("nonfraud_dispute_losses")),
    }


CORE_COLUMNS = [
    "total_attempts", "approved_payments", "declined_payments", "approval_rate_pct",
    "approved_volume", "fraud_payments", "fraud_rate_pct", "disputed_payments",
    "dispute_rate_pct", "gross_processing_revenue",
]


def core_measures(df, keys: list[str]):
    """Group ``df`` (enriched payments) by ``keys`` and compute the core measures.

    Returns the keys, the base sums and every derived column; callers select
    the columns their report shows.
    """
    grouped = df.groupBy(*keys).agg(*core_sums()) if keys else df.agg(*core_sums())
    return grouped.withColumns(core_derived())

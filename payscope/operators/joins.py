"""Membership joins: orphans, matches and time-ordered pairs.

Semi and anti joins never multiply rows; adaptive execution picks a broadcast
when the measured parent side is small and splits a skewed key otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.skew import skew_safe_join


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` appears in no ``parent`` row (exact comparison)."""
    return child.join(parent.select(key).distinct(), key, "left_anti").select(*child.columns)


def matching(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` appears in ``parent``; parent repeats do not multiply."""
    return child.join(parent.select(key), key, "left_semi").select(*child.columns)


def orphan_payments(p: DataFrame, m: DataFrame, c: DataFrame) -> DataFrame:
    """Payments with an unknown merchant or customer, flagging which side is missing."""
    known_m = m.select("merchant_id").distinct().withColumn("_m", F.lit(1))
    known_c = c.select("customer_id").distinct().withColumn("_c", F.lit(1))
    rows = p.select("payment_id", "merchant_id", "customer_id")
    rows = skew_safe_join(rows, known_m, "merchant_id", "left", detect_on=p)
    rows = skew_safe_join(rows, known_c, "customer_id", "left", detect_on=p)
    rows = rows.withColumns({
        "unknown_merchant": F.when(F.col("_m").isNull(), 1).otherwise(0),
        "unknown_customer": F.when(F.col("_c").isNull(), 1).otherwise(0),
    })
    return (rows.filter((F.col("unknown_merchant") == 1) | (F.col("unknown_customer") == 1))
            .select("payment_id", "merchant_id", "customer_id", "unknown_merchant",
                    "unknown_customer"))


def payments_before_account(p: DataFrame, c: DataFrame) -> DataFrame:
    """Payment and customer row pairs where the payment precedes the account's first midnight.

    An equi-join on the customer followed by the inequality; each customer id
    has only a handful of dimension rows, so the pairs stay bounded.
    """
    pairs = p.select("payment_id", "customer_id", "transaction_timestamp").join(
        c.select("customer_id", "account_created_at"), "customer_id")
    midnight = F.col("account_created_at").cast("timestamp_ntz")
    return pairs.filter(F.col("transaction_timestamp") < midnight).select(
        "payment_id", "customer_id", "transaction_timestamp", "account_created_at")


def disputes_on_approved(d: DataFrame, p: DataFrame) -> DataFrame:
    """Disputes whose payment exists with status exactly ``Approved``."""
    approved = p.filter(F.col("authorisation_status") == "Approved").select("payment_id")
    return matching(d, approved, "payment_id")

"""Joins that stay balanced when one key holds a large share of the fact rows.

Adaptive execution splits a skewed sort-merge join only when both sides are
plain shuffles; a dimension that was deduplicated first (the load rules) is
not, so a merchant with a third of all payments would land in one task. Here
the remedy is explicit:

* a dimension whose estimated size is under the broadcast threshold is left to
  Spark, which broadcasts it (no shuffle of the fact, so no skew);
* otherwise the hot keys are found from a count of the fact's key column,
  where a key is hot when it holds at least ``share`` of the rows, so there
  are at most ``1 / share`` of them;
* fact rows of hot keys get a salt in ``0 .. salts - 1`` from a stable row
  attribute, and the dimension rows of those keys are copied once per salt;
  the join runs on ``(key, salt)``, spreading a hot key over ``salts`` tasks.
  The copies are bounded by ``hot keys * salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and projections), in bytes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size.toString()) if hasattr(size, "toString") else int(size)


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (-1 when broadcasting is off)."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[:-len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[:-len(suffix)]) * units[suffix]
    return int(raw)


def hot_keys(keys: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding at least ``share`` of the rows of ``keys`` (at most ``1 / share`` values).

    One grouped count over a single column, with partial counts per task;
    only the few hot values reach the driver.
    """
    counts = keys.select(key).filter(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.sum("count").alias("n")).first()["n"] or 0
    if not total:
        return []
    rows = counts.filter(F.col("count") >= F.lit(share * total)).select(key).collect()
    return [r[key] for r in rows]


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: list, how: str = "inner",
                salt_by: str = "payment_id", salts: int = 32) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` with the ``hot`` keys spread over ``salts`` tasks."""
    if not hot:
        return fact.join(dim, key, how)
    is_hot_fact = F.col(key).isin(hot)
    salt = F.when(is_hot_fact, F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts))).otherwise(0)
    salted_fact = fact.withColumn("_salt", salt.cast("int"))
    copies = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn("_salt", F.explode(copies))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   detect_on: DataFrame | None = None, share: float = 0.01,
                   salt_by: str = "payment_id", salts: int = 32,
                   force_salting: bool = False) -> DataFrame:
    """Join on ``key``: left to Spark when ``dim`` is small, salted on hot keys otherwise.

    ``detect_on`` is a cheap source of the fact's keys (for example the raw
    table, read for one column) used to find hot keys without computing an
    expensive ``fact`` twice.
    """
    limit = broadcast_limit(fact)
    if not force_salting and 0 <= estimated_bytes(dim) <= limit:
        return fact.join(dim, key, how)
    hot = hot_keys(detect_on if detect_on is not None else fact, key, share)
    return salted_join(fact, dim, key, hot, how, salt_by, salts)

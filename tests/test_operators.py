"""Smaller operators: generic performance, views, CSV readers, lookups and ordering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payscope.jobs.common import enriched
from payscope.operators import enrich
from payscope.plans import reports
from tests.factories import frame
from tests.helpers import assert_same_rows


def test_performance_by_currency_equals_the_currency_report(spark, sf001):
    e = enriched(spark, sf001)
    cols = ["total_attempts", "approval_rate_pct", "net_revenue"]
    general = reports.performance_by(e, ["currency"], columns=cols)
    fixed = reports.currency_performance(e).select("currency", *cols)
    assert_same_rows(general.collect(), fixed.collect())


def test_performance_by_slice(spark, sf001):
    e = enriched(spark, sf001)
    one = reports.performance_by(e, ["transaction_month", "currency"],
                                 where=F.col("merchant_id") == "M00000000",
                                 columns=["total_attempts", "net_revenue"])
    detail = reports.merchant_monthly_detail(e, "M00000000").select(
        "transaction_month", "currency", "total_attempts", "net_revenue")
    assert_same_rows(one.collect(), detail.collect())


def test_register_views(spark, sf001):
    names = reports.register_views(enriched(spark, sf001))
    assert spark.sql(f"SELECT count(*) AS n FROM {names[1]}").first().n > 0


def test_lookup_fee_currency_and_age(spark):
    p = frame(spark, "payments", [dict(payment_id="P1", amount=Decimal("7.50"), merchant_id="M1"),
                                  dict(payment_id="P2", merchant_id="M404")])
    m = frame(spark, "merchants", [dict(merchant_id="M1", merchant_country="FR")])
    fees = {r.payment_id: r.processing_fee for r in enrich.with_processing_fee(p).collect()}
    assert fees["P1"] == Decimal("0.31")
    cur = {r.payment_id: r.currency for r in enrich.with_currency(p, m).collect()}
    assert cur == {"P1": "EUR", "P2": None}
    c = frame(spark, "customers", [dict(account_created_at=dt.date(2025, 1, 1))])
    assert enrich.with_account_age(c, dt.date(2025, 3, 1)).first().account_age_days == 59


def test_chronological_order_across_partitions(spark, sf001):
    p = spark.read.parquet(f"{sf001}/payments.parquet")
    rows = enrich.chronological(p).select("transaction_timestamp", "payment_id").collect()
    keys = [(r.transaction_timestamp, r.payment_id) for r in rows]
    assert keys == sorted(keys)


def test_command_line_lists_and_writes(spark, sf0001, tmp_path):
    from payscope.__main__ import available_jobs, main

    assert "currency_performance" in available_jobs() and "loaded" not in available_jobs()
    out = str(tmp_path / "cp")
    assert main(["currency_performance", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_frequency_with_shares(spark):
    from payscope.operators.profile import frequency

    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    got = [(r.v, r.row_count, r.share) for r in frequency(df, "v", normalize=True).collect()]
    assert got == [("a", 2, 0.5), (None, 1, 0.25), ("b", 1, 0.25)]

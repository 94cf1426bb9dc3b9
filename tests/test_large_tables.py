"""Tables too large to broadcast give the same results as small ones, with fewer columns and rows shuffled (made-up rows)."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from payscope.jobs import features
from payscope.operators.features import feature_table, risk_features
from payscope.sources.star import LoadedTables, without_repeats
from payscope.sources.tables import Tables
from tests.factories import write_tables

LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def broadcast_limit(spark, value: str):
    previous = spark.conf.get(LIMIT)
    spark.conf.set(LIMIT, value)
    try:
        yield
    finally:
        spark.conf.set(LIMIT, previous)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Payments with exact copies, ids sent again with other values, and unknown merchants and customers."""
    payments = [dict(payment_id=f"P{i}", customer_id=f"C{i % 40}", merchant_id=f"M{i % 7}") for i in range(300)]
    payments += payments[:9] + [dict(payment_id=f"P{i}", customer_id="C1", merchant_id="M2") for i in range(20, 30)]
    payments += [dict(payment_id="P900", customer_id="C900", merchant_id="M1"), dict(payment_id="P901", customer_id="C1", merchant_id="M900")]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("large")), payments=payments,
        merchants=[dict(merchant_id=f"M{i}") for i in range(7)], customers=[dict(customer_id=f"C{i}") for i in range(40)],
        disputes=[dict(dispute_id=f"D{i}", payment_id=f"P{i}") for i in (3, 25, 77, 150, 900, 999)])


def test_rows_without_copies_are_not_shuffled(spark, folder):
    with broadcast_limit(spark, "3000b"):
        rows = without_repeats(Tables(spark, folder).payments)
        kept = rows._jdf.queryExecution().optimizedPlan().toString()
        assert rows.count() == 312 and "LeftAnti" in kept


def test_only_the_columns_of_the_signals_are_read(spark, folder):
    t = Tables(spark, folder)
    signals = risk_features(feature_table(LoadedTables(t.merchants, t.customers, t.payments, t.disputes)))
    plan = signals._jdf.queryExecution().executedPlan().toString()
    assert "billing_country" in plan and "refund_status" not in plan

"""Large tables: what a report does not use is neither joined nor shuffled, and results stay the same (made-up rows)."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import re

import pytest

from payscope.jobs import quality
from payscope.operators.features import payment_velocity, with_velocity
from tests.factories import frame, write_tables
from tests.helpers import assert_same_rows

START = dt.datetime(2025, 3, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Payments in mixed order, one of an unknown customer and one of an unknown merchant, both disputed."""
    payments = [dict(payment_id=f"P{i}", customer_id=f"C{i % 40}", merchant_id=f"M{i % 7}",
                     transaction_timestamp=START + dt.timedelta(hours=i * 37 % 101)) for i in range(200)]
    payments += [dict(payment_id="P900", customer_id="C900"), dict(payment_id="P901", merchant_id="M900")]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("narrow")), payments=payments,
        merchants=[dict(merchant_id=f"M{i}") for i in range(7)], customers=[dict(customer_id=f"C{i}") for i in range(40)],
        disputes=[dict(dispute_id=f"D{i}", payment_id=f"P{i}") for i in (3, 77, 900, 901)])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_on_parents_join_three_columns_of_payments(spark, folder):
    report = quality.validate_payments(spark, folder)
    scans = [{c.split("#")[0] for c in scan.split(",")} for scan in re.findall(r"FileScan parquet \[([^\]]*)\]", plan(report))]
    assert {"transaction_timestamp", "merchant_id", "customer_id"} in scans
    found = {r.rule: r.violations for r in report.collect()}
    assert (found["known_merchant"], found["known_customer"], found["after_account"]) == (1, 1, 0)


def test_velocity_copies_only_attempts_near_the_end_of_a_period(spark):
    """Two attempts an hour and a half apart, over and over, cross every boundary of a period somewhere."""
    rows = frame(spark, "payments", [
        dict(payment_id=f"P{i:03}", customer_id=f"C{i % 2}", transaction_timestamp=START + dt.timedelta(minutes=i * 25))
        for i in range(240)])
    got = with_velocity(rows)
    assert "explode(CASE WHEN" in plan(got)
    columns = ["payment_id", "customer_id", "transaction_timestamp", "velocity_1h"]
    assert_same_rows(got.select(*columns).collect(), payment_velocity(rows).select(*columns).collect())


def test_velocity_leaves_payments_where_the_join_to_customers_put_them(spark):
    rows = frame(spark, "payments", [
        dict(payment_id=f"P{i:03}", customer_id=f"C{i % 3}", transaction_timestamp=START + dt.timedelta(minutes=i * 11))
        for i in range(120)])
    customers = frame(spark, "customers", [dict(customer_id=f"C{i}") for i in range(3)]).select("customer_id", "customer_country")
    got = with_velocity(rows.join(customers.hint("merge"), "customer_id"))
    assert "SortMergeJoin" in plan(got) and not re.search(r"hashpartitioning\(customer_id#\d+, _part", plan(got))
    columns = ["payment_id", "customer_id", "transaction_timestamp", "velocity_1h"]
    assert_same_rows(got.select(*columns).collect(), payment_velocity(rows).select(*columns).collect())

"""Small hand-written cases for single rules."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from payscope.operators.disputes import amount_outliers
from payscope.operators.enrich import with_processing_fee
from payscope.operators.features import authorisation_outcome_rules
from payscope.sources.star import unique_by_key


def test_only_amounts_above_three_medians_are_outliers(spark):
    amounts = ["10.10", "10.10", "10.10", "30.30", "30.31"]
    payments = spark.createDataFrame([(f"P{i}", "M1", Decimal(a)) for i, a in enumerate(amounts)],
                                     "payment_id string, merchant_id string, amount decimal(15,2)")
    merchants = spark.createDataFrame([("M1", "Travel")], "merchant_id string, industry string")
    flagged = amount_outliers(payments, merchants).where("amount_outlier = 1").collect()
    assert [str(r.amount) for r in flagged] == ["30.31"]


def test_issuer_answers_behind_each_decline_reason(spark):
    reasons = {"Not Applicable": "Approved", "Risk Block": "Declined", "Authentication Failed": "Declined",
               "Velocity Limit": "Declined", "Issuer Decline": "Declined", "Insufficient Funds": "Declined",
               "Invalid Details": "Declined"}
    rows = [(r, 0, "Not Attempted", "Block" if r == "Risk Block" else "Approve", s, r) for r, s in reasons.items()]
    answers = [(r, "Issuer", "Approved" if r in ("Not Applicable", "Risk Block") else "Refused", datetime(2025, 3, 1))
               for r in reasons]
    found = authorisation_outcome_rules(spark.createDataFrame(
        rows, "payment_id string, authentication_used int, authentication_result string, decision string, "
              "authorisation_status string, decline_reason string"), spark.createDataFrame(
        answers, "payment_id string, source string, outcome string, responded_at timestamp_ntz")).collect()
    assert {r.payment_id: r.rule_authorisation_status for r in found} == reasons


def test_a_fee_part_of_zero_is_used(spark):
    payment = spark.createDataFrame([(Decimal("100.00"),)], "amount decimal(15,2)")
    assert with_processing_fee(payment, fixed=Decimal(0)).first().processing_fee == Decimal("1.40")
    assert with_processing_fee(payment, rate=Decimal(0)).first().processing_fee == Decimal("0.20")


def test_unique_by_key_tells_repeats_from_conflicts(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", None), (2, None, "a"), (3, "b", "c")]
    found = unique_by_key(spark.createDataFrame(rows, "id int, x string, y string"), "id").collect()
    assert sorted(r.id for r in found) == [1, 3]


def test_loading_shuffles_only_used_columns(spark):
    rows = spark.range(10).selectExpr("id", "id as used", "id as unused")
    plan = unique_by_key(rows, "id").select("id", "used")._jdf.queryExecution().optimizedPlan().toString()
    assert "unused" not in plan.split("xxhash64")[0]

"""Refreshed results, standing answers, won-back purchases, alerts and delivery scores (all rows made up)."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal as D

from payscope.jobs.common import enriched
from payscope.jobs.ingest import restate_monthly_results
from payscope.operators.features import authorisation_outcome_rules
from payscope.operators.quality import delivery_quality
from payscope.plans.decisions import dispute_cohorts, purchases, recovered_declines, risk_policy_impact
from payscope.plans.reports import monthly_performance
from payscope.plans.restatement import refresh
from payscope.sources.tables import Tables
from payscope.storage import Versions
from tests.factories import frame, write_tables

T = dt.datetime
LINE = ("P9,2025-05-01 10:00:00,M1,C1,12.50,GBP,0.38,Card,Debit,Visa,GB,GB,GB,Mobile,DEV1,"
        "0,0,0,0,1,0,Not Attempted,10,Approve,Approved,Not Applicable,0,Not Refunded")


def test_refresh_restates_the_months_it_touches_once(spark, tmp_path):
    at = T(2025, 8, 1)
    fraud = LINE.replace("P9", "P2").replace("2025-05-01", "2025-04-02").replace("Not Applicable,0,", "Not Applicable,1,")
    folder = write_tables(
        spark, str(tmp_path / "tables"),
        payments=[dict(payment_id="P1"), dict(payment_id="P2", transaction_timestamp=T(2025, 4, 2)),
                  dict(payment_id="P3", transaction_timestamp=T(2025, 6, 2))],
        disputes=[dict()], dispute_updates=[dict(), dict(dispute_id="D404")],
        payment_files=[dict(line=LINE, line_no=2, received_at=at), dict(line=fraud, line_no=3, received_at=at),
                       dict(line="P7,broken", line_no=4, received_at=at)])
    tables, target = Tables(spark, folder), str(tmp_path / "out")
    found = {r.transaction_month: r for r in refresh(tables, target).collect()}
    assert {m: r.restated for m, r in found.items()} == {"2025-03": True, "2025-04": True, "2025-05": True, "2025-06": False}
    assert found["2025-03"].net_revenue_change == D("100.00")        # the dispute was won
    assert (found["2025-04"].total_losses_before, found["2025-04"].total_losses_after) == (0, D("12.50"))
    assert (found["2025-05"].total_attempts_before, found["2025-05"].total_attempts_after) == (0, 1)
    stored = Versions(spark, f"{target}/tables")
    assert stored.read("payments").count() == 4 and stored.read("quarantined_lines").count() == 1
    assert stored.read("unknown_updates").count() == 1
    assert Versions(spark, f"{target}/star_schema").read("payments").count() == 4
    assert Versions(spark, f"{target}/monthly_report").read("report").count() == 4
    again = tables.replaced(payments=stored.read("payments"), disputes=stored.read("disputes"))
    assert refresh(again, target).where("restated").count() == 0


def test_refresh_of_delivered_tables_keeps_untouched_months(spark, sf0001):
    rows = restate_monthly_results(spark, sf0001).collect()
    before = {(r.transaction_month, r.currency): r for r in monthly_performance(enriched(spark, sf0001)).collect()}
    assert rows and any(r.restated for r in rows)
    for r in rows:
        old = before.get((r.transaction_month, r.currency))
        assert r.total_attempts_before == (old.total_attempts if old else 0)
        assert r.net_revenue_before == (old.net_revenue if old else 0)
        assert r.net_revenue_change == r.net_revenue_after - r.net_revenue_before


def test_standing_answers(spark):
    def answers(pid, source, *given):
        return [(pid, source, outcome, T(2025, 3, 1, 10, minute)) for minute, outcome in given]

    events = spark.createDataFrame(
        answers("P1", "Issuer", (5, "Approved"), (1, "Refused"))                # a correction, listed first
        + answers("P2", "Issuer", (3, "Approved"), (3, "Refused"))              # a contradiction at the same time
        + answers("P3", "Issuer", (3, "Approved"), (3, "Approved"))             # a repeat
        + answers("P3", "Authentication", (1, "Succeeded"))                     # where none was used
        + answers("P5", "Authentication", (1, "Failed"), (9, "Succeeded")) + answers("P5", "Issuer", (9, "Approved"))
        + answers("P7", "Issuer", (1, "Approved")) + answers("P404", "Issuer", (1, "Approved")),
        "payment_id string, source string, outcome string, responded_at timestamp_ntz")
    payments = frame(spark, "payments", [
        dict(payment_id="P1"), dict(payment_id="P2"), dict(payment_id="P3"), dict(payment_id="P4", authentication_used=1),
        dict(payment_id="P5", authentication_used=1, decision="Review"), dict(payment_id="P7", decision="Block")])
    found = {r.payment_id: (r.rule_authentication_result, r.rule_authorisation_status, r.issuer_corrected,
                            r.authentication_corrected) for r in authorisation_outcome_rules(payments, events).collect()}
    assert found == {
        "P1": ("Not Attempted", "Approved", 1, 0), "P2": ("Not Attempted", "Declined", 1, 0),
        "P3": ("Not Attempted", "Approved", 0, 0), "P4": ("Failed", "Declined", 0, 0),
        "P5": ("Successful", "Approved", 0, 1), "P7": ("Not Attempted", "Declined", 0, 0)}


def test_purchases_chain_attempts_within_the_hour(spark, tmp_path):
    start = T(2025, 3, 1, 0, 30)
    hot = [dict(payment_id=f"H{i:03d}", transaction_timestamp=start + dt.timedelta(minutes=50 * i),
                authorisation_status="Approved" if i == 299 else "Declined", amount=D(i + 1),
                decline_reason="Not Applicable" if i == 299 else "Risk Block") for i in range(300)]
    other = [("A1", 0, "Declined", "C2"), ("A2", 3600, "Approved", "C2"), ("A3", 7201, "Declined", "C2"),
             ("B2", 0, "Approved", "C3"), ("B1", 0, "Declined", "C3")]
    payments = hot + [dict(payment_id=p, transaction_timestamp=start + dt.timedelta(seconds=s), authorisation_status=a,
                           customer_id=c, decline_reason="Issuer Decline") for p, s, a, c in other]
    e = enriched(spark, write_tables(spark, str(tmp_path), payments=payments,
                                     customers=[dict(customer_id=c) for c in ("C1", "C2", "C3")]))
    assert sorted((r["first"].payment_id, r.attempts) for r in purchases(e).collect()) == [
        ("A1", 2), ("A3", 1), ("B1", 2), ("H000", 300)]
    found = {r.decline_reason: tuple(r)[2:] for r in recovered_declines(e).collect()}
    assert found == {"Risk Block": (1, 1, 1, 100.0, D("300.00"), D("0.00")),
                     "Issuer Decline": (3, 2, 2, 66.67, D("200.00"), D("100.00"))}


def test_thresholds_and_cohorts_add_up(spark, sf0001):
    e = enriched(spark, sf0001)
    monthly = {(r.transaction_month, r.currency): r for r in monthly_performance(e).collect()}
    last = {}
    for r in dispute_cohorts(e).orderBy("age_days").collect():
        last[r.transaction_month, r.currency] = r
    assert last and all(r.cumulative_disputes == monthly[k].disputed_payments
                        and r.approved_payments == monthly[k].approved_payments for k, r in last.items())
    rows = sorted(risk_policy_impact(e).collect(), key=lambda r: (r.currency, r.threshold))
    assert len(rows) == 101 * len({r.currency for r in rows})
    for a, b in zip(rows, rows[1:]):
        if a.currency == b.currency:
            assert b.stopped_fraud <= a.stopped_fraud and b.stopped_good <= a.stopped_good
        else:
            assert b.threshold == 0 and b.approval_rate_pct == 0


def test_delivery_quality_counts_each_line_once(spark):
    lines = {("a.csv", 1): ["payment_id,transaction_timestamp", LINE, LINE.replace("12.50", "-1.00").replace("M1", "M404"),
                            LINE + ",more", LINE.replace("C1", "C404")],
             ("a.csv", 2): ["payment_id,transaction_timestamp"], ("b.csv", 1): [LINE, LINE]}
    files = frame(spark, "payment_files", [dict(file_name=f, received_at=T(2025, 6, day), line_no=n, line=line)
                                           for (f, day), own in lines.items() for n, line in enumerate(own, 1)])
    found = delivery_quality(files, frame(spark, "merchants", [{}]), frame(spark, "customers", [{}, {}])).collect()
    assert {(r.file_name, r.received_at.day): tuple(r)[2:] for r in found} == {
        ("a.csv", 1): (4, 1, 2, 1, 25.0), ("a.csv", 2): (0, 0, 0, 0, None), ("b.csv", 1): (2, 0, 0, 2, 100.0)}

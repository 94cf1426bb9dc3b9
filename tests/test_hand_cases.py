"""Boundary cases worked out by hand from the business rules (all inputs made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payscope.functions.measures import pct, rounded_ratio
from payscope.jobs import reports as jobs
from payscope.jobs.common import analysis, enriched
from payscope.jobs.quality import check_analysis_run
from payscope.operators import disputes as dis
from payscope.operators import features as fe
from payscope.operators.quality import ValidationError, checked_join, key_repeats, validate_disputes
from payscope.plans import reports
from tests.factories import frame, write_tables

T = dt.datetime


def test_rates_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(141, 160), (201, 20000), (1, 0), (-1, 8)], "p long, w long")
    got = df.select(pct(F.col("p"), F.col("w")).alias("r"),
                    rounded_ratio(F.col("p"), F.col("w"), 2).alias("q")).collect()
    assert [r.r for r in got] == [88.13, 1.01, None, -12.5]
    assert got[3].q == -0.13


LOSS_CASES = [
    # status, fraud, dispute status, fraud loss, other loss, net revenue, dictionary loss
    ("Declined", 0, None, "0.00", "0.00", "0.00", "0.00"),
    ("Approved", 0, None, "0.00", "0.00", "1.60", "0.00"),
    ("Approved", 0, "Won", "0.00", "15.00", "-13.40", "15.00"),
    ("Approved", 0, "Lost", "0.00", "115.00", "-113.40", "115.00"),
    ("Approved", 0, "Pending", "0.00", "115.00", "-113.40", "15.00"),
    ("Approved", 1, None, "100.00", "0.00", "-98.40", "100.00"),
    ("Approved", 1, "Won", "15.00", "0.00", "-13.40", "115.00"),
    ("Approved", 1, "Lost", "115.00", "0.00", "-113.40", "115.00"),
    ("Approved", 1, "Pending", "115.00", "0.00", "-113.40", "115.00"),
]


def test_loss_truth_table(spark, tmp_path):
    payments, disputes = [], []
    for i, (status, fraud, dstatus, *_rest) in enumerate(LOSS_CASES):
        pid, cur = f"P{i}", f"X{i:02d}"
        payments.append(dict(payment_id=pid, currency=cur, authorisation_status=status,
                             confirmed_fraud=fraud))
        if dstatus:
            recovered = Decimal("100.00") if dstatus == "Won" else Decimal("0.00")
            disputes.append(dict(dispute_id=f"D{i}", payment_id=pid, dispute_status=dstatus,
                                 recovered_amount=recovered,
                                 resolution_date=None if dstatus == "Pending" else dt.date(2025, 4, 1),
                                 net_dispute_loss=Decimal("115.00") - recovered))
    folder = write_tables(spark, str(tmp_path), payments=payments, disputes=disputes)
    e = enriched(spark, folder)
    rows = {r.currency: r for r in reports.currency_performance(e).collect()}
    dictionary = {r.currency: r for r in reports.gross_loss_model(e).collect()}
    losses = {r.currency: r for r in e.select("currency", "modelled_fraud_loss",
                                              "modelled_nonfraud_dispute_loss").collect()}
    for i, (_s, _f, _d, fraud_loss, other_loss, net, dict_loss) in enumerate(LOSS_CASES):
        cur = f"X{i:02d}"
        assert losses[cur].modelled_fraud_loss == Decimal(fraud_loss)
        assert losses[cur].modelled_nonfraud_dispute_loss == Decimal(other_loss)
        assert rows[cur].net_revenue == Decimal(net)
        assert dictionary[cur].total_modelled_losses == Decimal(dict_loss)


def test_velocity_ties_count_up_in_id_order(spark):
    p = frame(spark, "payments", [
        dict(payment_id="P1", transaction_timestamp=T(2025, 1, 1, 10, 0, 0)),
        dict(payment_id="P2", transaction_timestamp=T(2025, 1, 1, 11, 0, 0)),
        dict(payment_id="P3", transaction_timestamp=T(2025, 1, 1, 11, 0, 0)),
        dict(payment_id="P4", transaction_timestamp=T(2025, 1, 1, 11, 0, 1)),
        dict(payment_id="P4", transaction_timestamp=T(2025, 1, 1, 11, 0, 1)),
        dict(payment_id="Q1", customer_id="C2", transaction_timestamp=T(2025, 1, 1, 10, 30)),
    ])
    got = {r.payment_id: r.velocity_1h for r in fe.payment_velocity(p).collect()}
    assert got == {"P1": 1, "P2": 2, "P3": 3, "P4": 3, "Q1": 1}


def test_velocity_window_crosses_bucket_edges(spark):
    times = [T(2025, 1, 1, 9, 59, 59), T(2025, 1, 1, 10, 0, 0), T(2025, 1, 1, 10, 59, 59),
             T(2025, 1, 1, 10, 59, 59), T(2025, 1, 1, 11, 59, 59), T(2025, 1, 1, 12, 0, 0)]
    p = frame(spark, "payments", [dict(payment_id=f"P{i}", transaction_timestamp=t)
                                  for i, t in enumerate(times)])
    got = {r.payment_id: r.velocity_1h for r in fe.payment_velocity(p).collect()}
    # brute force: triples in [t - 1h, t) plus ties up to the id
    want = {}
    for i, t in enumerate(times):
        want[f"P{i}"] = sum(1 for j, u in enumerate(times)
                            if t - dt.timedelta(hours=1) <= u < t or (u == t and j <= i))
    assert got == want


def test_median_outlier_flags_only_above_three_times(spark):
    eligible = frame(spark, "payments", [
        dict(payment_id=f"P{i}", amount=Decimal(a)) for i, a in
        enumerate(["10.00", "10.00", "10.00", "30.00", "31.00"])]).select(*dis.ELIGIBLE_COLUMNS)
    merchants = frame(spark, "merchants", [{}])
    got = {r.payment_id: (r.industry_median, r.amount_outlier)
           for r in dis.amount_outliers(eligible, merchants).collect()}
    assert got["P4"] == (10.0, 1) and got["P3"] == (10.0, 0) and got["P0"] == (10.0, 0)


def _features(spark, tmp_path, payments, customers=None, merchants=None):
    folder = write_tables(spark, str(tmp_path), payments=payments,
                          customers=customers or [{}], merchants=merchants or [{}])
    from payscope.jobs.common import loaded
    return fe.feature_table(loaded(spark, folder))




def test_new_customer_ages_90_and_91(spark, tmp_path):
    when = T(2025, 3, 1, 10, 0, 0)
    customers = [dict(customer_id="A", account_created_at=(when - dt.timedelta(days=90)).date()),
                 dict(customer_id="B", account_created_at=(when - dt.timedelta(days=91)).date()),
                 dict(customer_id="Z", account_created_at=(when - dt.timedelta(days=400)).date(),
                      historical_orders=0)]
    payments = [dict(payment_id=c, customer_id=c, transaction_timestamp=when) for c in "ABZ"]
    got = {r.payment_id: (r.account_age_days, r.new_customer)
           for r in _features(spark, tmp_path, payments, customers).collect()}
    assert got == {"A": (90, 1), "B": (91, 0), "Z": (400, 1)}


def test_score_floor_and_clip(spark, tmp_path):
    quiet = dict(payment_id="LOW", customer_id="C1", merchant_id="M1")
    loud = dict(payment_id="HIGH", customer_id="C2", merchant_id="M2", device_id="NEWDEV9",
                issuer_country="US", billing_country="FR", ip_country="DE", amount=Decimal("99.00"),
                transaction_timestamp=T(2025, 10, 5, 12, 0, 0))
    burst = [dict(payment_id=f"HB{i}", customer_id="C2", merchant_id="M2",
                  transaction_timestamp=T(2025, 10, 5, 11, 30, i)) for i in range(2)]
    customers = [dict(customer_id="C1"),
                 dict(customer_id="C2", historical_chargebacks=2, historical_orders=0)]
    merchants = [dict(merchant_id="M1", risk_category="Low", industry="Fashion"),
                 dict(merchant_id="M2", risk_category="High", industry="Gaming",
                      merchant_country="GB")]
    feats = _features(spark, tmp_path, [quiet, loud, *burst], customers, merchants)
    scored = {r.payment_id: r for r in fe.risk_scoring(feats).collect()}
    assert scored["LOW"].risk_score == 5
    assert scored["HIGH"].risk_score == 100


def test_decision_bands(spark):
    df = spark.createDataFrame([(59,), (60,), (79,), (80,)], "s int")
    got = [r.d for r in df.select(fe.decision(F.col("s")).alias("d")).collect()]
    assert got == ["Approve", "Review", "Review", "Block"]


def test_decline_reason_precedence(spark):
    p = frame(spark, "payments", [dict(authorisation_status="Declined", decision="Block",
                                       authentication_result="Failed", velocity_1h=3,
                                       decline_reason="Risk Block")])
    row = fe.decline_reasons(p).first()
    assert row.rule_decline_reason == "Risk Block" and row.matches == 1


def _merchant_perf_row(spark, tmp_path, payments):
    folder = write_tables(spark, str(tmp_path), payments=payments)
    return jobs.merchant_performance(spark, folder)


def test_merchant_with_only_declines(spark, tmp_path):
    rows = [dict(payment_id=f"P{i}", authorisation_status="Declined",
                 decline_reason="Issuer Decline") for i in range(3)]
    r = _merchant_perf_row(spark, tmp_path, rows).first()
    assert r.approval_rate_pct == 0.0
    assert r.fraud_rate_pct is None and r.dispute_rate_pct is None
    assert r.volume_growth_pct is None


def test_approval_drift_uses_unrounded_rates(spark, tmp_path):
    rows = []
    for i in range(30):
        rows.append(dict(payment_id=f"A{i:02d}", transaction_timestamp=T(2025, 3, 1, 10, i),
                         authorisation_status="Approved" if i < 20 else "Declined"))
    for i in range(12):
        rows.append(dict(payment_id=f"B{i:02d}", transaction_timestamp=T(2025, 11, 1, 10, i),
                         authorisation_status="Approved" if i < 4 else "Declined"))
    folder = write_tables(spark, str(tmp_path), payments=rows)
    r = jobs.approval_drift(spark, folder).first()
    assert (r.jan_to_sep_approval_rate_pct, r.oct_to_dec_approval_rate_pct,
            r.approval_rate_change_pct_points) == (66.67, 33.33, -33.33)


def test_approval_drift_minimums(spark, tmp_path):
    rows = [dict(payment_id=f"A{i:02d}", transaction_timestamp=T(2025, 3, 1, 10, i))
            for i in range(29)]
    rows += [dict(payment_id=f"B{i:02d}", transaction_timestamp=T(2025, 11, 1, 10, i))
             for i in range(12)]
    folder = write_tables(spark, str(tmp_path), payments=rows)
    assert jobs.approval_drift(spark, folder).count() == 0


def test_investigation_reasons_and_order(spark):
    base = dict(merchant_name="n", industry="i", merchant_country="GB", currency="GBP",
                total_attempts=10, approval_rate_pct=90.0, fraud_rate_pct=0.0,
                dispute_rate_pct=0.0, approved_volume=Decimal("1.00"),
                gross_processing_revenue=Decimal("1.00"), total_losses=Decimal("0.00"),
                net_revenue=Decimal("0.00"), volume_growth_pct=0.0)
    cases = [dict(merchant_id="U", net_revenue=Decimal("-0.01"), fraud_rate_pct=5.0),
             dict(merchant_id="H", dispute_rate_pct=2.0),
             dict(merchant_id="A", approval_rate_pct=85.0),
             dict(merchant_id="G", volume_growth_pct=-20.0),
             dict(merchant_id="N", fraud_rate_pct=None, volume_growth_pct=None)]
    schema = ("merchant_id string, merchant_name string, industry string, merchant_country string,"
              " currency string, total_attempts long, approval_rate_pct double,"
              " fraud_rate_pct double, dispute_rate_pct double, approved_volume decimal(25,2),"
              " gross_processing_revenue decimal(25,2), total_losses decimal(25,2),"
              " net_revenue decimal(25,2), volume_growth_pct double")
    cols = ["merchant_id", *base]
    df = spark.createDataFrame([tuple({**base, **c}[k] for k in cols) for c in cases], schema)
    got = [(r.merchant_id, r.investigation_reason)
           for r in reports.merchants_to_investigate(df).collect()]
    assert got == [("U", "Unprofitable"), ("H", "High Risk"), ("G", "Declining Volume")]
    every = {r.merchant_id: r.investigation_reason
             for r in reports.merchant_monitoring_list(df).collect()}
    assert every["A"] == "No Immediate Concern" and every["N"] == "No Immediate Concern"


def test_inner_and_left_enrichment(spark, tmp_path):
    payments = [dict(payment_id="P1"), dict(payment_id="P2", merchant_id="M404")]
    disputes = [dict(dispute_id="D1", payment_id="P1"), dict(dispute_id="D2", payment_id="P2")]
    folder = write_tables(spark, str(tmp_path), payments=payments, disputes=disputes)
    assert [r.payment_id for r in enriched(spark, folder).collect()] == ["P1"]
    rows = {r.payment_id: r for r in analysis(spark, folder).collect()}
    assert set(rows) == {"P1", "P2"} and rows["P2"].merchant_name is None
    assert rows["P1"].dispute_status == "Lost" and rows["P2"].dispute_status == "No Dispute"
    assert rows["P2"].disputed_amount == Decimal("0.00") and rows["P2"].has_dispute == 0
    checks = {r.check_name: r for r in check_analysis_run(spark, folder).collect()}
    assert checks["flagged_disputes"].passed and checks["flagged_disputes"].observed == 1


def test_checked_join_refuses_repeated_keys(spark):
    p = frame(spark, "payments", [dict(payment_id="P1")])
    d = frame(spark, "disputes", [dict(dispute_id="D1"), dict(dispute_id="D2")])
    with pytest.raises(ValidationError):
        checked_join(p, d, "payment_id", "left", "one_to_one")


def test_duplicate_key_count(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    r = key_repeats(df, ["k"]).first()
    assert (r.duplicated_keys, r.extra_rows) == (1, 2)


def test_dispute_on_payment_day_is_a_violation(spark):
    p = frame(spark, "payments", [dict(transaction_timestamp=T(2025, 3, 5, 23, 0, 0))])
    d = frame(spark, "disputes", [dict(dispute_date=dt.date(2025, 3, 5))])
    got = {r.rule: r.violations for r in validate_disputes(d, p).collect()}
    assert got["after_payment_day"] == 1


def test_gap_free_ids_follow_date_then_payment(spark):
    rows = [dict(dispute_id=f"X{i}", payment_id=f"P{(i * 7) % 50:03d}",
                 dispute_date=dt.date(2025, 1, 1) + dt.timedelta(days=i % 5)) for i in range(50)]
    d = frame(spark, "disputes", rows).repartition(7)
    got = sorted((r.new_dispute_id, r.dispute_id) for r in dis.assign_dispute_ids(d).collect())
    want = sorted(rows, key=lambda r: (r["dispute_date"], r["payment_id"]))
    assert [x[1] for x in got] == [r["dispute_id"] for r in want]
    assert [x[0] for x in got] == [f"D{i:06d}" for i in range(1, 51)]


def test_latest_update_wins_with_tie_rules(spark):
    d = frame(spark, "disputes", [dict(dispute_id="D1"), dict(dispute_id="D2")])
    when = T(2025, 4, 1, 9, 0, 0)
    u = frame(spark, "dispute_updates", [
        dict(dispute_id="D1", dispute_status="Pending", resolution_date=None,
             recovered_amount=Decimal("0.00"), updated_at=when - dt.timedelta(days=1)),
        dict(dispute_id="D1", dispute_status="Won", updated_at=when),
        dict(dispute_id="D1", dispute_status="Lost", recovered_amount=Decimal("0.00"),
             updated_at=when),
        dict(dispute_id="D9", dispute_status="Won", updated_at=when)])
    got = {r.dispute_id: r for r in dis.apply_dispute_updates(d, u).collect()}
    assert got["D1"].dispute_status == "Lost" and got["D1"].net_dispute_loss == Decimal("115.00")
    assert got["D2"].dispute_status == "Lost" and set(got) == {"D1", "D2"}


def test_rules_needing_a_payment_pass_without_one(spark):
    p = frame(spark, "payments", [dict(payment_id="P1")])
    d = frame(spark, "disputes", [dict(dispute_id="D9", payment_id="P404",
                                       disputed_amount=Decimal("9999.00"),
                                       net_dispute_loss=Decimal("10014.00"))])
    got = {r.rule: r.violations for r in validate_disputes(d, p).collect()}
    assert got["known_payment"] == 1
    assert got["on_approved"] == 0 and got["within_payment_amount"] == 0
    assert got["after_payment_day"] == 0


def test_incident_lowers_authentication_and_approval(spark, tmp_path):
    payments = [dict(payment_id="A", merchant_id="M1"), dict(payment_id="B", merchant_id="M1",
                                                            transaction_timestamp=T(2025, 10, 2))]
    feats = _features(spark, tmp_path, payments)
    base = {r.payment_id: r for r in fe.payment_propensities(feats).collect()}
    hit = F.col("transaction_timestamp") >= F.lit(T(2025, 10, 1)).cast("timestamp_ntz")
    got = {r.payment_id: r for r in fe.payment_propensities(feats, incident=hit).collect()}
    assert got["A"] == base["A"]
    assert got["B"].authentication_propensity == pytest.approx(
        max(base["B"].authentication_propensity - 0.30, 0.25))
    assert got["B"].approval_propensity == pytest.approx(base["B"].approval_propensity - 0.12)

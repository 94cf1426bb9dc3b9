"""Payment file parsing, upserts and the micro-batch jobs (all input lines made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from payscope.sources import payment_files as pf
from payscope.sources.schemas import PAYMENTS
from payscope.streaming import jobs as streams
from payscope.plans.reports import monthly_performance
from payscope.jobs.common import enriched
from payscope.operators import disputes as dis
from payscope.operators.features import payment_velocity
from tests.factories import frame
from tests.helpers import assert_same_rows

HEADER = ",".join(f.name for f in PAYMENTS.fields)
GOOD = ("P9,2025-05-01 10:00:00,M1,C1,12.50,GBP,0.38,Card,Debit,Visa,GB,GB,GB,Mobile,DEV1,"
        "0,0,0,0,1,0,Not Attempted,10,Approve,Approved,Not Applicable,0,Not Refunded")


def _lines(spark, rows):
    data = [dict(file_name=f, line_no=n, line=text, received_at=at) for f, n, text, at in rows]
    return frame(spark, "payment_files", data)


def test_line_rules(spark):
    at = dt.datetime(2025, 6, 1)
    quoted = GOOD.replace("Card", '"Card"', 1).replace("P9", "P10", 1)
    rows = [
        ("a.csv", 1, "﻿" + HEADER, at),
        ("a.csv", 2, GOOD + "\r", at),
        ("a.csv", 3, quoted, at),
        ("a.csv", 4, GOOD.replace(",Not Refunded", ""), at),
        ("a.csv", 5, GOOD + ",extra", at),
        ("a.csv", 6, GOOD.replace("2025-05-01 10:00:00", "2025/05/01 10:00"), at),
        ("a.csv", 7, GOOD.replace("12.50", "12.505"), at),
        ("a.csv", 8, GOOD.replace(",DEV1,", ",,"), at),
        ("a.csv", 9, GOOD.replace(",0,0,0,0,1,", ",0,0,x,0,1,"), at),
    ]
    parsed = {r.line_no: r for r in pf.parse_lines(_lines(spark, rows)).collect()}
    assert 1 not in parsed
    assert parsed[2].reason is None and parsed[2].refund_status == "Not Refunded"
    assert parsed[3].reason is None and parsed[3].payment_method == "Card"
    assert (parsed[4].reason, parsed[4].bad_column) == ("field_count", None)
    assert parsed[5].reason == "field_count"
    assert (parsed[6].reason, parsed[6].bad_column) == ("bad_value", "transaction_timestamp")
    assert parsed[7].bad_column == "amount"
    assert parsed[8].bad_column == "device_id"
    assert parsed[9].bad_column == "is_cross_border"


def test_latest_delivery_wins_and_rerun_is_stable(spark, tmp_path):
    early, late = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)
    refunded = GOOD.replace("Not Refunded", "Fully Refunded")
    files = _lines(spark, [("b.csv", 2, refunded, early), ("a.csv", 2, GOOD, late),
                           ("c.csv", 3, GOOD.replace("P9", "P1", 1), early)])
    payments = frame(spark, "payments", [dict(payment_id="P1"), dict(payment_id="P1"),
                                         dict(payment_id="P2")])
    out = {r.payment_id: r for r in pf.ingest_payment_files(payments, files).collect()}
    assert set(out) == {"P1", "P2", "P9"} and out["P9"].refund_status == "Not Refunded"
    assert out["P1"].amount == 12.5
    table = str(tmp_path / "payments")
    pf.create_payments_table(table, payments)
    first = sorted(map(tuple, pf.upsert_into_table(table, files, str(tmp_path / "q")).collect()))
    second = sorted(map(tuple, pf.upsert_into_table(table, files, str(tmp_path / "q")).collect()))
    assert first == second and len(first) == 3
    from payscope.storage import Versions
    assert sorted(Versions(spark, table).committed()) == [1, 2, 3]


def _split_into_files(df, folder, n):
    """Write ``df`` as ``n`` Parquet files in ``folder`` (one batch per file when streamed)."""
    df.withColumn("_b", F.abs(F.hash("*")) % n).repartition(n, "_b").drop("_b") \
        .write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _stage(src, names, dst):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        os.link(os.path.join(src, name), os.path.join(dst, name))


def test_payment_stream_survives_restart_and_matches_batch(spark, sf0001, tmp_path):
    files = spark.read.parquet(os.path.join(sf0001, "payment_files.parquet"))
    payments = spark.read.parquet(os.path.join(sf0001, "payments.parquet"))
    parts = _split_into_files(files, str(tmp_path / "all"), 4)
    live, state = str(tmp_path / "live"), str(tmp_path / "state")
    _stage(str(tmp_path / "all"), parts[2:], live)
    streams.stream_payment_ingest(spark, payments, live, state, max_files=1, snapshot_every=2)
    _stage(str(tmp_path / "all"), parts[:2], live)
    got = streams.stream_payment_ingest(spark, payments, live, state, max_files=1,
                                        snapshot_every=2)
    assert_same_rows(got.collect(), pf.ingest_payment_files(payments, files).collect())
    from payscope.storage import Versions
    assert Versions(spark, f"{state}/winners/snapshots").latest() is not None


def test_dispute_stream_matches_batch(spark, sf0001, tmp_path):
    updates = spark.read.parquet(os.path.join(sf0001, "dispute_updates.parquet"))
    disputes = spark.read.parquet(os.path.join(sf0001, "disputes.parquet"))
    parts = _split_into_files(updates, str(tmp_path / "all"), 3)
    live, state = str(tmp_path / "live"), str(tmp_path / "state")
    _stage(str(tmp_path / "all"), parts[1:], live)
    streams.stream_dispute_updates(spark, disputes, live, state, max_files=1, snapshot_every=2)
    _stage(str(tmp_path / "all"), parts[:1], live)
    got = streams.stream_dispute_updates(spark, disputes, live, state, max_files=1,
                                         snapshot_every=2)
    assert_same_rows(got.collect(), dis.apply_dispute_updates(disputes, updates).collect())


def test_monthly_stream_matches_batch(spark, sf0001, tmp_path):
    payments = spark.read.parquet(os.path.join(sf0001, "payments.parquet"))
    parts = _split_into_files(payments, str(tmp_path / "all"), 3)
    live, state = str(tmp_path / "live"), str(tmp_path / "state")
    m = spark.read.parquet(os.path.join(sf0001, "merchants.parquet"))
    c = spark.read.parquet(os.path.join(sf0001, "customers.parquet"))
    d = spark.read.parquet(os.path.join(sf0001, "disputes.parquet"))
    _stage(str(tmp_path / "all"), parts[:1], live)
    streams.stream_monthly_performance(spark, live, m, c, d, state, max_files=1)
    _stage(str(tmp_path / "all"), parts[1:], live)
    got = streams.stream_monthly_performance(spark, live, m, c, d, state, max_files=1)
    want = monthly_performance(enriched(spark, sf0001))
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_velocity_alert_stream_matches_batch(spark, sf0001, tmp_path):
    payments = spark.read.parquet(os.path.join(sf0001, "payments.parquet"))
    parts = _split_into_files(payments, str(tmp_path / "all"), 3)
    live, state = str(tmp_path / "live"), str(tmp_path / "state")
    _stage(str(tmp_path / "all"), parts[2:], live)
    streams.stream_velocity_alerts(spark, live, state, max_files=1)
    _stage(str(tmp_path / "all"), parts[:2], live)
    got = streams.stream_velocity_alerts(spark, live, state, max_files=1)
    want = payment_velocity(payments).filter("velocity_1h >= 3")
    assert_same_rows(got.select(*want.columns).collect(), want.collect())

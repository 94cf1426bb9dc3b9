"""Gates on check reports, and the tables that jobs store (all input rows made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.jobs import features, ingest, quality
from payscope.operators.quality import ValidationError, gate
from payscope.session import folder_key, job_dir
from payscope.storage import Versions
from tests.factories import write_tables
from tests.helpers import assert_same_rows


def test_gates_name_the_failed_rules(spark, tmp_path):
    clean = write_tables(spark, str(tmp_path / "clean"))
    bad = write_tables(spark, str(tmp_path / "bad"), payments=[
        dict(payment_id="P1", authorisation_status="Approved", decline_reason="Issuer Decline"),
        dict(payment_id="P2", merchant_id="M404")])
    for job in (quality.validate_payments, quality.join_cardinality_check):
        assert gate(job(spark, clean), job.__name__).count() > 0
    failed = [r.rule for r in quality.validate_payments(spark, bad).collect() if r.violations]
    with pytest.raises(ValidationError) as error:
        gate(quality.validate_payments(spark, bad), "payments")
    assert failed and all(rule in str(error.value) for rule in failed)
    with pytest.raises(ValidationError, match="unmatched_merchants"):
        gate(quality.check_analysis_run(spark, bad), "analysis")
    with pytest.raises(ValueError):
        gate(quality.time_range_check(spark, clean).select(F.lit(1)), "no report")


def test_jobs_store_their_tables_and_reruns_change_nothing(spark, tmp_path):
    updates = [dict(dispute_id="D1"), dict(dispute_id="D404")]
    folder = write_tables(spark, str(tmp_path), dispute_updates=updates)

    def stored(root, table):
        return Versions(spark, job_dir(spark, f"{root}/{folder_key(folder)}")).read(table).collect()

    for job, root, tables in [
            (features.risk_scoring, "scored_payments", ["scores"]),
            (features.apply_dispute_updates, "dispute_updates", ["disputes", "unknown_updates"]),
            (ingest.ingest_payment_files, "payment_files", ["winners", "quarantine"])]:
        first = job(spark, folder).collect()
        before = [stored(root, table) for table in tables]
        assert_same_rows(job(spark, folder).collect(), first)
        for table, rows in zip(tables, before):
            assert_same_rows(stored(root, table), rows)
    assert [r.dispute_id for r in stored("dispute_updates", "unknown_updates")] == ["D404"]
    assert stored("scored_payments", "scores")[0].transaction_month is not None

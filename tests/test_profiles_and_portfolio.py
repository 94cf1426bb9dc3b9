"""Schema drift, portfolio categories, stored checks and the reach of a stream's batches (all rows made up)."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from payscope.jobs.features import settle_disputes
from payscope.operators.profile import schema_diff
from payscope.sources.tables import Tables
from payscope.storage import Versions
from payscope.streaming import jobs as streams
from tests.factories import frame


def test_schema_drift_is_named(spark):
    rates = frame(spark, "currency_rates", [{}])
    drifted = rates.drop("rate_source").withColumn("rate_year", F.lit("2025")).withColumn("Note", F.lit(1))
    found = schema_diff(spark, {"currency_rates": drifted, "disputes": frame(spark, "disputes", [{}])}).collect()
    assert {tuple(r) for r in found} == {
        ("currency_rates", "rate_source", "missing", None), ("currency_rates", "Note", "unexpected", "int"),
        ("currency_rates", "rate_year", "type", "string")}


class Progress(StreamingQueryListener):
    def __init__(self):
        self.batches = []

    def onQueryStarted(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def onQueryProgress(self, event):
        if event.progress.numInputRows:
            self.batches.append((event.progress.numInputRows, event.progress.stateOperators[0].numRowsUpdated))


def test_late_batches_touch_no_more_than_their_own_keys(spark, sf0001, tmp_path):
    payments = spark.read.parquet(os.path.join(sf0001, "payments.parquet"))
    payments.repartition(4, "payment_id").write.parquet(str(tmp_path / "live"))
    tables, seen = Tables(spark, sf0001), Progress()
    spark.streams.addListener(seen)
    try:
        streams.stream_monthly_performance(spark, str(tmp_path / "live"), tables.merchants, tables.customers,
                                           tables.disputes, str(tmp_path / "months"), max_files=1)
        streams.stream_velocity_alerts(spark, str(tmp_path / "live"), str(tmp_path / "alerts"), max_files=1)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(seen)
    # A payment belongs to one key of the first stream and to two of the second.
    assert len(seen.batches) >= 8 and all(updated <= 2 * rows for rows, updated in seen.batches)
    assert sum(rows for rows, _ in seen.batches) == 2 * payments.count()
    # Besides the keyed state a row for each month and currency is all that is kept.
    totals = Versions(spark, str(tmp_path / "months/totals"))
    assert sorted(os.listdir(tmp_path / "months")) == ["_checkpoint", "totals", "view"]
    assert totals.read("rows").count() == totals.read("rows").select("transaction_month", "currency").distinct().count()

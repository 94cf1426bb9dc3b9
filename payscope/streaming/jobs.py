"""Micro-batch jobs over tables that arrive as streams of Parquet files.

Each job reads its stream with the file source, does its work per micro-batch
in ``foreachBatch`` and keeps its state in restart-safe folders (see
``storage``); Structured Streaming's checkpoint records which files each
batch consumed. The final results equal the batch jobs over the whole input,
whatever the batch sizes, arrival order or restarts in between.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payscope.functions.measures import core_derived, money_sum
from payscope.operators.disputes import (UPDATE_COLUMNS, apply_dispute_updates,
                                         unknown_dispute_updates, winning_update_rows)
from payscope.operators.enrich import enriched_payments
from payscope.operators.features import epoch_micros
from payscope.plans.reports import MONTHLY_COLUMNS, monthly_performance
from payscope.sources.payment_files import latest_by_delivery, parse_lines, upsert_payments
from payscope.sources.schemas import DISPUTE_UPDATES, PAYMENT_FILES, PAYMENTS
from payscope.sources.star import LoadedTables, complete, keyed
from payscope.storage import CompactedLog, Versions, stored
from payscope.streaming.storage import stream_path


def _run(spark: SparkSession, source: str, schema: StructType, checkpoint: str, handler,
         max_files: int | None, keyed_state=None) -> None:
    """Read ``source`` in micro-batches up to its end and give each to ``handler``.

    With ``keyed_state``, a streaming aggregate, the handler gets the state of
    every key that the batch touched, as kept in the checkpoint's state store.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(stream_path(spark, source))
    query = ((keyed_state(rows) if keyed_state else rows).writeStream
             .outputMode("update" if keyed_state else "append").foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- payment file ingestion -------------------------------------------------

def _payment_winners(spark: SparkSession, state_dir: str, every: int = 50) -> CompactedLog:
    return CompactedLog(spark, f"{state_dir}/winners", WINNER_SCHEMA, latest_by_delivery, every)


def _dispute_winners(spark: SparkSession, state_dir: str, every: int = 50) -> CompactedLog:
    return CompactedLog(spark, f"{state_dir}/winners", DISPUTE_UPDATES, winning_update_rows,
                        every)


def payment_ingest_batch(state_dir: str, every: int = 50):
    """The per-batch step: quarantine bad lines, log the batch's winning lines.

    Work per batch is proportional to the batch: its valid lines are reduced
    to one winner per payment id and appended to the winners log. The latest
    delivery across batches is chosen when results are read; taking a maximum
    is associative and idempotent, so batch boundaries, order and replays do
    not change it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_lines(batch).persist()
        Versions(spark, f"{state_dir}/quarantine").write(
            {"rows": parsed.filter(F.col("reason").isNotNull())
             .select("file_name", "line_no", "received_at", "reason", "bad_column")}, batch_id)
        new = latest_by_delivery(parsed.filter(F.col("reason").isNull()))
        _payment_winners(spark, state_dir, every).append(new, batch_id)
        parsed.unpersist()
    return handle


def stream_payment_ingest(spark: SparkSession, payments: DataFrame, files_path: str,
                          state_dir: str, max_files: int | None = None,
                          snapshot_every: int = 50) -> DataFrame:
    """Ingest payment file lines as they arrive; return payments with the winners applied.

    No batch rewrites the payments table or earlier winners; the upserted
    table is the stored payments overlaid with the latest winner per id.
    """
    _run(spark, files_path, PAYMENT_FILES, f"{state_dir}/_checkpoint",
         payment_ingest_batch(state_dir, snapshot_every), max_files)
    return current_payments(spark, payments, state_dir)


WINNER_SCHEMA = StructType([PAYMENT_FILES["received_at"], PAYMENT_FILES["file_name"],
                            PAYMENT_FILES["line_no"], *PAYMENTS.fields])


def current_payments(spark: SparkSession, payments: DataFrame, state_dir: str) -> DataFrame:
    """Payments overlaid with the latest valid line per id logged so far."""
    return upsert_payments(payments, _payment_winners(spark, state_dir).current())


QUARANTINE_SCHEMA = StructType([PAYMENT_FILES["file_name"], PAYMENT_FILES["line_no"],
                                PAYMENT_FILES["received_at"],
                                StructField("reason", StringType()),
                                StructField("bad_column", StringType())])


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines the payment stream rejected so far."""
    return Versions(spark, f"{state_dir}/quarantine").read_all("rows", QUARANTINE_SCHEMA)


# --- dispute updates ----------------------------------------------------------

def dispute_update_batch(disputes: DataFrame, state_dir: str, every: int = 50):
    """The per-batch step: set aside unknown updates, log the batch's winning updates.

    As for payments, each batch appends only its own winners; the winner
    across batches is the same maximum taken when results are read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.select(*UPDATE_COLUMNS)
        Versions(spark, f"{state_dir}/unknown").write(
            {"rows": unknown_dispute_updates(disputes, updates)}, batch_id)
        known = updates.join(disputes.select("dispute_id").distinct(), "dispute_id", "left_semi")
        _dispute_winners(spark, state_dir, every).append(winning_update_rows(known), batch_id)
    return handle


def stream_dispute_updates(spark: SparkSession, disputes: DataFrame, updates_path: str,
                           state_dir: str, max_files: int | None = None,
                           snapshot_every: int = 50) -> DataFrame:
    """Apply dispute updates as they arrive; return the current disputes."""
    _run(spark, updates_path, DISPUTE_UPDATES, f"{state_dir}/_checkpoint",
         dispute_update_batch(disputes, state_dir, snapshot_every), max_files)
    return apply_dispute_updates(disputes, _dispute_winners(spark, state_dir).current())


# --- monthly performance ------------------------------------------------------

#: What the monthly figures need of a payment; the state keeps no more.
COUNTED = ["merchant_id", "customer_id", "transaction_timestamp", "amount", "currency", "processing_fee",
           "authorisation_status", "confirmed_fraud"]


def payment_versions(rows: DataFrame) -> DataFrame:
    """The different rows seen of each payment id, and when (a streaming aggregate).

    Within a batch the current time is one fixed value, also when the batch is
    run again, so it tells what a batch added.
    """
    values = [F.col(f.name) for f in PAYMENTS.fields]
    version = F.struct("seen_at", F.xxhash64(*values).alias("row"), *COUNTED)
    return (rows.where(complete(rows)).withColumn("seen_at", F.current_timestamp()).groupBy("payment_id").agg(F.collect_set(version).alias("versions"))
            .withColumn("now", F.current_timestamp()))


def counted_changes(states: DataFrame) -> DataFrame:
    """Payments that a batch adds to the figures (``sign`` 1) or takes from them (-1).

    A payment counts while all rows of its id are equal: it is added with the
    first one and taken away when another one differs.
    """
    def single(versions: Column) -> Column:
        return (F.size(F.array_distinct(F.transform(versions, lambda v: v["row"]))) == 1).cast("int")

    earlier = F.filter("versions", lambda v: v["seen_at"] != F.col("now"))
    rows = states.select("payment_id", (single(F.col("versions")) - single(earlier)).alias("sign"),
                         F.when(F.size(earlier) > 0, earlier).otherwise(F.col("versions"))[0].alias("_row"))
    return rows.where("sign <> 0").select("payment_id", "sign", *[f"_row.{c}" for c in COUNTED])


def monthly_performance_batch(loaded: LoadedTables, state_dir: str):
    """The per-batch step: add what the batch changes to the totals of each month.

    The work grows with the payments of the batch, not with those before it:
    their state is looked up by id, and earlier totals are a row per month and
    currency.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The state is read once, however often the joins look at its rows.
        changes = stored(counted_changes(batch))
        new = monthly_totals(enriched_payments(replace(loaded, payments_keyed=changes), customers=False), F.col("sign"))
        totals = Versions(batch.sparkSession, f"{state_dir}/totals")
        previous = totals.latest(below=batch_id + 1)
        if previous is not None:
            both = totals.read("rows", previous).unionByName(new)
            new = both.groupBy(*MONTH_KEYS).agg(
                *[F.sum(c).cast(both.schema[c].dataType).alias(c) for c in both.columns if c not in MONTH_KEYS])
        totals.write({"rows": new}, batch_id + 1)
        view = totals.read("rows", batch_id + 1).where("total_attempts > 0").withColumns(core_derived())
        Versions(batch.sparkSession, f"{state_dir}/view").write({"rows": view.select(*MONTHLY_COLUMNS)}, batch_id + 1)
    return handle


MONTH_KEYS = ["transaction_month", "currency"]


def monthly_totals(e: DataFrame, sign: Column) -> DataFrame:
    """The sums behind the monthly figures, each payment counted ``sign`` times."""
    counts = {"total_attempts": F.lit(1), "approved_payments": F.col("approved_flag"),
              "declined_payments": F.col("declined_flag"), "fraud_payments": F.when(F.col("confirmed_fraud") == 1, 1).otherwise(0),
              "disputed_payments": F.col("has_dispute")}
    money = {"approved_volume": "approved_amount", "gross_processing_revenue": "gross_processing_revenue",
             "fraud_losses": "modelled_fraud_loss", "nonfraud_dispute_losses": "modelled_nonfraud_dispute_loss"}
    return e.groupBy(*MONTH_KEYS).agg(
        *[F.sum(sign * c).cast("long").alias(name) for name, c in counts.items()],
        *[money_sum(F.when(sign < 0, -F.col(c)).otherwise(F.col(c))).alias(name) for name, c in money.items()])


def stream_monthly_performance(spark: SparkSession, payments_path: str, merchants: DataFrame,
                               customers: DataFrame, disputes: DataFrame, state_dir: str,
                               max_files: int | None = None) -> DataFrame:
    """Keep the monthly performance view current as payments arrive; return it.

    The other tables must stay the same for the life of ``state_dir``.
    """
    empty = keyed(spark.createDataFrame([], PAYMENTS), "payments")
    loaded = LoadedTables(keyed(merchants, "merchants"), keyed(customers, "customers"), empty,
                          keyed(disputes, "disputes")).materialized()
    _run(spark, payments_path, PAYMENTS, f"{state_dir}/_checkpoint",
         monthly_performance_batch(loaded, state_dir), max_files, payment_versions)
    view = Versions(spark, f"{state_dir}/view")
    return monthly_performance(enriched_payments(loaded)) if view.latest() is None else view.read("rows")


# --- velocity alerts ----------------------------------------------------------

TRIPLE = ["payment_id", "customer_id", "transaction_timestamp"]
TRIPLE_SCHEMA = StructType([PAYMENTS[c] for c in TRIPLE])


#: Windows in a period. Most attempts then belong to one period only, which keeps the state small.
WINDOWS = 24


def attempts_by_period(span: int):
    """Attempts of each customer by period of ``WINDOWS * span`` microseconds (a streaming aggregate).

    Each period also holds the last ``span`` of the one before, so it tells the
    velocity of its own attempts by itself, and no state outgrows two periods.
    """
    def state(rows: DataFrame) -> DataFrame:
        micros = epoch_micros(F.col("transaction_timestamp"))
        periods = F.array_distinct(F.array(*[F.floor(at / (WINDOWS * span)) for at in (micros, micros + span)]))
        attempt = F.struct("payment_id", "transaction_timestamp", "seen_at")
        return (rows.where("customer_id is not null and transaction_timestamp is not null")
                .withColumn("seen_at", F.current_timestamp()).withColumn("period", F.explode(periods))
                .groupBy("customer_id", "period").agg(F.collect_set(attempt).alias("attempts")).withColumn("now", F.current_timestamp()))
    return state


def velocity_alert_batch(state_dir: str, threshold: int, window_seconds: int):
    """The per-batch step: write the alerts that the batch raises, or raises to a higher count.

    Only periods that the batch touched are looked at. Counting each attempt's
    window with and without the batch's own attempts shows which alerts are new.
    """
    span = window_seconds * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempts = (batch.where(F.size("attempts") >= threshold).select("customer_id", "period", "now", F.inline("attempts"))
                    .groupBy(*TRIPLE, "period").agg(F.max(F.when(F.col("seen_at") != F.col("now"), 1)).alias("known"))
                    .withColumn("_us", epoch_micros(F.col("transaction_timestamp"))))
        tied = Window.partitionBy("customer_id", "period", "_us").orderBy("payment_id").rowsBetween(Window.unboundedPreceding, 0)
        earlier = Window.partitionBy("customer_id", "period").orderBy("_us").rangeBetween(-span, -1)
        counted = attempts
        for name, column in (("velocity_1h", F.lit(1)), ("before", F.col("known"))):
            counted = counted.withColumn(name, (F.count(column).over(tied) + F.count(column).over(earlier)).cast("int"))
        changed = F.col("known").isNull() | (F.col("before") < F.col("velocity_1h"))
        own = F.floor(F.col("_us") / (WINDOWS * span)) == F.col("period")
        alerts = counted.where(own & changed & (F.col("velocity_1h") >= threshold)).select(*TRIPLE, "velocity_1h")
        Versions(batch.sparkSession, f"{state_dir}/alerts").write({"rows": alerts}, batch_id)
    return handle


ALERT_SCHEMA = StructType(list(TRIPLE_SCHEMA.fields)
                          + [PAYMENTS["velocity_1h"]])


def stream_velocity_alerts(spark: SparkSession, payments_path: str, state_dir: str,
                           threshold: int = 3, window_seconds: int = 3600,
                           max_files: int | None = None) -> DataFrame:
    """Alerts for attempts that are at least the ``threshold``-th of their customer in the window.

    An alert is written when it is first raised, and again only if attempts
    that arrive late raise its count; the highest count stands.
    """
    _run(spark, payments_path, PAYMENTS, f"{state_dir}/_checkpoint",
         velocity_alert_batch(state_dir, threshold, window_seconds), max_files,
         attempts_by_period(window_seconds * 1_000_000))
    alerts = Versions(spark, f"{state_dir}/alerts").read_all("rows", ALERT_SCHEMA)
    return alerts.groupBy(*TRIPLE).agg(F.max("velocity_1h").alias("velocity_1h"))

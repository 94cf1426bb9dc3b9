"""Parsing delivered payment CSV lines, quarantining bad ones, and upserting attempts.

Files arrive as raw lines (``file_name, line_no, line, received_at``). A line is
split on commas outside double quotes, checked against the 28 payment columns
and either parsed to a typed payment row or rejected with the first column
that failed. Valid lines replace every stored row of their payment id; among
several valid lines of one id the latest delivery wins (``received_at``, then
``file_name``, then ``line_no``), so the outcome does not depend on the order
in which lines are processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, IntegerType, TimestampNTZType

from payscope.storage import Versions
from payscope.sources.schemas import PAYMENTS
from payscope.sources.star import without_repeats

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DECIMAL_TEXT = r"^-?\d+(\.\d{1,2})?$"
INTEGER_TEXT = r"^-?\d+$"
N_FIELDS = len(PAYMENTS.fields)
BOM = "﻿"


def _parse(field: Column, dtype) -> Column:
    """The typed value of one text field, NULL when it does not parse."""
    if isinstance(dtype, TimestampNTZType):
        return F.when(field.rlike(TIMESTAMP_TEXT), field.try_cast("timestamp_ntz"))
    if isinstance(dtype, DecimalType):
        return F.when(field.rlike(DECIMAL_TEXT), field.try_cast(dtype))
    if isinstance(dtype, (ByteType, IntegerType)):
        return F.when(field.rlike(INTEGER_TEXT), field.try_cast(dtype))
    return field


FIELD_DDL = ", ".join(f"_f{i} STRING" for i in range(N_FIELDS))
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def split_lines(files: DataFrame) -> DataFrame:
    """Drop trailing carriage returns and header lines; split the rest into 28 text fields.

    Adds ``_n`` (the field count) and ``_f0`` ... ``_f27``. Each line is parsed
    once by ``from_csv``; the ``inline`` generator makes the parsed fields
    plain columns, so later checks do not re-parse the line per field. An
    empty field reads as NULL and counts as empty.
    """
    line = F.regexp_replace(F.col("line"), "\r$", "")
    first = F.regexp_replace(F.split(line, ",", 2)[0], f"^{BOM}", "")
    first = F.regexp_replace(first, '^"|"$', "")
    rows = files.withColumn("_line", line).filter(first != "payment_id")
    parsed = F.from_csv(F.col("_line"), FIELD_DDL, CSV_OPTIONS)
    return rows.select("file_name", "line_no", "received_at",
                       field_count(F.col("_line")).alias("_n"),
                       F.inline(F.array(parsed)))


def parse_lines(files: DataFrame) -> DataFrame:
    """Every non-header line with its typed payment columns, ``reason`` and ``bad_column``.

    ``reason`` is NULL for a valid line, ``field_count`` when it has not
    exactly 28 fields, else ``bad_value`` with the first empty or unparseable
    column in payment order.
    """
    rows = split_lines(files)
    typed = {}
    bad = F.lit(None).cast("string")
    for i, f in reversed(list(enumerate(PAYMENTS.fields))):
        text = F.col(f"_f{i}")
        value = _parse(text, f.dataType)
        typed[f.name] = value
        empty = text.isNull() | (F.length(text) == 0)
        bad = F.when(empty | value.isNull(), F.lit(f.name)).otherwise(bad)
    ok_count = F.col("_n") == N_FIELDS
    rows = rows.withColumn("_bad", F.when(ok_count, bad))
    rows = rows.withColumn("reason", F.when(~ok_count, "field_count")
                           .when(F.col("_bad").isNotNull(), "bad_value"))
    columns = [F.when(ok_count, typed[f.name]).alias(f.name) for f in PAYMENTS.fields]
    return rows.select("file_name", "line_no", "received_at", "reason",
                       F.col("_bad").alias("bad_column"), *columns)


def quarantine_lines(files: DataFrame) -> DataFrame:
    """The rejected lines: file, line number, delivery time, reason and first bad column."""
    return (parse_lines(files).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "received_at", "reason", "bad_column"))


PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]


def latest_valid_lines(files: DataFrame) -> DataFrame:
    """One payment row per id from its latest valid line, with the line's delivery key.

    A max over ``(received_at, file_name, line_no, row)`` is an ordinary
    aggregate, merged partially before the shuffle.
    """
    valid = parse_lines(files).filter(F.col("reason").isNull())
    return latest_by_delivery(valid)


def latest_by_delivery(valid: DataFrame) -> DataFrame:
    """Reduce parsed valid lines (or earlier winners) to one winner per payment id."""
    best = F.max(F.struct("received_at", "file_name", "line_no",
                          F.struct(*PAYMENT_COLUMNS).alias("row")))
    return (valid.groupBy("payment_id").agg(best.alias("_w"))
            .select(F.col("_w.received_at").alias("received_at"),
                    F.col("_w.file_name").alias("file_name"),
                    F.col("_w.line_no").alias("line_no"), "_w.row.*"))


def upsert_payments(payments: DataFrame, winners: DataFrame) -> DataFrame:
    """Payments with every id that has a winning line replaced by that line.

    Other payments keep their rows, exact repeats counted once.
    """
    kept = without_repeats(payments).join(winners.select("payment_id"), "payment_id",
                                          "left_anti").select(*PAYMENT_COLUMNS)
    return kept.unionByName(winners.select(*PAYMENT_COLUMNS))


def ingest_payment_files(payments: DataFrame, files: DataFrame) -> DataFrame:
    """The payments table after upserting the valid lines of ``files``."""
    return upsert_payments(payments, latest_valid_lines(files))


def create_payments_table(table_root: str, payments: DataFrame) -> str:
    """Store ``payments`` as the first version of a versioned payments table."""
    return Versions(payments.sparkSession, table_root).write({"payments": payments})


def upsert_into_table(table_root: str, files: DataFrame,
                      quarantine_root: str | None = None) -> DataFrame:
    """Upsert the valid lines of ``files`` into the versioned payments table at ``table_root``.

    The merged rows become a new committed version (earlier versions stay
    untouched); bad lines not quarantined before are added as a new version
    of the quarantine. Rerunning with the same files gives the same rows.
    """
    spark = files.sparkSession
    table = Versions(spark, table_root)
    merged = ingest_payment_files(table.read("payments"), files)
    table.write({"payments": merged})
    if quarantine_root:
        quarantine = Versions(spark, quarantine_root)
        bad = quarantine_lines(files)
        if quarantine.latest() is not None:
            earlier = quarantine.read_all("lines", bad.schema)
            bad = bad.join(earlier.select("file_name", "line_no", "received_at"),
                           ["file_name", "line_no", "received_at"], "left_anti")
        quarantine.write({"lines": bad})
    return table.read("payments")



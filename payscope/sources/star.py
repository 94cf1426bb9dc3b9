"""The keyed load of the star schema.

Source rows arrive dirty: repeated rows, nulls, one id re-sent with other
values and facts pointing at unknown dimension rows. Loading applies four rules
per table, in order:

1. reject rows with a null in a required column;
2. keep one copy of exactly repeated rows;
3. reject every row of a key still held by more than one distinct row (for
   disputes ``dispute_id``, then ``payment_id`` among the rest);
4. reject payments with an unknown merchant or customer, then disputes with
   an unknown payment.

Rules 2 and 3 compare whole rows by their hash. In a table too large to broadcast, a first pass over hashes of the
keys finds those that repeat; as long as they are few, only their rows are shuffled, and all others pass as they are.
Rule 4 is a semi join with a small dimension; with a large one, the few unknown keys are looked for instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.skew import broadcast_limit, estimated_bytes, hot_keys, salted_join
from payscope.sources.schemas import KEYS, NULLABLE
from payscope.sources.tables import Tables
from payscope.storage import Versions, stored


def complete(df: DataFrame, nullable: tuple[str, ...] = ()) -> Column:
    """True when no required column of ``df`` is null."""
    required = [F.col(c).isNotNull() for c in df.columns if c not in nullable]
    return reduce(lambda a, b: a & b, required, F.lit(True))


def few(keys: DataFrame) -> DataFrame | None:
    """``keys``, computed once, or nothing if they are too many to broadcast.

    Four times the size of a broadcast table is allowed, since what they spare
    is a shuffle of a table many times larger.
    """
    found = stored(keys)
    return F.broadcast(found) if estimated_bytes(found) <= 4 * broadcast_limit(found) else None


def is_large(df: DataFrame) -> bool:
    """Whether ``df`` is too large to broadcast, though smaller tables may be."""
    return 0 <= broadcast_limit(df) < estimated_bytes(df)


def repeated(df: DataFrame, columns: list[str]) -> DataFrame | None:
    """Hashes (``_key``) of the values of ``columns`` that several rows of a large ``df`` hold, if they are few."""
    if not is_large(df):
        return None
    return few(df.groupBy(hashed(columns).alias("_key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key"))


def hashed(columns: list[str]) -> Column:
    """A 64-bit hash of ``columns`` that tells nulls apart."""
    values = [F.col(c) for c in columns]
    return F.xxhash64(*values, *(v.isNull() for v in values))


def row_identity(df: DataFrame) -> list[Column]:
    """Two independent hashes of a whole row, ``_id`` and ``_id2``: 128 bits, the same for equal rows only."""
    values = [F.col(c) for c in df.columns]
    return [hashed(df.columns).alias("_id"),
            F.xxhash64(F.lit("second"), *(v.isNull() for v in values), *reversed(values)).alias("_id2")]


def where_repeated(df: DataFrame, columns: list[str], rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rule`` applied to ``df``, where it leaves rows as they are whose ``columns`` no other row shares.

    In a large table with few repeats, ``rule`` gets the rows that may share
    them and the others are not shuffled.
    """
    several = repeated(df, columns)
    if several is None:
        return rule(df)
    same = hashed(columns) == F.col("_key")
    return df.join(several, same, "left_anti").unionByName(rule(df.join(several, same, "left_semi")))


def without_repeats(df: DataFrame) -> DataFrame:
    """The different rows of ``df``."""
    return where_repeated(df, df.columns, DataFrame.dropDuplicates)


def unknown_keys(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame | None:
    """Keys of ``rows`` that a large table of ``parents`` lacks, if they are few."""
    parents = parents.select(key)
    if not is_large(parents):
        return None
    return few(rows.select(key).where(F.col(key).isNotNull()).distinct().join(parents, key, "left_anti"))


def unique_by_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse exact repeats, then drop every row of a key held by two or more rows."""
    return where_repeated(df, [key], lambda rows: single_rows(rows, key))


def single_rows(df: DataFrame, key: str) -> DataFrame:
    """:func:`unique_by_key` by one shuffle of all rows.

    Whole rows are compared by a 64-bit hash taken before the shuffle, so only
    the key, the hash and the columns that a report uses are shuffled.
    """
    same_key = Window.partitionBy(key)
    return (df.withColumn("_row", hashed(df.columns))
            .withColumn("_copy", F.row_number().over(same_key.orderBy("_row")))
            .withColumn("_other", F.max("_row").over(same_key))
            .filter("_copy = 1 and _row = _other").select(*df.columns))


def keyed(df: DataFrame, table: str) -> DataFrame:
    """Rules 1-3 for one table."""
    rows = df.filter(complete(df, NULLABLE.get(table, ())))
    rows = unique_by_key(rows, KEYS[table])
    if table == "disputes":
        rows = unique_by_key(rows, "payment_id")
    return rows


@dataclass
class LoadedTables:
    """The four tables after the load rules.

    ``payments_keyed`` holds payments after rules 1-3 only (unknown merchants
    and customers kept), the input of the left-joined analysis table.
    ``disputes_keyed`` holds disputes after rules 1-3; joined from loaded
    payments it matches exactly the loaded disputes.
    """

    merchants: DataFrame
    customers: DataFrame
    payments_keyed: DataFrame
    disputes_keyed: DataFrame
    key_source: DataFrame | None = None
    force_salting: bool = False
    _hot: dict = field(default_factory=dict, repr=False, compare=False)
    _unknown: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def join_dimension(self, fact: DataFrame, dim: DataFrame, key: str,
                       how: str = "inner") -> DataFrame:
        """Join payments-grain rows to a dimension, balanced against hot keys.

        Hot keys are found on ``key_source`` (the raw payments, read for one
        column), so the load rules are not computed twice.
        """
        if not self.force_salting and 0 <= estimated_bytes(dim) <= broadcast_limit(fact):
            return fact.join(dim, key, how)
        if key not in self._hot:
            source = self.key_source if self.key_source is not None else self.payments_keyed
            self._hot[key] = hot_keys(source, key)
        return salted_join(fact, dim, key, self._hot[key], how)

    @property
    def payments(self) -> DataFrame:
        return self.known(self.known(self.payments_keyed, self.merchants, "merchant_id"),
                          self.customers, "customer_id")

    def join_disputes(self, payments: DataFrame, disputes: DataFrame) -> DataFrame:
        """Left-join payments to their disputes; payments without one are not shuffled.

        Few payments are disputed, so their ids can be broadcast long after
        the disputes themselves cannot.
        """
        disputed = few(disputes.select(hashed(["payment_id"]).alias("_key")).distinct()) if is_large(disputes) else None
        if disputed is None:
            return payments.join(disputes, "payment_id", "left")
        same = hashed(["payment_id"]) == F.col("_key")
        nothing = {f.name: F.lit(None).cast(f.dataType) for f in disputes.schema.fields if f.name != "payment_id"}
        return payments.join(disputed, same, "left_semi").join(disputes, "payment_id", "left").unionByName(
            payments.join(disputed, same, "left_anti").withColumns(nothing))

    def known(self, fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
        """Payments-grain rows whose ``key`` is in ``dim``.

        With a dimension too large to broadcast, the unknown keys are usually
        few; then the rows without one of them are kept, and not shuffled.
        """
        missing = self.unknown(dim, key)
        if missing is not None:
            return fact.where(F.col(key).isNotNull()).join(missing, key, "left_anti")
        return self.join_dimension(fact, dim.select(key), key, "left_semi")

    def with_known(self, fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
        """All rows of ``fact`` with ``_known``: whether their ``key`` is in ``dim``."""
        missing = self.unknown(dim, key)
        if missing is not None:
            rows = fact.join(missing.withColumn("_missing", F.lit(True)), key, "left")
            return rows.withColumn("_known", F.col("_missing").isNull() & F.col(key).isNotNull()).drop("_missing")
        rows = self.join_dimension(fact, dim.select(key, F.lit(True).alias("_known")), key, "left")
        return rows.withColumn("_known", F.col("_known").isNotNull())

    def unknown(self, dim: DataFrame, key: str) -> DataFrame | None:
        """The payments' keys that a large ``dim`` lacks, looked for once, if they are few."""
        if self.force_salting:
            return None
        if key not in self._unknown:
            source = self.key_source if self.key_source is not None else self.payments_keyed
            self._unknown[key] = unknown_keys(source, dim, key)
        return self._unknown[key]

    def materialized(self) -> "LoadedTables":
        """The same tables stored below the shared checkpoint folder.

        Jobs that derive several outputs from one load (exports, monitoring,
        model training) compute the load rules once instead of per output, and
        a lost executor re-reads the stored rows instead of re-running the rules.
        """
        return LoadedTables(
            merchants=stored(self.merchants),
            customers=stored(self.customers),
            payments_keyed=stored(self.payments_keyed),
            disputes_keyed=stored(self.disputes_keyed),
            key_source=self.key_source,
            force_salting=self.force_salting,
        )

    @property
    def disputes(self) -> DataFrame:
        return self.disputes_keyed.join(self.payments.select("payment_id"), "payment_id",
                                        "left_semi")


def load(tables: Tables) -> LoadedTables:
    """Apply the load rules to the raw tables of ``tables``."""
    return LoadedTables(
        merchants=keyed(tables.merchants, "merchants"),
        customers=keyed(tables.customers, "customers"),
        payments_keyed=keyed(tables.payments, "payments"),
        disputes_keyed=keyed(tables.disputes, "disputes"),
        key_source=tables.payments,
    )


def classify(df: DataFrame, table: str) -> DataFrame:
    """Tag each input row with the first load rule it breaks (NULL when kept).

    Rules 1-3 only; ``rule`` is ``null_value``, ``repeated_row`` (a copy beyond
    the first) or ``duplicate_key``. Copies of one row are told apart by
    position within their group of identical rows.
    """
    key = KEYS[table]
    ok = complete(df, NULLABLE.get(table, ()))
    nulls = df.filter(~ok).withColumn("rule", F.lit("null_value"))
    rows = df.filter(ok).withColumn("rule", F.lit(None).cast("string"))
    if table == "disputes":
        return _classify_repeats(rows, table).unionByName(nulls)
    return where_repeated(rows, [key], lambda several: _classify_repeats(several, table)).unionByName(nulls)


def _classify_repeats(rows: DataFrame, table: str) -> DataFrame:
    """Set the ``rule`` of complete rows that repeat another row or its key."""
    key = KEYS[table]
    cols = [c for c in rows.columns if c != "rule"]
    rows = rows.select(*cols).repartition(key)
    copy_no = F.row_number().over(Window.partitionBy(*cols).orderBy(*cols))
    rows = rows.withColumn("_copy", copy_no)
    firsts = F.sum(F.when(F.col("_copy") == 1, 1).otherwise(0)).over(Window.partitionBy(key))
    rows = rows.withColumn("_distinct", firsts)
    rule = (F.when(F.col("_copy") > 1, "repeated_row")
            .when(F.col("_distinct") > 1, "duplicate_key"))
    if table == "disputes":
        by_payment = F.sum(F.when(rule.isNull(), 1).otherwise(0)).over(
            Window.partitionBy("payment_id"))
        rows = rows.withColumn("rule", rule).withColumn("_pay", by_payment)
        rule = F.coalesce(F.col("rule"), F.when(F.col("_pay") > 1, "duplicate_key"))
    return rows.withColumn("rule", rule).select(*cols, "rule")


def read_loaded(spark, star_dir: str) -> LoadedTables:
    """The newest loaded tables written by the star-schema load under ``star_dir``.

    The written tables already satisfy the load rules, so reports over them
    read only the columns they use; run the load once and point every report
    here instead of re-applying the rules to the raw tables per report.
    """
    folder = Versions(spark, star_dir).path()

    def read(name: str):
        return spark.read.parquet(f"{folder}/{name}")

    return LoadedTables(merchants=read("merchants"), customers=read("customers"),
                        payments_keyed=read("payments"), disputes_keyed=read("disputes"))

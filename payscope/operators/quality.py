"""Data-quality checks.

A check returns ``(rule, violations)`` rows. All row-level rules on one table
compile into a single aggregate (one scan, partial sums per task); rules that
look at other tables first reduce those to one row per key and left-join
them, so no input row is multiplied. A row violates a rule unless the rule's
condition is true, so a NULL always counts as a violation.

Gates (:func:`assert_no_violations`) collect only the small report and raise
before anything downstream is written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.measures import count_if, pct
from payscope.functions.rules import expected_fee
from payscope.functions.skew import skew_safe_join
from payscope.sources.payment_files import parse_lines
from payscope.sources.schemas import DEFAULT_MAX_LENGTH, MAX_LENGTHS, NULLABLE, PAYMENTS
from payscope.sources.star import LoadedTables, complete, hashed

YEAR_START = dt.datetime(2025, 1, 1, 0, 0, 0)
YEAR_END = dt.datetime(2025, 12, 31, 23, 59, 59)


class ValidationError(RuntimeError):
    """Raised by a gate when a check finds violations."""


def fails(condition: Column) -> Column:
    """Count of rows where ``condition`` is not true (NULL fails)."""
    return count_if(~F.coalesce(condition, F.lit(False)))


def rule_report(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One aggregate over ``df`` counting failures of each condition, as (rule, violations)."""
    wide = df.agg(*[fails(cond).alias(name) for name, cond in rules.items()])
    return unpivot_counts(wide, list(rules), "rule", "violations")


def unpivot_counts(wide: DataFrame, columns: list[str], name_col: str,
                   value_col: str) -> DataFrame:
    """Turn a one-row wide result into (name, value) rows, keeping column order."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name_col),
                                         F.col(c).cast("long").alias(value_col))
                                for c in columns]))
    return wide.select(pairs.alias("_p")).select("_p.*")


def key_repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``duplicated_keys`` (values held by 2+ rows) and ``extra_rows``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(count_if(F.col("_n") > 1).alias("duplicated_keys"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
                      .alias("extra_rows"))


def assert_no_violations(report: DataFrame, what: str, count_col: str = "violations",
                         name_col: str = "rule") -> DataFrame:
    """Gate: raise naming every rule with a count above zero; else return the report."""
    bad = [(r[name_col], r[count_col]) for r in
           report.filter(F.col(count_col) > 0).select(name_col, count_col).collect()]
    if bad:
        listed = ", ".join(f"{n} ({c})" for n, c in bad)
        raise ValidationError(f"{what} failed: {listed}")
    return report


def assert_checks_pass(report: DataFrame, what: str) -> DataFrame:
    """Gate for observed/expected reports: raise naming every check that did not pass."""
    bad = [r["check_name"] for r in report.filter(~F.col("passed")).collect()]
    if bad:
        raise ValidationError(f"{what} failed: {', '.join(bad)}")
    return report


def gate(report: DataFrame, what: str) -> DataFrame:
    """Raise when any row of a check's report fails; else return the report.

    Works on every report of this module: observed against expected values,
    violations per rule, and repeated keys per join.
    """
    if "passed" in report.columns:
        return assert_checks_pass(report, what)
    if "violating_keys" in report.columns:
        return assert_no_violations(report, what, "violating_keys", "join_name")
    if not {"rule", "violations"} <= set(report.columns):
        raise ValueError(f"{what} is no report of checks")
    return assert_no_violations(report, what)


# --- dimension checks -------------------------------------------------------

def _with_extra_copies(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Flag rows beyond the first per key, with a window on the key's partitioning."""
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    n = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(f"_copy_{key}", n), F.col(f"_copy_{key}") == 1


def validate_merchants(m: DataFrame) -> DataFrame:
    """Nulls, duplicate ids, reserve rate in 0-1, positive volume, onboarding before 2025."""
    rows, first = _with_extra_copies(m, "merchant_id")
    return rule_report(rows, {
        "no_nulls": complete(m),
        "unique_merchant_id": first,
        "reserve_rate_0_to_1": F.col("reserve_rate").between(0, 1),
        "volume_positive": F.col("expected_monthly_volume") > 0,
        "onboarded_before_2025": F.col("onboarding_date") < F.lit(dt.date(2025, 1, 1)),
    })


def validate_customers(c: DataFrame) -> DataFrame:
    """Nulls, duplicate ids, non-negative lifetime value, accounts created by 2025-12-31."""
    rows, first = _with_extra_copies(c, "customer_id")
    return rule_report(rows, {
        "no_nulls": complete(c),
        "unique_customer_id": first,
        "lifetime_value_not_negative": F.col("lifetime_value") >= 0,
        "created_by_2025_end": F.col("account_created_at") <= F.lit(dt.date(2025, 12, 31)),
    })


# --- payment checks ---------------------------------------------------------

FLAG_COLUMNS = ["is_new_device", "is_new_customer", "is_cross_border", "country_mismatch_flag",
                "authentication_used", "confirmed_fraud"]


def with_parents(p: DataFrame, m: DataFrame, c: DataFrame, detect_on: DataFrame | None = None) -> DataFrame:
    """Mark whether each payment's merchant and customer are known, and add the latest account date."""
    known_m = m.select("merchant_id").distinct().withColumn("_known_m", F.lit(True))
    cust = c.groupBy("customer_id").agg(F.max("account_created_at").alias("_latest_account"))
    rows = skew_safe_join(p, known_m, "merchant_id", "left", detect_on=detect_on)
    return skew_safe_join(rows, cust.withColumn("_known_c", F.lit(True)), "customer_id", "left", detect_on=detect_on)


#: The rules of :func:`payment_rules` that look at a payment's merchant or customer.
PARENT_RULES = ("known_merchant", "known_customer", "after_account")


def payment_rules(start: dt.datetime = YEAR_START, end: dt.datetime = YEAR_END,
                  fee_tolerance: float = 0.01) -> dict[str, Column]:
    """What must hold for a single payment row, once :func:`with_parents` has marked it."""
    ts = F.col("transaction_timestamp")
    status = F.col("authorisation_status")
    card_na = (F.col("card_type") == "Not Applicable") & (F.col("card_network") == "Not Applicable")
    flags_ok = reduce(lambda a, b: a & b, [F.col(f).isin(0, 1) for f in FLAG_COLUMNS])
    fee_gap = F.abs(F.col("processing_fee") - expected_fee(F.col("amount")))
    return {
        "no_nulls": reduce(lambda a, b: a & b, [F.col(f.name).isNotNull() for f in PAYMENTS.fields]),
        "in_2025": ts.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")),
        "amount_positive": F.col("amount") > 0,
        "fee_not_negative": F.col("processing_fee") >= 0,
        "score_0_to_100": F.col("risk_score").between(0, 100),
        "velocity_at_least_1": F.col("velocity_1h") >= 1,
        "fee_formula": fee_gap <= F.lit(fee_tolerance),
        "flags_binary": flags_ok,
        "bank_transfer_no_card": (F.col("payment_method") != "Bank Transfer") | card_na,
        "authentication_consistent": (F.col("authentication_used") == 0)
        == (F.col("authentication_result") == "Not Attempted"),
        "approved_no_reason": (status != "Approved") | (F.col("decline_reason") == "Not Applicable"),
        "declined_has_reason": (status != "Declined") | (F.col("decline_reason") != "Not Applicable"),
        "fraud_only_approved": (F.col("confirmed_fraud") != 1) | (status == "Approved"),
        "known_merchant": F.col("_known_m").isNotNull(),
        "known_customer": F.col("_known_c").isNotNull(),
        "after_account": F.col("_known_c").isNull()
        | ~(F.col("_latest_account") > F.to_date(ts)),
    }


def validate_payments(p: DataFrame, m: DataFrame, c: DataFrame,
                      start: dt.datetime = YEAR_START, end: dt.datetime = YEAR_END,
                      fee_tolerance: float = 0.01) -> DataFrame:
    """Count payment rows failing each rule of the payment validation."""
    ids = p.groupBy("payment_id", hashed(p.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    ids = ids.groupBy("payment_id").agg(F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_copies"))
    repeats = ids.agg(F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("unique_payment_id"),
                      F.coalesce(F.sum("_copies"), F.lit(0)).alias("unique_row"))
    # Only the rules on parents need the joins, which then move two keys and a day of each payment.
    rules = payment_rules(start, end, fee_tolerance)
    own = {name: rule for name, rule in rules.items() if name not in PARENT_RULES}
    keys = p.select("merchant_id", "customer_id", F.to_date("transaction_timestamp").alias("transaction_timestamp"),
                    F.monotonically_increasing_id().alias("payment_id"))
    return reduce(DataFrame.unionByName, [
        unpivot_counts(repeats, ["unique_payment_id", "unique_row"], "rule", "violations"), rule_report(p, own),
        rule_report(with_parents(keys, m, c, detect_on=p), {name: rules[name] for name in PARENT_RULES})])


def delivery_quality(files: DataFrame, m: DataFrame, c: DataFrame) -> DataFrame:
    """How many lines of every delivered payment file can be used as they are.

    A line is rejected when it does not parse, and breaks the rules when the
    payment it describes fails one of :func:`payment_rules`. Lines are summed by
    delivery within each task; a delivery of headers alone is listed without a
    quality.
    """
    delivery = ["file_name", "received_at"]
    lines = with_parents(parse_lines(files), m, c)
    passes = reduce(lambda a, b: a & b, [F.coalesce(rule, F.lit(False)) for rule in payment_rules().values()])
    valid = F.col("reason").isNull()
    counts = lines.groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("data_lines"), count_if(~valid).alias("rejected_lines"),
        count_if(valid & ~passes).alias("rule_breaking_lines"), count_if(valid & passes).alias("clean_lines"))
    df = files.select(*delivery).distinct().join(counts, delivery, "left").fillna(0)
    return df.withColumn("quality_pct", pct(F.col("clean_lines"), F.col("data_lines")))


def time_range_check(p: DataFrame, start: dt.datetime = YEAR_START,
                     end: dt.datetime = YEAR_END) -> DataFrame:
    """First and last timestamp and the attempts outside ``start``-``end`` (inclusive)."""
    ts = F.col("transaction_timestamp")
    inside = ts.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    return p.agg(F.min(ts).alias("first_timestamp"), F.max(ts).alias("last_timestamp"),
                 fails(inside).alias("outside_rows"))


# --- dispute checks ---------------------------------------------------------

def _payment_facts(p: DataFrame) -> DataFrame:
    """One row per payment id with what dispute rules need to know about it."""
    return p.groupBy("payment_id").agg(
        F.min("amount").alias("_min_amount"),
        count_if(F.col("amount").isNull()).alias("_null_amounts"),
        F.max(F.to_date("transaction_timestamp")).alias("_last_day"),
        count_if(F.col("transaction_timestamp").isNull()).alias("_null_ts"),
        count_if(F.col("authorisation_status") == "Approved").alias("_approved_rows"),
    ).withColumn("_known", F.lit(True))


def within_payment_amount(amount: Column) -> Column:
    """Disputed amount not above any same-id payment amount (passes with no payment)."""
    return (F.col("_known").isNull()
            | ((F.col("_null_amounts") == 0) & (amount <= F.col("_min_amount"))))


def validate_disputes(d: DataFrame, p: DataFrame) -> DataFrame:
    """Count dispute rows failing each key, amount and timeline rule."""
    rows = d.join(_payment_facts(p), "payment_id", "left")
    order = [F.col(x).asc_nulls_first() for x in d.columns]
    rows = rows.withColumn("_did_copy", F.row_number().over(
        Window.partitionBy("dispute_id").orderBy(*order)))
    rows = rows.withColumn("_pay_copy", F.row_number().over(
        Window.partitionBy("payment_id").orderBy(*order)))
    c = F.col
    status = c("dispute_status")
    resolved = status.isin("Won", "Lost")
    no_payment = c("_known").isNull()
    return rule_report(rows, {
        "unique_dispute_id": c("_did_copy") == 1,
        "one_per_payment": c("_pay_copy") == 1,
        "known_payment": c("_known").isNotNull(),
        "on_approved": no_payment | (c("_approved_rows") > 0),
        "amount_positive": c("disputed_amount") > 0,
        "money_not_negative": (c("dispute_fee") >= 0) & (c("recovered_amount") >= 0)
        & (c("net_dispute_loss") >= 0),
        "recovered_within_disputed": c("recovered_amount") <= c("disputed_amount"),
        "within_payment_amount": within_payment_amount(c("disputed_amount")),
        "after_payment_day": no_payment
        | ((c("_null_ts") == 0) & (c("dispute_date") > c("_last_day"))),
        "known_status": status.isin("Won", "Lost", "Pending"),
        "resolution_consistent": F.when(resolved, c("resolution_date") > c("dispute_date"))
        .when(status == "Pending", c("resolution_date").isNull()).otherwise(F.lit(False)),
        "net_loss_adds_up": c("net_dispute_loss")
        == c("disputed_amount") + c("dispute_fee") - c("recovered_amount"),
    })


# --- schema-level checks ------------------------------------------------------

def max_length_ok(df: DataFrame) -> Column:
    """True when every string column of ``df`` fits its declared width (in characters)."""
    checks = [F.coalesce(F.length(F.col(f.name)) <= MAX_LENGTHS.get(f.name, DEFAULT_MAX_LENGTH),
                         F.lit(True))
              for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def check_constraints(p: DataFrame, m: DataFrame, c: DataFrame, d: DataFrame) -> DataFrame:
    """What the source schema would enforce: keys, uniqueness, foreign keys, nulls, widths."""
    def table_rows(name: str, df: DataFrame, key: str, extra: dict[str, Column]) -> DataFrame:
        wide = df.agg(count_if(~complete(df, NULLABLE.get(name, ()))).alias("not_null"),
                      count_if(~max_length_ok(df)).alias("max_length"),
                      *[v.alias(k) for k, v in extra.items()])
        out = unpivot_counts(wide, ["not_null", "max_length", *extra], "constraint_name",
                             "violations")
        pk = key_repeats(df, [key]).select(F.lit("primary_key").alias("constraint_name"),
                                           F.col("extra_rows").alias("violations"))
        return pk.unionByName(out).select(F.lit(name).alias("table_name"), "*")

    def orphan_count(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        rows = child.select(key, F.monotonically_increasing_id().alias("_row"))
        missing = skew_safe_join(rows, parent.select(key).distinct(), key, "left_anti",
                                 detect_on=child, salt_by="_row")
        return missing.agg(F.count(F.lit(1)).cast("long").alias("violations"))

    parts = [
        table_rows("merchants", m, "merchant_id", {}),
        table_rows("customers", c, "customer_id", {}),
        table_rows("payments", p, "payment_id", {}),
        table_rows("disputes", d, "dispute_id", {}),
        key_repeats(d, ["payment_id"]).select(F.lit("disputes").alias("table_name"),
                                              F.lit("unique_payment").alias("constraint_name"),
                                              F.col("extra_rows").alias("violations")),
        orphan_count(p, m, "merchant_id").select(F.lit("payments").alias("table_name"),
                                                 F.lit("fk_merchant").alias("constraint_name"),
                                                 "violations"),
        orphan_count(p, c, "customer_id").select(F.lit("payments").alias("table_name"),
                                                 F.lit("fk_customer").alias("constraint_name"),
                                                 "violations"),
        orphan_count(d, p, "payment_id").select(F.lit("disputes").alias("table_name"),
                                                F.lit("fk_payment").alias("constraint_name"),
                                                "violations"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_dictionary_rules(p: DataFrame, d: DataFrame, c: DataFrame,
                           rates: DataFrame) -> DataFrame:
    """The data dictionary's rules, one failing-row count each."""
    codes = rates.select(F.col("currency_code").alias("currency")).distinct() \
        .withColumn("_rate_known", F.lit(True))
    pay = p.join(F.broadcast(codes), "currency", "left")
    day = F.to_date("transaction_timestamp")
    payment_part = pay.agg(
        fails(F.col("_rate_known").isNotNull()).alias("currency_known"),
        fails(day.between(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2026, 3, 31))))
        .alias("date_in_calendar"))
    disp = d.join(_payment_facts(p), "payment_id", "left")
    dispute_part = disp.agg(
        fails(within_payment_amount(F.col("disputed_amount"))).alias("within_payment_amount"),
        fails(F.col("dispute_status").isin("Won", "Lost", "Pending")).alias("known_dispute_status"))
    customer_part = c.agg(fails((F.col("historical_orders") >= 0)
                                & (F.col("historical_chargebacks") >= 0)
                                & (F.col("email_age_days") >= 0))
                          .alias("customer_counts_not_negative"))
    return reduce(DataFrame.unionByName, [
        unpivot_counts(payment_part, ["currency_known", "date_in_calendar"], "rule", "violations"),
        unpivot_counts(dispute_part, ["within_payment_amount", "known_dispute_status"], "rule",
                       "violations"),
        unpivot_counts(customer_part, ["customer_counts_not_negative"], "rule", "violations"),
    ])


def join_cardinality_check(p: DataFrame, m: DataFrame, c: DataFrame, d: DataFrame) -> DataFrame:
    """Keys that would multiply the analysis joins: dimension ids and payment ids held twice."""
    def held_twice(df: DataFrame, key: str) -> DataFrame:
        return key_repeats(df, [key]).select(F.col("duplicated_keys").alias("n"))

    merchants = held_twice(m, "merchant_id").select(
        F.lit("merchants").alias("join_name"), F.lit("many_to_one").alias("required"),
        F.col("n").alias("violating_keys"))
    customers = held_twice(c, "customer_id").select(
        F.lit("customers").alias("join_name"), F.lit("many_to_one").alias("required"),
        F.col("n").alias("violating_keys"))
    both = held_twice(p, "payment_id").unionByName(held_twice(d, "payment_id"))
    disputes = both.agg(F.sum("n").cast("long").alias("violating_keys")).select(
        F.lit("disputes").alias("join_name"), F.lit("one_to_one").alias("required"),
        "violating_keys")
    return merchants.unionByName(customers).unionByName(disputes)


def assert_joinable(loaded: LoadedTables) -> None:
    """Raise when a key repeats that would multiply payments in the analysis joins."""
    gate(join_cardinality_check(loaded.payments_keyed, loaded.merchants, loaded.customers,
                                loaded.disputes_keyed), "analysis joins")


def checked_join(left: DataFrame, right: DataFrame, on: str, how: str = "left",
                 cardinality: str = "many_to_one") -> DataFrame:
    """Join that raises unless the keys have the promised cardinality.

    ``many_to_one`` needs ``on`` unique in ``right``; ``one_to_one`` in both.
    The guard is a grouped count, so it runs distributed before the join.
    """
    sides = [("right", right)] + ([("left", left)] if cardinality == "one_to_one" else [])
    for side, df in sides:
        dup = key_repeats(df, [on]).first()["duplicated_keys"]
        if dup:
            raise ValidationError(f"{cardinality} join on {on}: {dup} keys repeat on the {side}")
    return left.join(right, on, how)


# --- analysis-run checks ----------------------------------------------------

def check_analysis_run(analysis: DataFrame, input_payments: DataFrame, monthly: DataFrame,
                       loaded_disputes: DataFrame) -> DataFrame:
    """End-of-run checks of the analysis path as observed/expected/passed rows."""
    a = analysis.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_distinct("payment_id").alias("_ids"),
        count_if(F.col("merchant_name").isNull()).alias("unmatched_merchants"),
        count_if(F.col("customer_country").isNull()).alias("unmatched_customers"),
        F.sum("has_dispute").cast("long").alias("flagged_disputes"),
        F.sum(1 - F.col("approved_flag") - F.col("declined_flag")).cast("long")
        .alias("unbalanced_attempts"))
    ms = monthly.agg(
        F.count(F.lit(1)).alias("months"),
        count_if(reduce(lambda x, y: x | y, [(F.col(r) < 0) | (F.col(r) > 1) for r in
                                             ("approval_rate", "fraud_rate", "dispute_rate")]))
        .alias("rates_out_of_range"))
    inputs = input_payments.agg(F.count(F.lit(1)).alias("_input_rows"))
    disputes = loaded_disputes.agg(F.count(F.lit(1)).alias("_loaded_disputes"))

    def rows(df: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                             o.cast("long").alias("observed"),
                                             e.cast("long").alias("expected"))
                                    for n, o, e in checks]))
        return df.select(pairs.alias("_c")).select("_c.*")

    none = F.lit(None).cast("long")
    parts = [
        rows(a, [("rows_kept", F.col("rows_kept"), none),
                 ("duplicate_payment_ids", F.col("rows_kept") - F.col("_ids"), F.lit(0)),
                 ("unmatched_merchants", F.col("unmatched_merchants"), F.lit(0)),
                 ("unmatched_customers", F.col("unmatched_customers"), F.lit(0)),
                 ("flagged_disputes", F.col("flagged_disputes"), none),
                 ("unbalanced_attempts", F.col("unbalanced_attempts"), F.lit(0))]),
        rows(ms, [("months", F.col("months"), F.lit(12)),
                  ("rates_out_of_range", F.col("rates_out_of_range"), F.lit(0))]),
        rows(inputs, [("rows_kept", none, F.col("_input_rows"))]),
        rows(disputes, [("flagged_disputes", none, F.col("_loaded_disputes"))]),
    ]
    out = reduce(DataFrame.unionByName, parts).groupBy("check_name").agg(
        F.max("observed").alias("observed"), F.max("expected").alias("expected"))
    return out.withColumn("passed", F.coalesce(F.col("observed") == F.col("expected"),
                                               F.lit(False)))

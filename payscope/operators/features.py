"""Risk features, scoring and rule-based propensities recomputed from the tables.

The upstream risk engine stores its own flags, velocity and score; these
operators recompute them from the merchant, the customer and the customer's
recent history, so the stored values can be audited. Everything is a Column
expression over one wide DataFrame; the only shuffles are the dimension
joins and the velocity window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.rules import (BLOCK_SCORE, INDUSTRY_AMOUNT_CAPS, HIGH_AMOUNT_SHARE,
                                      MERCHANT_RISK_WEIGHTS, NEW_CUSTOMER_DAYS, REVIEW_SCORE,
                                      RISKY_INDUSTRIES, SCORE_BASE, SEASONAL_MONTHS,
                                      SIGNAL_WEIGHTS, STEP_UP_SCORE, VELOCITY_LIMIT, clip, flag,
                                      lookup)
from payscope.sources.star import LoadedTables

def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no time-zone shift)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def payment_velocity(p: DataFrame, key: str = "customer_id", ts: str = "transaction_timestamp",
                     window_seconds: int = 3600) -> DataFrame:
    """Attempts by the same ``key`` in the window up to and including each attempt.

    Works on the distinct ``(payment_id, key, ts)`` triples. A triple at time
    ``t`` counts the key's triples in ``[t - window, t)`` plus those at exactly
    ``t`` whose ``payment_id`` is not greater, so tied timestamps count up one
    at a time.

    The window is partitioned by ``(key, time bucket)`` with buckets one window
    long; every row is also copied into the next bucket as context, so each
    bucket sees the full preceding window. No task ever holds more than two
    windows of one key's attempts, however busy the key.
    """
    span = window_seconds * 1_000_000
    t = (p.select("payment_id", key, ts).filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
         .withColumn("_us", epoch_micros(F.col(ts))))
    bucket = F.floor(F.col("_us") / F.lit(span))
    copies = F.explode(F.array(F.struct(F.lit(True).alias("_own"), bucket.alias("_part")),
                               F.struct(F.lit(False).alias("_own"), (bucket + 1).alias("_part"))))
    rows = t.select("*", copies.alias("_c")).select("payment_id", key, ts, "_us", "_c.*")
    rows = rows.repartition(key, "_part").dropDuplicates(["payment_id", key, ts, "_part"])
    earlier = F.count(F.lit(1)).over(
        Window.partitionBy(key, "_part").orderBy("_us").rangeBetween(-span, -1))
    tied = F.row_number().over(Window.partitionBy(key, "_part", "_us").orderBy("payment_id"))
    rows = rows.withColumn("_earlier", earlier).withColumn("_tied", tied)
    return (rows.filter("_own")
            .select("payment_id", key, ts,
                    (F.col("_earlier") + F.col("_tied")).cast("int").alias("velocity_1h")))


#: Windows in a period by which :func:`with_velocity` parts a customer's attempts.
WINDOWS = 24


def with_velocity(df: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Add :func:`payment_velocity` as ``velocity_1h`` to payments with unique ids and no null keys.

    The rows themselves go through its window, so they are neither computed
    twice nor joined back. Only attempts in the last window of a period are
    copied, as context for the next one; the copies carry nulls, and columns
    that no later step uses are not shuffled. Rows that a join has already dealt
    by customer stay where they are; others are dealt by customer and period.
    """
    span = window_seconds * 1_000_000
    kept = [c for c in df.columns if c not in ("velocity_1h", "customer_id", "payment_id")]
    part, reach = (F.floor(at / F.lit(WINDOWS * span)) for at in (F.col("_us"), F.col("_us") + span))
    copies = F.when(reach > part, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = (df.withColumn("_us", epoch_micros(F.col("transaction_timestamp")))
            .select("*", F.explode(copies).alias("_later"))
            .select("customer_id", "payment_id", "_us", "_later", (part + F.col("_later")).alias("_part"),
                    *[F.when(F.col("_later") == 0, F.col(c)).alias(c) for c in kept]))
    tied = F.row_number().over(Window.partitionBy("customer_id", "_part", "_us").orderBy("payment_id"))
    earlier = F.count(F.lit(1)).over(
        Window.partitionBy("customer_id", "_part").orderBy("_us").rangeBetween(-span, -1))
    return (rows.withColumn("_tied", tied).withColumn("_earlier", earlier).where("_later = 0")
            .select(*[c for c in df.columns if c != "velocity_1h"],
                    (F.col("_earlier") + F.col("_tied")).cast("int").alias("velocity_1h")))


def _signals(df: DataFrame, caps: dict[str, float], share: Decimal,
             risky: tuple[str, ...], months: tuple[int, ...], new_days: int) -> DataFrame:
    ts = F.col("transaction_timestamp")
    age = F.datediff(F.to_date(ts), F.col("account_created_at"))
    cap = F.coalesce(lookup({k: Decimal(v) for k, v in caps.items()}, F.col("industry")),
                     F.lit(Decimal(0)))
    is_risky = F.col("industry").isin(*risky)
    return df.withColumns({
        "account_age_days": age.cast("int"),
        "new_customer": flag((age <= new_days) | (F.col("historical_orders") == 0)),
        "new_device": flag(F.col("device_id") != F.col("usual_device_id")),
        "cross_border": flag(F.col("issuer_country") != F.col("merchant_country")),
        "country_mismatch": flag((F.col("issuer_country") != F.col("billing_country"))
                                 | (F.col("ip_country") != F.col("billing_country"))),
        "high_amount": flag(F.col("amount") > cap * F.lit(share)),
        "risky_industry": flag(is_risky),
        "seasonal_risk": flag(is_risky & F.month(ts).isin(*months)),
        "chargeback_history": flag(F.col("historical_chargebacks") > 0),
    })


FEATURE_COLUMNS = ["payment_id", "account_age_days", "new_customer", "new_device",
                   "cross_border", "country_mismatch", "high_amount", "risky_industry",
                   "seasonal_risk", "chargeback_history", "velocity_1h"]


def feature_table(loaded: LoadedTables, caps: dict[str, float] = INDUSTRY_AMOUNT_CAPS,
                  share: Decimal = HIGH_AMOUNT_SHARE, risky: tuple[str, ...] = RISKY_INDUSTRIES,
                  months: tuple[int, ...] = SEASONAL_MONTHS,
                  new_days: int = NEW_CUSTOMER_DAYS) -> DataFrame:
    """Loaded payments with merchant and customer attributes and every recomputed signal.

    Stored upstream columns keep their names; recomputed ones use the names of
    :data:`FEATURE_COLUMNS` (``velocity_1h`` is renamed ``stored_velocity_1h``
    on the stored side).
    """
    m = loaded.merchants.select("merchant_id", "industry", "merchant_country", "risk_category")
    c = loaded.customers.select("customer_id", "account_created_at", "historical_orders",
                                "historical_chargebacks", "usual_device_id")
    pays = loaded.payments_keyed.withColumnRenamed("velocity_1h", "stored_velocity_1h")
    df = loaded.join_dimension(pays, c, "customer_id")
    df = loaded.join_dimension(df, m, "merchant_id")
    return with_velocity(_signals(df, caps, share, risky, months, new_days))


def enriched_risk_scores(e: DataFrame) -> DataFrame:
    """Enriched payments with the recomputed ``risk_score`` and signals in place of the stored ones."""
    rows = _signals(e.withColumn("risk_category", F.col("merchant_risk_category")), INDUSTRY_AMOUNT_CAPS,
                    HIGH_AMOUNT_SHARE, RISKY_INDUSTRIES, SEASONAL_MONTHS, NEW_CUSTOMER_DAYS)
    return with_risk_score(with_velocity(rows))


def risk_features(features: DataFrame) -> DataFrame:
    """The recomputed signals only, one row per payment."""
    return features.select(*FEATURE_COLUMNS)


def with_risk_score(df: DataFrame, base: int = SCORE_BASE,
                    category_weights: dict[str, int] = MERCHANT_RISK_WEIGHTS,
                    weights: dict[str, int] = SIGNAL_WEIGHTS,
                    velocity_limit: int = VELOCITY_LIMIT) -> DataFrame:
    """Add ``risk_score``: base + category weight + weighted signals, clipped to 0-100.

    No signal at a Low merchant scores 5; every signal at a High one sums to
    119 and is clipped to 100.
    """
    signal = {
        "new_device": F.col("new_device"), "new_customer": F.col("new_customer"),
        "cross_border": F.col("cross_border"), "country_mismatch": F.col("country_mismatch"),
        "high_velocity": flag(F.col("velocity_1h") >= velocity_limit),
        "chargeback_history": F.col("chargeback_history"),
        "high_amount": F.col("high_amount"), "risky_industry": F.col("risky_industry"),
        "seasonal_risk": F.col("seasonal_risk"),
    }
    total = F.lit(base) + F.coalesce(lookup(category_weights, F.col("risk_category")), F.lit(0))
    for name, weight in weights.items():
        total = total + F.lit(weight) * signal[name]
    return df.withColumn("risk_score", clip(total, 0, 100).cast("int"))


def decision(score: Column, review: int = REVIEW_SCORE, block: int = BLOCK_SCORE) -> Column:
    """``Approve`` below ``review``, ``Review`` below ``block``, else ``Block``."""
    return (F.when(score < review, "Approve").when(score < block, "Review")
            .otherwise("Block"))


def step_up_required(method: Column, score: Column, threshold: int = STEP_UP_SCORE) -> Column:
    """1 when a non-bank-transfer payment scores at least ``threshold``."""
    return flag((method != "Bank Transfer") & (score >= threshold))


def risk_scoring(features: DataFrame) -> DataFrame:
    """Rule risk score, step-up need and decision per payment."""
    return scored_payments(features).drop("transaction_month")


def scored_payments(features: DataFrame) -> DataFrame:
    """:func:`risk_scoring` with each payment's month, by which the stored scores are partitioned."""
    df = with_risk_score(features)
    return df.select("payment_id", "risk_score",
                     step_up_required(F.col("payment_method"), F.col("risk_score"))
                     .alias("step_up_required"),
                     decision(F.col("risk_score")).alias("decision"),
                     F.date_format("transaction_timestamp", "yyyy-MM").alias("transaction_month"))


def _d(x: str) -> Column:
    return F.lit(Decimal(x))


def payment_propensities(features: DataFrame, incident: Column | None = None) -> DataFrame:
    """Rule probabilities of passing authentication, issuer approval and fraud.

    Computed in decimal arithmetic from the rule score and signals, then
    returned as doubles. ``incident`` is an optional condition marking
    attempts hit by a known operational incident (for example one merchant
    from a given date); it lowers authentication by 0.30 and approval by 0.12.
    Off by default.
    """
    df = with_risk_score(features)
    s = F.col("risk_score").cast("decimal(10,0)")
    auth = (_d("0.97") - _d("0.10") * F.col("new_device") - _d("0.16") * F.col("country_mismatch")
            - _d("0.003") * F.greatest(s - 40, F.lit(Decimal(0))))
    result = F.col("authentication_result")
    approval = (_d("0.975") - _d("0.002") * s - _d("0.48") * flag(result == "Failed")
                + _d("0.02") * flag(result == "Successful"))
    if incident is not None:
        auth = auth - _d("0.30") * flag(incident)
        approval = approval - _d("0.12") * flag(incident)
    fraud = (_d("0.001") + _d("0.0001") * s + _d("0.003") * F.col("new_device")
             + _d("0.006") * F.col("country_mismatch")
             + _d("0.005") * flag(F.col("velocity_1h") >= VELOCITY_LIMIT)
             + _d("0.002") * F.col("risky_industry") + _d("0.020") * F.col("seasonal_risk"))
    return df.select(
        "payment_id",
        clip(auth, Decimal("0.25"), Decimal("0.99")).cast("double").alias("authentication_propensity"),
        clip(approval, Decimal("0.03"), Decimal("0.995")).cast("double").alias("approval_propensity"),
        clip(fraud, Decimal("0"), Decimal("0.20")).cast("double").alias("fraud_propensity"))


def rule_decline_reason(velocity_limit: int = VELOCITY_LIMIT) -> Column:
    """Decline reason implied by outcome, decision, authentication and velocity.

    ``Not Applicable`` when approved; otherwise the first of ``Risk Block``,
    ``Authentication Failed``, ``Velocity Limit`` and ``Issuer Decline``.
    """
    c = F.col
    return (F.when(c("authorisation_status") == "Approved", "Not Applicable")
            .when(c("decision") == "Block", "Risk Block")
            .when(c("authentication_result") == "Failed", "Authentication Failed")
            .when(c("velocity_1h") >= velocity_limit, "Velocity Limit")
            .otherwise("Issuer Decline"))


def decline_reasons(p: DataFrame) -> DataFrame:
    """Stored against rule decline reason for every attempt (a NULL never matches)."""
    rule = rule_decline_reason()
    return p.select("payment_id", "decline_reason", rule.alias("rule_decline_reason"),
                    flag(F.col("decline_reason") == rule).alias("matches"))


#: What each source calls a failure; of two answers given at the same time the failure counts.
FAILURES = {"Authentication": "Failed", "Issuer": "Refused"}


def final_answers(events: DataFrame) -> DataFrame:
    """The answer that stands from each source, one row per payment: the last one given.

    Answers may arrive in any order and be corrected later. A repeated answer
    changes nothing. Of two that contradict each other at the same time the
    failure stands, since nobody should be charged on a disputed approval.
    ``*_corrected`` is 1 where a source also gave another answer.
    """
    columns = []
    for source, failure in FAILURES.items():
        answer = F.struct("responded_at", (F.col("outcome") == failure).alias("failed"), "outcome")
        own = F.when(F.col("source") == source, answer)
        outcome = F.when(F.col("source") == source, F.col("outcome"))
        name = source.lower()
        columns += [F.max(own)["outcome"].alias(f"{name}_outcome"),
                    flag(F.min(outcome) != F.max(outcome)).alias(f"{name}_corrected")]
    return events.groupBy("payment_id").agg(*columns)


def authorisation_outcome_rules(p: DataFrame, events: DataFrame) -> DataFrame:
    """Authentication result and authorisation status of every attempt from the answers to it.

    Without step-up authentication the result is ``Not Attempted``, whatever
    was answered; with it, ``Successful`` needs a standing success, so an
    answer that never came counts as ``Failed``. An attempt is ``Approved`` when
    the issuer's standing answer approves it and the decision is not ``Block``
    (``Review`` does not decline); without an answer it is ``Declined``. The
    stored values stand beside them, with 1 where they agree.
    """
    rows = p.join(final_answers(events), "payment_id", "left")
    result = (F.when(F.coalesce(F.col("authentication_used") != 1, F.lit(True)), "Not Attempted")
              .when(F.col("authentication_outcome") == "Succeeded", "Successful").otherwise("Failed"))
    allowed = F.coalesce(F.col("decision") != "Block", F.lit(False))
    status = F.when((F.col("issuer_outcome") == "Approved") & allowed, "Approved").otherwise("Declined")
    return rows.select(
        "payment_id", "authentication_used", "authentication_outcome",
        F.coalesce("authentication_corrected", F.lit(0)).alias("authentication_corrected"), "authentication_result",
        result.alias("rule_authentication_result"),
        flag(F.col("authentication_result") == result).alias("authentication_matches"),
        "decision", "issuer_outcome", F.coalesce("issuer_corrected", F.lit(0)).alias("issuer_corrected"),
        "authorisation_status", status.alias("rule_authorisation_status"),
        flag(F.col("authorisation_status") == status).alias("status_matches"))


def flag_consistency_check(features: DataFrame) -> DataFrame:
    """How often stored flags, velocity, score and decision differ from the recomputed rules."""
    scored = with_risk_score(features.withColumnRenamed("risk_score", "stored_risk_score")
                             .withColumnRenamed("decision", "stored_decision"))
    scored = scored.withColumn("rule_decision", decision(F.col("risk_score")))
    pairs = [("is_new_device", "is_new_device", "new_device"),
             ("is_new_customer", "is_new_customer", "new_customer"),
             ("is_cross_border", "is_cross_border", "cross_border"),
             ("country_mismatch_flag", "country_mismatch_flag", "country_mismatch"),
             ("velocity_1h", "stored_velocity_1h", "velocity_1h"),
             ("risk_score", "stored_risk_score", "risk_score"),
             ("decision", "stored_decision", "rule_decision")]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, stored, rule in pairs:
        differs = ~F.col(stored).eqNullSafe(F.col(rule))
        aggs.append(F.count_if(differs).cast("long").alias(name))
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("signal"),
                                        F.col("_n").alias("compared_rows"),
                                        F.col(n).alias("mismatches")) for n, _, _ in pairs]))
    return wide.select(rows.alias("_r")).select("_r.*")

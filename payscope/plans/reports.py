"""Performance reports over enriched payments.

Every report is one grouped aggregate: Spark computes partial sums per task
before the shuffle, so even the merchant carrying a tenth of all attempts
sends one row per task to the final aggregate. Group values are used exactly
as stored, and money is never summed across currencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.measures import (CORE_COLUMNS, as_money, cents, core_derived,
                                         core_measures, core_sums, count_if, money_sum, pct,
                                         rounded_ratio)

MONTHLY_COLUMNS = ["transaction_month", "currency", *CORE_COLUMNS, "fraud_losses",
                   "nonfraud_dispute_losses", "net_revenue"]
MERCHANT_KEYS = ["merchant_id", "merchant_name", "industry", "merchant_country",
                 "merchant_size", "merchant_risk_category", "currency"]
MERCHANT_COLUMNS = [*MERCHANT_KEYS, *CORE_COLUMNS, "total_losses", "net_revenue",
                    "first_half_volume", "second_half_volume", "volume_growth_pct"]
PROFITABILITY_COLUMNS = ["merchant_id", "merchant_name", "industry", "merchant_country",
                         "currency", "total_attempts", "approval_rate_pct", "approved_volume",
                         "fraud_rate_pct", "dispute_rate_pct", "gross_processing_revenue",
                         "total_losses", "net_revenue", "volume_growth_pct"]
INVESTIGATION_COLUMNS = ["merchant_id", "merchant_name", "industry", "merchant_country",
                         "currency", "total_attempts", "approval_rate_pct", "fraud_rate_pct",
                         "dispute_rate_pct", "approved_volume", "gross_processing_revenue",
                         "total_losses", "net_revenue", "volume_growth_pct"]


def monthly_performance(e: DataFrame) -> DataFrame:
    """Core measures, both loss columns and net revenue per month and currency."""
    return core_measures(e, ["transaction_month", "currency"]).select(*MONTHLY_COLUMNS)


def monthly_report(e: DataFrame) -> DataFrame:
    """The monthly view with its losses merged into ``total_losses``, by month and currency."""
    cols = ["transaction_month", "currency", *CORE_COLUMNS, "total_losses", "net_revenue"]
    return (core_measures(e, ["transaction_month", "currency"]).select(*cols)
            .orderBy("transaction_month", "currency"))


def merchant_performance(e: DataFrame) -> DataFrame:
    """Per merchant and currency: core measures, losses, net revenue and half-year growth.

    The halves are months 1-6 and 7-12 whatever the year; growth is exact to
    two places and NULL when the first half has no volume.
    """
    month = F.month("transaction_timestamp")
    zero = F.lit(0).cast("decimal(15,2)")
    halves = [
        money_sum(F.when(month <= 6, F.col("approved_amount")).otherwise(zero))
        .alias("first_half_volume"),
        money_sum(F.when(month >= 7, F.col("approved_amount")).otherwise(zero))
        .alias("second_half_volume"),
    ]
    df = e.groupBy(*MERCHANT_KEYS).agg(*core_sums(), *halves).withColumns(core_derived())
    growth = rounded_ratio(cents(F.col("second_half_volume") - F.col("first_half_volume"))
                           * F.lit(100), cents(F.col("first_half_volume")))
    return df.withColumn("volume_growth_pct", growth).select(*MERCHANT_COLUMNS)


def currency_performance(e: DataFrame) -> DataFrame:
    """Per currency, does fee revenue cover fraud and dispute losses?"""
    cols = ["currency", *CORE_COLUMNS, "total_losses", "net_revenue"]
    return core_measures(e, ["currency"]).select(*cols).orderBy("currency")


def country_performance(e: DataFrame) -> DataFrame:
    """Attempts, approvals, volume, revenue, losses and net revenue per merchant country and currency."""
    cols = ["merchant_country", "currency", "total_attempts", "approved_payments",
            "declined_payments", "approval_rate_pct", "approved_volume",
            "gross_processing_revenue", "total_losses", "net_revenue"]
    return (core_measures(e, ["merchant_country", "currency"]).select(*cols)
            .orderBy(F.desc("approved_volume"), "merchant_country", "currency"))


def merchant_profitability(merchant_perf: DataFrame) -> DataFrame:
    """Merchant ranking by currency, then net revenue descending (no rank column)."""
    return merchant_perf.select(*PROFITABILITY_COLUMNS).orderBy(
        "currency", F.desc("net_revenue"), "merchant_id")


def industry_fraud(e: DataFrame) -> DataFrame:
    """Fraud rate and modelled fraud losses per industry and currency."""
    df = e.groupBy("industry", "currency").agg(
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        count_if(F.col("confirmed_fraud") == 1).alias("fraud_payments"),
        money_sum("modelled_fraud_loss").alias("fraud_losses"))
    df = df.withColumn("fraud_rate_pct", pct(F.col("fraud_payments"), F.col("approved_payments")))
    return (df.select("industry", "currency", "approved_payments", "fraud_payments",
                      "fraud_rate_pct", "fraud_losses")
            .orderBy("currency", F.desc("fraud_rate_pct"), "industry"))


def industry_disputes(e: DataFrame) -> DataFrame:
    """Dispute rate and net dispute losses (fraud disputes included) per industry and currency.

    These losses overlap the fraud losses of :func:`industry_fraud`; never add the two.
    """
    zero = F.lit(0).cast("decimal(15,2)")
    df = e.groupBy("industry", "currency").agg(
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        F.sum("has_dispute").cast("long").alias("disputed_payments"),
        money_sum(F.coalesce(F.col("net_dispute_loss"), zero)).alias("net_dispute_losses"))
    df = df.withColumn("dispute_rate_pct",
                       pct(F.col("disputed_payments"), F.col("approved_payments")))
    return (df.select("industry", "currency", "approved_payments", "disputed_payments",
                      "dispute_rate_pct", "net_dispute_losses")
            .orderBy("currency", F.desc("dispute_rate_pct"), "industry"))


def _risk_split(e: DataFrame, flag: str, label: str, on: str, off: str,
                with_disputes: bool = True) -> DataFrame:
    """Approval, score, fraud (and dispute) measures per value of one 0/1 flag."""
    aggs = [
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        F.sum("risk_score").cast("long").alias("_score_sum"),
        F.count("risk_score").alias("_score_n"),
        count_if(F.col("confirmed_fraud") == 1).alias("fraud_payments"),
        F.sum("has_dispute").cast("long").alias("disputed_payments"),
    ]
    df = e.groupBy(flag).agg(*aggs).withColumns({
        label: F.when(F.col(flag) == 1, on).otherwise(off),
        "approval_rate_pct": pct(F.col("approved_payments"), F.col("total_attempts")),
        "average_risk_score": rounded_ratio(F.col("_score_sum"), F.col("_score_n")),
        "fraud_rate_pct": pct(F.col("fraud_payments"), F.col("approved_payments")),
        "dispute_rate_pct": pct(F.col("disputed_payments"), F.col("approved_payments")),
    })
    cols = [label, "total_attempts", "approved_payments", "approval_rate_pct",
            "average_risk_score", "fraud_payments", "fraud_rate_pct"]
    if with_disputes:
        cols += ["disputed_payments", "dispute_rate_pct"]
    return df.orderBy(F.desc(flag)).select(*cols)


def new_customer_risk(e: DataFrame) -> DataFrame:
    """New-customer versus existing-customer attempts."""
    return _risk_split(e, "is_new_customer", "customer_status", "New Customer",
                       "Existing Customer")


def new_device_risk(e: DataFrame) -> DataFrame:
    """New-device versus known-device attempts."""
    return _risk_split(e, "is_new_device", "device_status", "New Device", "Known Device")


def country_mismatch_risk(e: DataFrame) -> DataFrame:
    """Attempts with an issuer, billing or IP country mismatch versus the rest."""
    return _risk_split(e, "country_mismatch_flag", "country_match_status", "Country Mismatch",
                       "Countries Match")


def authentication_performance(e: DataFrame) -> DataFrame:
    """Approval, risk score and fraud by authentication use and result."""
    df = e.groupBy("authentication_used", "authentication_result").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        F.sum("risk_score").cast("long").alias("_score_sum"),
        F.count("risk_score").alias("_score_n"),
        count_if(F.col("confirmed_fraud") == 1).alias("fraud_payments"))
    df = df.withColumns({
        "authentication_status": F.when(F.col("authentication_used") == 1,
                                        "Authentication Used")
        .otherwise("Authentication Not Used"),
        "approval_rate_pct": pct(F.col("approved_payments"), F.col("total_attempts")),
        "average_risk_score": rounded_ratio(F.col("_score_sum"), F.col("_score_n")),
        "fraud_rate_pct": pct(F.col("fraud_payments"), F.col("approved_payments")),
    })
    return (df.orderBy(F.desc("authentication_used"), "authentication_result")
            .select("authentication_status", "authentication_result", "total_attempts",
                    "approved_payments", "approval_rate_pct", "average_risk_score",
                    "fraud_payments", "fraud_rate_pct"))


def payment_method_performance(e: DataFrame) -> DataFrame:
    """Approval, decline, score, fraud and dispute measures per payment method."""
    df = e.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        F.sum("declined_flag").cast("long").alias("declined_payments"),
        F.sum("risk_score").cast("long").alias("_score_sum"),
        F.count("risk_score").alias("_score_n"),
        count_if(F.col("confirmed_fraud") == 1).alias("fraud_payments"),
        F.sum("has_dispute").cast("long").alias("disputed_payments"))
    df = df.withColumns({
        "approval_rate_pct": pct(F.col("approved_payments"), F.col("total_attempts")),
        "average_risk_score": rounded_ratio(F.col("_score_sum"), F.col("_score_n")),
        "fraud_rate_pct": pct(F.col("fraud_payments"), F.col("approved_payments")),
        "dispute_rate_pct": pct(F.col("disputed_payments"), F.col("approved_payments")),
    })
    return (df.orderBy(F.desc("approval_rate_pct"), "payment_method")
            .select("payment_method", "total_attempts", "approved_payments",
                    "declined_payments", "approval_rate_pct", "average_risk_score",
                    "fraud_payments", "fraud_rate_pct", "disputed_payments",
                    "dispute_rate_pct"))


def monthly_fraud_trend(e: DataFrame) -> DataFrame:
    """Monthly attempts, approvals, fraud, fraud rate and mean risk score, all currencies."""
    df = e.groupBy("transaction_month").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        count_if(F.col("confirmed_fraud") == 1).alias("fraud_payments"),
        F.sum("risk_score").cast("long").alias("_score_sum"),
        F.count("risk_score").alias("_score_n"))
    df = df.withColumns({
        "fraud_rate_pct": pct(F.col("fraud_payments"), F.col("approved_payments")),
        "average_risk_score": rounded_ratio(F.col("_score_sum"), F.col("_score_n")),
    })
    return (df.orderBy("transaction_month")
            .select("transaction_month", "total_attempts", "approved_payments",
                    "fraud_payments", "fraud_rate_pct", "average_risk_score"))


def approval_drift(e: DataFrame, split_month: int = 10, min_before: int = 30,
                   min_after: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` merchant-currency pairs whose approval rate fell most after ``split_month``.

    Months pool all years. The change is taken from unrounded rates and then
    rounded; ties break on merchant id and currency. Only the final ``k``
    rows are kept, from an aggregate of one row per merchant and currency.
    """
    month = F.month("transaction_timestamp")
    early, late = month < split_month, month >= split_month
    approved = F.col("approved_flag") == 1
    df = e.groupBy("merchant_id", "merchant_name", "industry", "currency").agg(
        count_if(early).alias("jan_to_sep_attempts"),
        count_if(early & approved).alias("_early_ok"),
        count_if(late).alias("oct_to_dec_attempts"),
        count_if(late & approved).alias("_late_ok"))
    df = df.filter((F.col("jan_to_sep_attempts") >= min_before)
                   & (F.col("oct_to_dec_attempts") >= min_after))
    n1, a1 = F.col("jan_to_sep_attempts"), F.col("_early_ok")
    n2, a2 = F.col("oct_to_dec_attempts"), F.col("_late_ok")
    wide = "decimal(38,0)"
    change_num = (a2.cast(wide) * n1.cast(wide) - a1.cast(wide) * n2.cast(wide)) * F.lit(100)
    df = df.withColumns({
        "jan_to_sep_approval_rate_pct": pct(a1, n1),
        "oct_to_dec_approval_rate_pct": pct(a2, n2),
        "approval_rate_change_pct_points": rounded_ratio(change_num,
                                                         n1.cast(wide) * n2.cast(wide)),
    })
    return (df.orderBy("approval_rate_change_pct_points", "merchant_id", "currency").limit(k)
            .select("merchant_id", "merchant_name", "industry", "currency",
                    "jan_to_sep_attempts", "jan_to_sep_approval_rate_pct",
                    "oct_to_dec_attempts", "oct_to_dec_approval_rate_pct",
                    "approval_rate_change_pct_points"))


INVESTIGATION_REASONS = ["Unprofitable", "High Risk", "Low Approval", "Declining Volume"]


def investigation_reason(net_below: float = 0.0, risk_rate_at_least: float = 2.0,
                         approval_below: float = 85.0, growth_at_most: float = -20.0) -> Column:
    """First matching concern of a merchant-performance row, else NULL.

    Tests use the rounded report values; a NULL rate or growth matches nothing.
    """
    c = F.col
    return (F.when(c("net_revenue") < net_below, "Unprofitable")
            .when((c("fraud_rate_pct") >= risk_rate_at_least)
                  | (c("dispute_rate_pct") >= risk_rate_at_least), "High Risk")
            .when(c("approval_rate_pct") < approval_below, "Low Approval")
            .when(c("volume_growth_pct") <= growth_at_most, "Declining Volume"))


def _reason_rank() -> Column:
    rank = F.lit(len(INVESTIGATION_REASONS) + 1)
    for i, reason in reversed(list(enumerate(INVESTIGATION_REASONS, start=1))):
        rank = F.when(F.col("investigation_reason") == reason, i).otherwise(rank)
    return rank


def merchants_to_investigate(merchant_perf: DataFrame, **thresholds) -> DataFrame:
    """Merchants with a concern, by reason priority then net revenue ascending."""
    df = merchant_perf.select(*INVESTIGATION_COLUMNS,
                              investigation_reason(**thresholds).alias("investigation_reason"))
    return (df.filter(F.col("investigation_reason").isNotNull())
            .orderBy(_reason_rank(), "net_revenue", "merchant_id", "currency"))


def merchant_monitoring_list(merchant_perf: DataFrame, **thresholds) -> DataFrame:
    """Every merchant and currency with its concern, or ``No Immediate Concern``."""
    reason = F.coalesce(investigation_reason(**thresholds), F.lit("No Immediate Concern"))
    return (merchant_perf.select(*INVESTIGATION_COLUMNS, reason.alias("investigation_reason"))
            .orderBy(_reason_rank(), "net_revenue", "merchant_id", "currency"))


def revenue_reconciliation(e: DataFrame) -> DataFrame:
    """Fee revenue, losses and summed row-level net revenue per currency, with their difference."""
    row_net = (F.col("gross_processing_revenue") - F.col("modelled_fraud_loss")
               - F.col("modelled_nonfraud_dispute_loss"))
    df = e.groupBy("currency").agg(
        money_sum("gross_processing_revenue").alias("gross_revenue"),
        money_sum(F.col("modelled_fraud_loss") + F.col("modelled_nonfraud_dispute_loss"))
        .alias("total_losses"),
        money_sum(row_net).alias("net_revenue"))
    df = df.withColumn("reconciliation_difference",
                       as_money(F.col("gross_revenue") - F.col("total_losses")
                                - F.col("net_revenue")))
    return df.orderBy("currency")


def gross_loss_model(e: DataFrame) -> DataFrame:
    """Dictionary loss model per currency: fraud at face value, lost non-fraud disputes, all fees."""
    zero = F.lit(0).cast("decimal(15,2)")
    fraud = F.col("confirmed_fraud") == 1
    lost_nonfraud = (F.col("dispute_status") == "Lost") & (F.col("confirmed_fraud") == 0)
    df = e.groupBy("currency").agg(
        money_sum("gross_processing_revenue").alias("gross_processing_revenue"),
        money_sum(F.when(fraud, F.col("amount")).otherwise(zero)).alias("fraud_loss"),
        money_sum(F.when(lost_nonfraud, F.col("disputed_amount")).otherwise(zero))
        .alias("nonfraud_dispute_loss"),
        money_sum(F.when(F.col("has_dispute") == 1, F.col("dispute_fee")).otherwise(zero))
        .alias("dispute_fee_loss"))
    total = F.col("fraud_loss") + F.col("nonfraud_dispute_loss") + F.col("dispute_fee_loss")
    df = df.withColumns({
        "total_modelled_losses": as_money(total),
        "net_modelled_revenue": as_money(F.col("gross_processing_revenue") - total),
    })
    return df.orderBy("currency")


def decision_funnel(e: DataFrame) -> DataFrame:
    """Internal decision against the final authorisation outcome."""
    status = F.col("authorisation_status")
    return (e.groupBy("decision").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        count_if(status == "Approved").alias("approved"),
        count_if(status == "Declined").alias("declined"),
        count_if(~status.isin("Approved", "Declined") | status.isNull()).alias("other_status"))
        .orderBy("decision"))


def approval_by_device_type(e: DataFrame) -> DataFrame:
    """Approval rate per device type."""
    df = e.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("approved_flag").cast("long").alias("approved_payments"))
    return df.withColumn("approval_rate_pct",
                         pct(F.col("approved_payments"), F.col("total_attempts"))) \
        .orderBy("device_type")


def fraud_breakdown(e: DataFrame, month: str = "2025-10",
                    dimensions: tuple[str, ...] = ("merchant_id", "merchant_country",
                                                   "device_type", "payment_method")) -> DataFrame:
    """One month's fraud per (dimension, value, currency) for several dimensions at once.

    The month filter reaches the scan; the dimensions are unpivoted into
    (name, value) pairs so one aggregate serves them all.
    """
    rows = e.filter(F.col("transaction_month") == month)
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"),
                                         F.col(d).cast("string").alias("dimension_value"))
                                for d in dimensions]))
    rows = rows.select("currency", "approved_flag", "confirmed_fraud", "modelled_fraud_loss",
                       pairs.alias("_pair")).select("_pair.*", "*").drop("_pair")
    df = rows.groupBy("dimension", "dimension_value", "currency").agg(
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        count_if(F.col("confirmed_fraud") == 1).alias("fraud_payments"),
        money_sum("modelled_fraud_loss").alias("fraud_losses"))
    return (df.withColumn("fraud_rate_pct", pct(F.col("fraud_payments"),
                                                F.col("approved_payments")))
            .select("dimension", "dimension_value", "currency", "approved_payments",
                    "fraud_payments", "fraud_rate_pct", "fraud_losses")
            .orderBy("dimension", "currency", F.desc("fraud_rate_pct"), "dimension_value"))


def merchant_monthly_detail(e: DataFrame, merchant_id: str = "M00000000") -> DataFrame:
    """One merchant's month-by-month measures per currency."""
    cols = ["transaction_month", "currency", *CORE_COLUMNS, "total_losses", "net_revenue"]
    rows = e.filter(F.col("merchant_id") == merchant_id)
    return core_measures(rows, ["transaction_month", "currency"]).select(*cols) \
        .orderBy("transaction_month", "currency")


def executive_overview(e: DataFrame, currency: str = "GBP") -> DataFrame:
    """Counts and rates over all currencies; money and loss-to-revenue ratio for one currency."""
    mine = F.col("currency") == currency

    def mine_sum(name: str | Column) -> Column:
        col = F.col(name) if isinstance(name, str) else name
        return money_sum(F.when(mine, col))

    df = e.agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("approved_flag").cast("long").alias("approved_payments"),
        count_if(F.col("confirmed_fraud") == 1).alias("_fraud"),
        F.sum("has_dispute").cast("long").alias("_disputes"),
        mine_sum("approved_amount").alias("approved_volume"),
        mine_sum("gross_processing_revenue").alias("gross_processing_revenue"),
        mine_sum(F.col("modelled_fraud_loss") + F.col("modelled_nonfraud_dispute_loss"))
        .alias("total_losses"))
    df = df.withColumns({
        "approval_rate_pct": pct(F.col("approved_payments"), F.col("total_attempts")),
        "fraud_rate_pct": pct(F.col("_fraud"), F.col("approved_payments")),
        "dispute_rate_pct": pct(F.col("_disputes"), F.col("approved_payments")),
        "currency": F.lit(currency),
        "net_revenue": as_money(F.col("gross_processing_revenue") - F.col("total_losses")),
        "loss_to_revenue_ratio": F.when(F.col("gross_processing_revenue") != 0,
                                        F.col("total_losses").cast("double")
                                        / F.col("gross_processing_revenue").cast("double")),
    })
    return df.select("total_attempts", "approved_payments", "approval_rate_pct",
                     "fraud_rate_pct", "dispute_rate_pct", "currency", "approved_volume",
                     "gross_processing_revenue", "total_losses", "net_revenue",
                     "loss_to_revenue_ratio")


SIGNALS = ("is_new_device", "is_new_customer", "is_cross_border", "country_mismatch_flag",
           "authentication_used")


def signal_lift(e: DataFrame, signals: tuple[str, ...] = SIGNALS) -> DataFrame:
    """Fraud rate with each signal divided by the rate without it, in one pass."""
    fraud = F.col("confirmed_fraud") == 1
    aggs = []
    for s in signals:
        on, off = F.col(s) == 1, F.col(s) == 0
        aggs += [count_if(on & fraud).alias(f"{s}__fw"),
                 F.sum(F.when(on, F.col("approved_flag"))).cast("long").alias(f"{s}__aw"),
                 count_if(off & fraud).alias(f"{s}__fo"),
                 F.sum(F.when(off, F.col("approved_flag"))).cast("long").alias(f"{s}__ao")]
    wide = e.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"),
                 F.when(F.col(f"{s}__aw") != 0,
                        F.col(f"{s}__fw") * 100.0 / F.col(f"{s}__aw")).alias("with_"),
                 F.when(F.col(f"{s}__ao") != 0,
                        F.col(f"{s}__fo") * 100.0 / F.col(f"{s}__ao")).alias("without_"))
        for s in signals]))
    df = wide.select(rows.alias("r")).select("r.*")
    return df.select(
        "signal", F.col("with_").alias("fraud_rate_with_pct"),
        F.col("without_").alias("fraud_rate_without_pct"),
        F.when(F.col("without_") != 0, F.col("with_") / F.col("without_")).alias("lift"))


def performance_by(e: DataFrame, dims: list[str], where: Column | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Any core measure by any dimensions, optionally for a filtered slice.

    The general form behind the fixed reports: for instance approval by
    ``device_type``, net revenue by ``industry`` and ``currency``, or one
    month's fraud by merchant. Money is only comparable within a currency,
    so include ``currency`` in ``dims`` for money measures.
    """
    rows = e.filter(where) if where is not None else e
    out = core_measures(rows, dims)
    wanted = columns or [*CORE_COLUMNS, "fraud_losses", "nonfraud_dispute_losses",
                         "total_losses", "net_revenue"]
    return out.select(*dims, *wanted).orderBy(*dims)


def register_views(e: DataFrame, prefix: str = "vw_") -> list[str]:
    """Register the enriched payments and the monthly and merchant views for ad hoc SQL.

    Re-registering replaces earlier views of the same names.
    """
    views = {
        f"{prefix}payment_enriched": e,
        f"{prefix}monthly_performance": monthly_performance(e),
        f"{prefix}merchant_performance": merchant_performance(e),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def merchant_risk_summary(e: DataFrame) -> DataFrame:
    """Core measures, losses and net revenue per merchant risk category and currency.

    Shows whether the merchant's risk tier tracks its fraud, disputes and
    losses; categories are used exactly as stored.
    """
    cols = [*CORE_COLUMNS, "total_losses", "net_revenue"]
    return performance_by(e, ["merchant_risk_category", "currency"], columns=cols)


def refund_summary(e: DataFrame) -> DataFrame:
    """Approved payments and volume per currency and refund status, with volume shares.

    Refunds enter no loss figure of the other reports; this shows how much
    approved volume was later refunded, partly or fully, in each currency.
    ``volume_share_pct`` is the status's share of the currency's approved
    volume, exact to two places, NULL when the currency has no volume.
    """
    approved = e.filter(F.col("approved_flag") == 1)
    df = approved.groupBy("currency", "refund_status").agg(
        F.count(F.lit(1)).alias("approved_payments"),
        money_sum("amount").alias("approved_volume"))
    totals = df.groupBy("currency").agg(money_sum("approved_volume").alias("_currency_volume"))
    df = df.join(totals, "currency")
    share = rounded_ratio(cents(F.col("approved_volume")) * F.lit(100),
                          cents(F.col("_currency_volume")))
    return (df.select("currency", "refund_status", "approved_payments", "approved_volume",
                      share.alias("volume_share_pct"))
            .orderBy("currency", "refund_status"))

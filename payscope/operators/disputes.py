"""Dispute rules: eligibility, outlier amounts, propensities, settlement, ids and updates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.order_stats import exact_quantiles, null_safe_join, ordered_positions
from payscope.functions.rules import clip, flag
from payscope.functions.skew import skew_safe_join
from payscope.sources.star import without_repeats

ELIGIBLE_STATUSES = ("approved", "authorised", "authorized")
ELIGIBLE_COLUMNS = ["payment_id", "merchant_id", "customer_id", "transaction_timestamp",
                    "amount", "currency", "authorisation_status", "confirmed_fraud",
                    "is_cross_border"]


class NoEligiblePayments(RuntimeError):
    """Raised when no payment can be disputed."""


def dispute_eligible(p: DataFrame, statuses: tuple[str, ...] = ELIGIBLE_STATUSES,
                     require_rows: bool = True, repeats: bool = False) -> DataFrame:
    """Distinct payment rows whose lower-cased status (untrimmed) is an approval spelling.

    With ``require_rows`` the call fails when no row qualifies (a cheap
    one-row probe, not a count). With ``repeats`` rows that occur again stay,
    which saves a shuffle of whole rows where the next step merges them anyway.
    """
    approved = p.filter(F.lower(F.col("authorisation_status")).isin(*statuses))
    if require_rows and approved.isEmpty():
        raise NoEligiblePayments("no payment has an approved status")
    return (approved if repeats else without_repeats(approved)).select(*ELIGIBLE_COLUMNS)


def _outlier_rows(eligible: DataFrame, merchants: DataFrame,
                  key_source: DataFrame | None = None) -> DataFrame:
    rows = (eligible.filter(F.col("amount").isNotNull())
            .select("payment_id", "merchant_id", "amount").distinct())
    industries = merchants.select("merchant_id", "industry")
    return skew_safe_join(rows, industries, "merchant_id", "left", detect_on=key_source)


def amount_outliers(eligible: DataFrame, merchants: DataFrame, factor: float = 3.0,
                    key_source: DataFrame | None = None) -> DataFrame:
    """Flag amounts above ``factor`` times the exact median eligible amount of their industry.

    Medians come from a global sort of the distinct (industry, amount) counts
    rather than a per-group buffer, so one dominant industry is still split
    across tasks. A null industry is its own group. ``key_source`` (the raw
    payments) lets hot merchants be found without recomputing ``eligible``.
    """
    rows = _outlier_rows(eligible, merchants, key_source)
    medians = exact_quantiles(rows, ["industry"], "amount", {"industry_median": 0.5}) \
        .select("industry", "industry_median")
    return _flag_outliers(null_safe_join(rows, medians, ["industry"], "left"), factor)


def approx_amount_outliers(eligible: DataFrame, merchants: DataFrame, factor: float = 3.0,
                           accuracy: int = 10_000,
                           key_source: DataFrame | None = None) -> DataFrame:
    """As :func:`amount_outliers` with approximate medians (rank error at most ``n / accuracy``).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so it costs one aggregation pass for any group size.
    """
    rows = _outlier_rows(eligible, merchants, key_source)
    medians = rows.groupBy("industry").agg(
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("industry_median"))
    return _flag_outliers(null_safe_join(rows, medians, ["industry"], "left"), factor)


def _flag_outliers(df: DataFrame, factor: float) -> DataFrame:
    # Money is compared in decimals: 30.30 is not above three times 10.10. A median of two
    # amounts has at most three places.
    limit = F.col("industry_median").cast("decimal(16,3)") * F.lit(Decimal(str(factor))).cast("decimal(8,4)")
    over = F.col("amount") > limit
    return df.select("payment_id", "merchant_id", "amount", "industry", "industry_median",
                     flag(over).alias("amount_outlier"))


def dispute_propensity(outliers: DataFrame, eligible: DataFrame, customers: DataFrame,
                       key_source: DataFrame | None = None) -> DataFrame:
    """Rule probability that an eligible payment is disputed, clipped to 0-0.80."""
    history = customers.select("customer_id", flag(F.col("historical_chargebacks") > 0)
                               .alias("_cb"))
    facts = (skew_safe_join(eligible, history, "customer_id", "left", detect_on=key_source)
             .groupBy("payment_id", "merchant_id", "amount")
             .agg(F.max("confirmed_fraud").alias("_fraud"), F.max("is_cross_border").alias("_xb"),
                  F.max(F.coalesce("_cb", F.lit(0))).alias("_cb")))
    df = outliers.join(facts, ["payment_id", "merchant_id", "amount"], "left")

    def d(x: str):
        return F.lit(Decimal(x))

    p = (d("0.006") + d("0.35") * flag(F.col("_fraud") == 1)
         + d("0.012") * flag(F.col("industry").isin("Travel", "Ticketing"))
         + d("0.008") * flag(F.col("_xb") == 1)
         + d("0.025") * flag(F.col("_cb") == 1)
         + d("0.015") * flag(F.col("amount_outlier") == 1))
    return df.select("payment_id", "merchant_id", "amount",
                     clip(p, Decimal("0"), Decimal("0.80")).cast("double")
                     .alias("dispute_propensity"))


def chargeback_propensity(customers: DataFrame, base: str = "0.01", per_order: str = "0.0005",
                          cap: str = "0.08") -> DataFrame:
    """``min(base + per_order * historical_orders, cap)`` per customer."""
    p = F.least(F.lit(Decimal(base)) + F.lit(Decimal(per_order)) * F.col("historical_orders"),
                F.lit(Decimal(cap)))
    return customers.select("customer_id", p.cast("double").alias("chargeback_propensity"))


def settle_disputes(disputes: DataFrame, payments: DataFrame,
                    fee: Decimal = Decimal("15.00")) -> DataFrame:
    """Disputed amount from the payment, fixed fee, recovery when won, and net loss."""
    df = disputes.select("dispute_id", "payment_id", "dispute_status").join(
        payments.select("payment_id", F.col("amount").alias("disputed_amount")), "payment_id")
    won = F.col("dispute_status") == "Won"
    zero = F.lit(0).cast("decimal(15,2)")
    df = df.withColumns({
        "dispute_fee": F.lit(fee).cast("decimal(15,2)"),
        "recovered_amount": F.when(won, F.col("disputed_amount")).otherwise(zero),
    })
    net = (F.col("disputed_amount") + F.col("dispute_fee") - F.col("recovered_amount"))
    return df.select("dispute_id", "payment_id", "dispute_status", "disputed_amount",
                     "dispute_fee", "recovered_amount",
                     net.cast("decimal(15,2)").alias("net_dispute_loss"))


def assign_dispute_ids(disputes: DataFrame, prefix: str = "D", width: int = 6) -> DataFrame:
    """Gap-free ids in (dispute_date, payment_id) order: ``D000001``, ``D000002``, ...

    Positions come from a global range sort plus per-partition offsets, so no
    single task numbers all rows; ids grow past ``width`` digits when needed.
    """
    placed = ordered_positions(disputes.select("dispute_id", "dispute_date", "payment_id"),
                               ["dispute_date", "payment_id"])
    new_id = F.format_string(f"{prefix}%0{width}d", F.col("_before") + 1)
    return placed.select("dispute_id", new_id.alias("new_dispute_id"))


STATUS_PRIORITY = {"Lost": 3, "Won": 2, "Pending": 1}


UPDATE_COLUMNS = ["dispute_id", "dispute_status", "resolution_date", "recovered_amount",
                  "updated_at"]


def _status_rank():
    pairs = [x for k, v in STATUS_PRIORITY.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("dispute_status")), F.lit(0))


def winning_update_rows(updates: DataFrame) -> DataFrame:
    """One update row per dispute: the one :func:`latest_updates` would apply.

    The result has the shape of the update table, so winners of earlier
    batches and new updates can be reduced together again.
    """
    best = F.max(F.struct(F.col("updated_at"), _status_rank().alias("rank"),
                          F.col("recovered_amount"), F.col("dispute_status"),
                          F.col("resolution_date")))
    return (updates.select(*UPDATE_COLUMNS).groupBy("dispute_id").agg(best.alias("_u"))
            .select("dispute_id", "_u.dispute_status", "_u.resolution_date",
                    "_u.recovered_amount", "_u.updated_at"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per dispute: latest ``updated_at``, then Lost > Won > Pending,
    then the greater recovery.

    A max over a struct is an ordinary aggregate with partial merging, so a
    dispute with many updates never gathers in one task.
    """
    rank = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in STATUS_PRIORITY.items()
                                                      for x in (F.lit(k), F.lit(v))]),
                                       F.col("dispute_status")), F.lit(0))
    best = F.max(F.struct(F.col("updated_at"), rank.alias("rank"), F.col("recovered_amount"),
                          F.col("dispute_status"), F.col("resolution_date")))
    return (updates.dropDuplicates().groupBy("dispute_id").agg(best.alias("_u"))
            .select("dispute_id", F.col("_u.dispute_status").alias("_status"),
                    F.col("_u.resolution_date").alias("_resolution"),
                    F.col("_u.recovered_amount").alias("_recovered"),
                    F.col("_u.updated_at").alias("_updated_at")))


DISPUTE_COLUMNS = ["dispute_id", "payment_id", "dispute_date", "dispute_reason",
                   "disputed_amount", "dispute_fee", "dispute_status", "resolution_date",
                   "recovered_amount", "net_dispute_loss"]


def apply_dispute_updates(disputes: DataFrame, updates: DataFrame) -> DataFrame:
    """Each dispute with its latest status, resolution date and recovery; net loss recomputed.

    Disputes without updates are unchanged; updates of unknown disputes add
    nothing. Applying the same updates again gives the same result.
    """
    winners = latest_updates(updates)
    df = disputes.dropDuplicates().join(winners, "dispute_id", "left")
    has = F.col("_status").isNotNull()
    recovered = F.when(has, F.col("_recovered")).otherwise(F.col("recovered_amount"))
    net = F.when(has, (F.col("disputed_amount") + F.col("dispute_fee") - F.col("_recovered"))
                 .cast("decimal(15,2)")).otherwise(F.col("net_dispute_loss"))
    return df.select(
        "dispute_id", "payment_id", "dispute_date", "dispute_reason", "disputed_amount",
        "dispute_fee",
        F.when(has, F.col("_status")).otherwise(F.col("dispute_status")).alias("dispute_status"),
        F.when(has, F.col("_resolution")).otherwise(F.col("resolution_date"))
        .alias("resolution_date"),
        recovered.cast("decimal(15,2)").alias("recovered_amount"),
        net.alias("net_dispute_loss"))


def unknown_dispute_updates(disputes: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates whose dispute id is in no dispute row, set aside for review."""
    return updates.join(disputes.select("dispute_id").distinct(), "dispute_id", "left_anti")

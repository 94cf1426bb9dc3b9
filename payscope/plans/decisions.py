"""What decisions on payments cost: refusals won back, blocking thresholds and disputes to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.measures import as_money, count_if, money_sum, pct
from payscope.operators.features import enriched_risk_scores, epoch_micros

PURCHASE_KEYS = ["customer_id", "merchant_id", "currency"]


def purchases(e: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Chains of attempts of one customer at one merchant, each within ``gap_seconds`` of the one before.

    Attempts are first merged by period of ``gap_seconds``: two in the same
    period always belong together. Chains then join whole periods, so even a
    customer who never stops trying gives a row per period, not per attempt.
    Returns ``first`` (the first attempt), ``approved`` (the earliest approved
    one, null without any) and the number of attempts.
    """
    micros = epoch_micros(F.col("transaction_timestamp"))
    span = gap_seconds * 1_000_000
    attempt = F.struct(micros.alias("at"), "payment_id", "declined_flag", "decline_reason", "amount")
    periods = (e.groupBy(*PURCHASE_KEYS, F.floor(micros / span).alias("period"))
               .agg(F.min(attempt).alias("first"), F.min(F.when(F.col("approved_flag") == 1, attempt)).alias("approved"),
                    F.max(micros).alias("last_at"), F.count(F.lit(1)).alias("attempts")))
    earlier = Window.partitionBy(*PURCHASE_KEYS).orderBy("period")
    parted = F.col("first.at") - F.lag("last_at").over(earlier) > span
    chained = periods.withColumn("parted", F.coalesce(parted.cast("int"), F.lit(0))) \
        .withColumn("chain", F.sum("parted").over(earlier))
    return chained.groupBy(*PURCHASE_KEYS, "chain").agg(
        F.min("first").alias("first"), F.min("approved").alias("approved"), F.sum("attempts").alias("attempts"))


def recovered_declines(e: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Declined purchases, how many a further attempt saves, and the volume won back and lost."""
    declined = purchases(e, gap_seconds).where("first.declined_flag = 1")
    saved = F.col("approved").isNotNull()
    zero = F.lit(0).cast("decimal(15,2)")
    df = declined.groupBy("currency", F.col("first.decline_reason").alias("decline_reason")).agg(
        F.count(F.lit(1)).alias("declined_purchases"),
        count_if(F.col("attempts") > 1).alias("retried_purchases"),
        count_if(saved).alias("recovered_purchases"),
        money_sum(F.when(saved, F.col("approved.amount")).otherwise(zero)).alias("recovered_volume"),
        money_sum(F.when(saved, zero).otherwise(F.col("first.amount"))).alias("lost_volume"))
    return df.select("currency", "decline_reason", "declined_purchases", "retried_purchases", "recovered_purchases",
                     pct(F.col("recovered_purchases"), F.col("declined_purchases")).alias("recovery_rate_pct"),
                     "recovered_volume", "lost_volume")


def risk_policy_impact(e: DataFrame) -> DataFrame:
    """For every blocking threshold of the recomputed risk score: fraud and good payments stopped, money saved and lost.

    Payments are summed once by score; running totals from the highest score
    down then give every threshold, so no payment meets more than its own score.
    """
    approved, fraud = F.col("approved_flag") == 1, F.coalesce(F.col("confirmed_fraud") == 1, F.lit(False))
    zero = F.lit(0).cast("decimal(15,2)")
    losses = F.col("modelled_fraud_loss") + F.col("modelled_nonfraud_dispute_loss")
    by_score = enriched_risk_scores(e).groupBy("currency", F.col("risk_score").alias("threshold")).agg(
        F.count(F.lit(1)).alias("attempts"), count_if(approved & fraud).alias("fraud"),
        count_if(approved & ~fraud).alias("good"), money_sum(F.when(approved, losses).otherwise(zero)).alias("losses"),
        money_sum(F.when(approved, F.col("gross_processing_revenue")).otherwise(zero)).alias("revenue"))
    every = F.explode(F.sequence(F.lit(0), F.lit(100))).alias("threshold")
    # One row of zeros for each threshold completes the grid.
    grid = by_score.groupBy("currency").agg(F.lit(0).cast("long").alias("none")).select(
        "currency", every, *[F.col("none").cast(by_score.schema[c].dataType).alias(c)
                             for c in ("attempts", "fraud", "good", "losses", "revenue")])
    sums = by_score.unionByName(grid).groupBy("currency", "threshold").agg(
        *[F.sum(c).alias(c) for c in ("attempts", "fraud", "good", "losses", "revenue")])
    whole, above = Window.partitionBy("currency"), Window.partitionBy("currency").orderBy(F.desc("threshold"))
    df = sums.select(
        "currency", "threshold", F.sum("fraud").over(above).alias("stopped_fraud"),
        F.sum("good").over(above).alias("stopped_good"), as_money(F.sum("losses").over(above)).alias("avoided_losses"),
        as_money(F.sum("revenue").over(above)).alias("lost_revenue"), F.sum("attempts").over(whole).alias("attempts"),
        F.sum("fraud").over(whole).alias("fraud"), F.sum("good").over(whole).alias("good"))
    kept = F.col("fraud") + F.col("good") - F.col("stopped_fraud") - F.col("stopped_good")
    return df.select(
        "currency", "threshold", "stopped_fraud", "stopped_good",
        pct(F.col("stopped_fraud"), F.col("fraud")).alias("fraud_stopped_pct"),
        pct(F.col("stopped_good"), F.col("good")).alias("good_stopped_pct"),
        pct(kept, F.col("attempts")).alias("approval_rate_pct"), "avoided_losses", "lost_revenue",
        as_money(F.col("avoided_losses") - F.col("lost_revenue")).alias("net_effect"))


def dispute_cohorts(e: DataFrame) -> DataFrame:
    """How each month's payments gather disputes and losses, by days from payment to dispute.

    One aggregate by cohort and age, then running totals over the ages of a
    cohort; ages without disputes have no row.
    """
    cohort = ["transaction_month", "currency"]
    age = F.datediff("dispute_date", F.to_date("transaction_timestamp")).alias("age_days")
    ages = e.groupBy(*cohort, age).agg(
        F.sum("approved_flag").alias("approved"), F.sum("has_dispute").alias("disputes_opened"),
        money_sum("net_dispute_loss").alias("loss"))
    by_age = Window.partitionBy(*cohort).orderBy("age_days")
    df = ages.select(
        *cohort, "age_days", F.sum("approved").over(Window.partitionBy(*cohort)).alias("approved_payments"),
        "disputes_opened", F.sum("disputes_opened").over(by_age).alias("cumulative_disputes"),
        as_money(F.sum("loss").over(by_age)).alias("cumulative_net_loss")).where("age_days is not null")
    rate = pct(F.col("cumulative_disputes"), F.col("approved_payments")).alias("cumulative_dispute_rate_pct")
    return df.select(*cohort, "age_days", "approved_payments", "disputes_opened", "cumulative_disputes", rate,
                     "cumulative_net_loss")

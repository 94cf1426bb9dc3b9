"""Currency checks and conversion into GBP."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.measures import count_if, money_sum
from payscope.functions.rules import expected_currency as currency_for
from payscope.functions.rules import flag

CONVERTED = ["amount", "processing_fee", "approved_amount", "gross_processing_revenue",
             "modelled_fraud_loss", "modelled_nonfraud_dispute_loss", "disputed_amount",
             "dispute_fee"]


def expected_currency(e: DataFrame) -> DataFrame:
    """Currency implied by the merchant's country and whether the stored one matches exactly."""
    exp = currency_for(F.col("merchant_country"))
    return e.select("payment_id", "merchant_country", "currency",
                    exp.alias("expected_currency"),
                    flag(F.col("currency") == exp).alias("currency_matches"))


def convert_currency(e: DataFrame, rates: DataFrame, columns: list[str] = CONVERTED) -> DataFrame:
    """Money columns of enriched payments times the currency's GBP rate, rounded to cents.

    The rate table holds one row per currency (a handful of rows), so it is
    broadcast; a payment without a matching rate gets nulls.
    """
    r = rates.select(F.col("currency_code").alias("currency"), "gbp_conversion_rate")
    df = e.join(F.broadcast(r), "currency", "left")
    rate = F.col("gbp_conversion_rate")
    converted = [F.round(F.col(c) * rate, 2).cast("decimal(25,2)").alias(f"{c}_gbp")
                 for c in columns]
    return df.select("payment_id", "currency", "gbp_conversion_rate", *converted)


def gbp_combined_performance(converted: DataFrame) -> DataFrame:
    """Whole-book volume, revenue, losses and net revenue in GBP, plus unconverted attempts."""
    known = F.col("gbp_conversion_rate").isNotNull()
    losses = F.col("modelled_fraud_loss_gbp") + F.col("modelled_nonfraud_dispute_loss_gbp")
    df = converted.agg(
        money_sum(F.when(known, F.col("approved_amount_gbp"))).alias("approved_volume_gbp"),
        money_sum(F.when(known, F.col("gross_processing_revenue_gbp")))
        .alias("gross_processing_revenue_gbp"),
        money_sum(F.when(known, losses)).alias("total_losses_gbp"),
        count_if(~known).alias("unconverted_attempts"))
    net = (F.col("gross_processing_revenue_gbp") - F.col("total_losses_gbp")).cast("decimal(25,2)")
    return df.select("approved_volume_gbp", "gross_processing_revenue_gbp", "total_losses_gbp",
                     net.alias("net_revenue_gbp"), "unconverted_attempts")


QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75, "p95": 0.95, "p99": 0.99}


def approx_amount_quartiles(e: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and tail percentiles of approved amounts per currency.

    One ``percentile_approx`` sketch per currency, merged across tasks; rank
    error is at most ``n / accuracy``.
    """
    approved = e.filter(F.col("approved_flag") == 1)
    df = approved.groupBy("currency").agg(
        F.count(F.lit(1)).alias("approved_rows"),
        F.percentile_approx("amount", list(QUANTILES.values()), accuracy).alias("_q"))
    return df.select("currency", "approved_rows",
                     *[F.col("_q")[i].cast("decimal(15,2)").alias(name)
                       for i, name in enumerate(QUANTILES)])

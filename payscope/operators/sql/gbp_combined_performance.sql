-- Whole-book money in GBP after conversion.
SELECT CAST(sum(v) AS DECIMAL(25,2)) AS approved_volume_gbp, CAST(sum(g) AS DECIMAL(25,2)) AS gross_processing_revenue_gbp,
    CAST(sum(l) AS DECIMAL(25,2)) AS total_losses_gbp, CAST(sum(g) - sum(l) AS DECIMAL(25,2)) AS net_revenue_gbp,
    CAST(count(*) FILTER (WHERE rate IS NULL) AS BIGINT) AS unconverted_attempts
FROM (
    SELECT r.gbp_conversion_rate AS rate,
        round(e.approved_amount * r.gbp_conversion_rate, 2) AS v,
        round(e.gross_processing_revenue * r.gbp_conversion_rate, 2) AS g,
        round(e.modelled_fraud_loss * r.gbp_conversion_rate, 2)
            + round(e.modelled_nonfraud_dispute_loss * r.gbp_conversion_rate, 2) AS l
    FROM enriched_payments e LEFT JOIN currency_rates r ON e.currency = r.currency_code
)

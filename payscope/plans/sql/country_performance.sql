-- Attempts, approvals, volume, revenue, losses and net revenue per merchant country and currency.
SELECT merchant_country, currency,
    CAST(count(*) AS BIGINT) AS total_attempts, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST(sum(declined_flag) AS BIGINT) AS declined_payments,
    CAST((20000 * CAST(sum(approved_flag) AS HUGEINT) + count(*)) // (2 * NULLIF(count(*), 0)) AS DOUBLE) / 100 AS approval_rate_pct,
    CAST(sum(approved_amount) AS DECIMAL(25,2)) AS approved_volume,
    CAST(sum(gross_processing_revenue) AS DECIMAL(25,2)) AS gross_processing_revenue,
    CAST(sum(modelled_fraud_loss) + sum(modelled_nonfraud_dispute_loss) AS DECIMAL(25,2)) AS total_losses,
    CAST(sum(gross_processing_revenue) - sum(modelled_fraud_loss) - sum(modelled_nonfraud_dispute_loss)
         AS DECIMAL(25,2)) AS net_revenue
FROM enriched_payments GROUP BY merchant_country, currency

-- Dispute rate and net dispute losses per industry and currency, fraud disputes included.
SELECT industry, currency, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST(sum(has_dispute) AS BIGINT) AS disputed_payments,
    CAST((20000 * CAST(sum(has_dispute) AS HUGEINT) + sum(approved_flag)) // (2 * NULLIF(sum(approved_flag), 0)) AS DOUBLE) / 100 AS dispute_rate_pct,
    CAST(sum(coalesce(net_dispute_loss, 0)) AS DECIMAL(25,2)) AS net_dispute_losses
FROM enriched_payments GROUP BY industry, currency

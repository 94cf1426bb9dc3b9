-- Months that are worse than all earlier months of the same merchant and currency by three deviations.
SELECT * FROM (
WITH months AS (
    SELECT merchant_id, currency, transaction_month, count(*) AS n,
        100.0 * sum(approved_flag) / count(*) AS approval, CAST(sum(modelled_fraud_loss) AS DOUBLE) AS fraud,
        CAST(sum(gross_processing_revenue) - sum(modelled_fraud_loss) - sum(modelled_nonfraud_dispute_loss) AS DOUBLE) AS net
    FROM enriched_payments GROUP BY ALL
), measures AS (
    SELECT merchant_id, currency, transaction_month, n, 'approval_rate_pct' AS measure, -1 AS bad, CAST(approval AS DOUBLE) AS value FROM months
    UNION ALL SELECT merchant_id, currency, transaction_month, n, 'fraud_losses', 1, fraud FROM months
    UNION ALL SELECT merchant_id, currency, transaction_month, n, 'net_revenue', -1, net FROM months
)
SELECT merchant_id, currency, transaction_month, measure, value, baseline, spread
FROM (
    SELECT a.merchant_id, a.currency, a.transaction_month, a.measure, a.bad, a.value,
        avg(b.value) AS baseline, stddev_samp(b.value) AS spread
    FROM (SELECT * FROM measures WHERE n >= 10) a
    JOIN measures b ON a.merchant_id = b.merchant_id AND a.currency = b.currency AND a.measure = b.measure
        AND b.transaction_month < a.transaction_month
    GROUP BY ALL HAVING count(*) >= 3 AND sum(b.n) >= 30)
WHERE (value - baseline) * bad > 3 * spread AND (value - baseline) * bad > 0.005
)

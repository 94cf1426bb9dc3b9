-- Counts and rates over all currencies; money for GBP.
SELECT CAST(n AS BIGINT) AS total_attempts, CAST(ok AS BIGINT) AS approved_payments,
    CAST((20000 * CAST(ok AS HUGEINT) + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS approval_rate_pct,
    CAST((20000 * CAST(fr AS HUGEINT) + ok) // (2 * NULLIF(ok, 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
    CAST((20000 * CAST(dis AS HUGEINT) + ok) // (2 * NULLIF(ok, 0)) AS DOUBLE) / 100 AS dispute_rate_pct,
    'GBP' AS currency, CAST(vol AS DECIMAL(25,2)) AS approved_volume,
    CAST(rev AS DECIMAL(25,2)) AS gross_processing_revenue, CAST(loss AS DECIMAL(25,2)) AS total_losses,
    CAST(rev - loss AS DECIMAL(25,2)) AS net_revenue,
    CAST(loss AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS loss_to_revenue_ratio
FROM (
    SELECT count(*) AS n, sum(approved_flag) AS ok,
        count(*) FILTER (WHERE confirmed_fraud = 1) AS fr, sum(has_dispute) AS dis,
        sum(approved_amount) FILTER (WHERE currency = 'GBP') AS vol,
        sum(gross_processing_revenue) FILTER (WHERE currency = 'GBP') AS rev,
        sum(modelled_fraud_loss + modelled_nonfraud_dispute_loss) FILTER (WHERE currency = 'GBP') AS loss
    FROM enriched_payments
)

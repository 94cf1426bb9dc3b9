-- Per currency: core measures, total losses and net revenue. Rates are exact
-- hundredths of a percent, halves away from zero.
SELECT currency,
    CAST(n AS BIGINT) AS total_attempts, CAST(ok AS BIGINT) AS approved_payments,
    CAST(dec AS BIGINT) AS declined_payments,
    CAST((20000 * CAST(ok AS HUGEINT) + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS approval_rate_pct,
    CAST(vol AS DECIMAL(25,2)) AS approved_volume, CAST(fr AS BIGINT) AS fraud_payments,
    CAST((20000 * CAST(fr AS HUGEINT) + ok) // (2 * NULLIF(ok, 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
    CAST(dis AS BIGINT) AS disputed_payments,
    CAST((20000 * CAST(dis AS HUGEINT) + ok) // (2 * NULLIF(ok, 0)) AS DOUBLE) / 100 AS dispute_rate_pct,
    CAST(rev AS DECIMAL(25,2)) AS gross_processing_revenue,
    CAST(fl + nfl AS DECIMAL(25,2)) AS total_losses,
    CAST(rev - fl - nfl AS DECIMAL(25,2)) AS net_revenue
FROM core_by_currency
ORDER BY currency

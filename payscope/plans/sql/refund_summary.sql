-- Approved payments and volume per currency and refund status, with each status's volume share.
SELECT currency, refund_status, approved_payments, approved_volume,
    CAST(sign(CAST(approved_volume * 100 AS HUGEINT)) * sign(CAST(cv * 100 AS HUGEINT))
         * ((200 * abs(CAST(approved_volume * 100 AS HUGEINT) * 100) + abs(CAST(cv * 100 AS HUGEINT)))
            // (2 * NULLIF(abs(CAST(cv * 100 AS HUGEINT)), 0))) AS DOUBLE) / 100 AS volume_share_pct
FROM (
    SELECT currency, refund_status, approved_payments, approved_volume,
        sum(approved_volume) OVER (PARTITION BY currency) AS cv
    FROM (
        SELECT currency, refund_status, CAST(count(*) AS BIGINT) AS approved_payments,
            CAST(sum(amount) AS DECIMAL(25,2)) AS approved_volume
        FROM enriched_payments WHERE approved_flag = 1 GROUP BY currency, refund_status
    )
) ORDER BY currency, refund_status

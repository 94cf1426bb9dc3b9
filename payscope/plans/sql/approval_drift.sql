-- The twenty merchant-currency pairs whose approval rate fell most from months 1-9 to 10-12.
SELECT merchant_id, merchant_name, industry, currency,
    CAST(n1 AS BIGINT) AS jan_to_sep_attempts,
    CAST((20000 * CAST(a1 AS HUGEINT) + n1) // (2 * NULLIF(n1, 0)) AS DOUBLE) / 100 AS jan_to_sep_approval_rate_pct,
    CAST(n2 AS BIGINT) AS oct_to_dec_attempts,
    CAST((20000 * CAST(a2 AS HUGEINT) + n2) // (2 * NULLIF(n2, 0)) AS DOUBLE) / 100 AS oct_to_dec_approval_rate_pct,
    CAST(sign(CAST(a2 AS HUGEINT) * n1 - CAST(a1 AS HUGEINT) * n2)
         * ((20000 * abs(CAST(a2 AS HUGEINT) * n1 - CAST(a1 AS HUGEINT) * n2) + CAST(n1 AS HUGEINT) * n2)
            // (2 * CAST(n1 AS HUGEINT) * n2)) AS DOUBLE) / 100 AS approval_rate_change_pct_points
FROM (
    SELECT merchant_id, merchant_name, industry, currency,
        count(*) FILTER (WHERE month(transaction_timestamp) < 10) AS n1,
        count(*) FILTER (WHERE month(transaction_timestamp) < 10 AND approved_flag = 1) AS a1,
        count(*) FILTER (WHERE month(transaction_timestamp) >= 10) AS n2,
        count(*) FILTER (WHERE month(transaction_timestamp) >= 10 AND approved_flag = 1) AS a2
    FROM enriched_payments GROUP BY merchant_id, merchant_name, industry, currency
) WHERE n1 >= 30 AND n2 >= 10
ORDER BY approval_rate_change_pct_points, merchant_id, currency
LIMIT 20

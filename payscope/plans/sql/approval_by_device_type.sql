-- Approval rate per device type.
SELECT device_type, CAST(count(*) AS BIGINT) AS total_attempts,
    CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST((20000 * CAST(sum(approved_flag) AS HUGEINT) + count(*)) // (2 * NULLIF(count(*), 0)) AS DOUBLE) / 100 AS approval_rate_pct
FROM enriched_payments GROUP BY device_type ORDER BY device_type

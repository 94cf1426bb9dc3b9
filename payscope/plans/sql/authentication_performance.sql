-- Approval, mean risk score and fraud by authentication use and result.
SELECT CASE WHEN authentication_used = 1 THEN 'Authentication Used' ELSE 'Authentication Not Used' END
        AS authentication_status,
    authentication_result,
    CAST(count(*) AS BIGINT) AS total_attempts, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST((20000 * CAST(sum(approved_flag) AS HUGEINT) + count(*)) // (2 * NULLIF(count(*), 0)) AS DOUBLE) / 100 AS approval_rate_pct,
    CAST(sign(sum(risk_score)) * ((200 * abs(CAST(sum(risk_score) AS HUGEINT)) + count(risk_score)) // (2 * NULLIF(count(risk_score), 0))) AS DOUBLE) / 100 AS average_risk_score,
    CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS BIGINT) AS fraud_payments,
    CAST((20000 * CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS HUGEINT) + sum(approved_flag)) // (2 * NULLIF(sum(approved_flag), 0)) AS DOUBLE) / 100 AS fraud_rate_pct
FROM enriched_payments GROUP BY authentication_used, authentication_result
ORDER BY authentication_used DESC, authentication_result

-- Approval, mean risk score, fraud and disputes per value of country_mismatch_flag.
SELECT CASE WHEN country_mismatch_flag = 1 THEN 'Country Mismatch' ELSE 'Countries Match' END AS country_match_status,
    CAST(count(*) AS BIGINT) AS total_attempts, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST((20000 * CAST(sum(approved_flag) AS HUGEINT) + count(*)) // (2 * NULLIF(count(*), 0)) AS DOUBLE) / 100 AS approval_rate_pct,
    CAST(sign(sum(risk_score)) * ((200 * abs(CAST(sum(risk_score) AS HUGEINT)) + count(risk_score)) // (2 * NULLIF(count(risk_score), 0))) AS DOUBLE) / 100 AS average_risk_score,
    CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS BIGINT) AS fraud_payments,
    CAST((20000 * CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS HUGEINT) + sum(approved_flag)) // (2 * NULLIF(sum(approved_flag), 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
    CAST(sum(has_dispute) AS BIGINT) AS disputed_payments,
    CAST((20000 * CAST(sum(has_dispute) AS HUGEINT) + sum(approved_flag)) // (2 * NULLIF(sum(approved_flag), 0)) AS DOUBLE) / 100 AS dispute_rate_pct
FROM enriched_payments GROUP BY country_mismatch_flag ORDER BY country_mismatch_flag DESC

-- Monthly attempts, approvals, fraud, fraud rate and mean risk score over all currencies.
SELECT transaction_month,
    CAST(count(*) AS BIGINT) AS total_attempts, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS BIGINT) AS fraud_payments,
    CAST((20000 * CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS HUGEINT) + sum(approved_flag)) // (2 * NULLIF(sum(approved_flag), 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
    CAST(sign(sum(risk_score)) * ((200 * abs(CAST(sum(risk_score) AS HUGEINT)) + count(risk_score)) // (2 * NULLIF(count(risk_score), 0))) AS DOUBLE) / 100 AS average_risk_score
FROM enriched_payments GROUP BY transaction_month ORDER BY transaction_month

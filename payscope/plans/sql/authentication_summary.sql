-- Summary per authentication_result.
SELECT authentication_result,
    CAST(count(*) AS BIGINT) AS attempts,
    CAST(sum(approved_flag) AS BIGINT) AS approved,
    CAST(sum(confirmed_fraud) AS BIGINT) AS fraud,
    avg(CAST(risk_score AS DOUBLE)) AS average_risk_score,
    CAST(sum(approved_flag) AS DOUBLE) / NULLIF(count(*), 0) AS approval_rate,
    CAST(sum(confirmed_fraud) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS fraud_rate
FROM analysis GROUP BY authentication_result

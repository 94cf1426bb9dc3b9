-- One row over the whole analysis table.
SELECT CAST(count(*) AS BIGINT) AS payment_attempts, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST(sum(declined_flag) AS BIGINT) AS declined_payments,
    CAST(sum(approved_amount) AS DECIMAL(25,2)) AS approved_volume,
    CAST(sum(approved_flag) AS DOUBLE) / NULLIF(count(*), 0) AS approval_rate,
    CAST(sum(confirmed_fraud) AS BIGINT) AS confirmed_fraud_cases,
    CAST(sum(confirmed_fraud) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS fraud_rate,
    CAST(sum(has_dispute) AS BIGINT) AS disputes,
    CAST(sum(has_dispute) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS dispute_rate,
    CAST(sum(gross_processing_revenue) AS DECIMAL(25,2)) AS gross_processing_revenue
FROM analysis

-- Summary per customer_segment.
SELECT customer_segment,
    CAST(count(*) AS BIGINT) AS attempts,
    CAST(sum(approved_flag) AS BIGINT) AS approved,
    CAST(sum(confirmed_fraud) AS BIGINT) AS fraud,
    CAST(sum(has_dispute) AS BIGINT) AS disputes,
    CAST(sum(approved_flag) AS DOUBLE) / NULLIF(count(*), 0) AS approval_rate,
    CAST(sum(confirmed_fraud) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS fraud_rate,
    CAST(sum(has_dispute) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS dispute_rate
FROM analysis GROUP BY customer_segment

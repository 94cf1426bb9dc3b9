-- One merchant's approvals, authentication failures and fraud around 2025-10-01.
SELECT period, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(approved_flag) AS BIGINT) AS approved,
    CAST(count(*) FILTER (WHERE authentication_result = 'Failed') AS BIGINT) AS authentication_failures,
    CAST(sum(confirmed_fraud) AS BIGINT) AS confirmed_fraud,
    CAST(sum(approved_flag) AS DOUBLE) / NULLIF(count(*), 0) AS approval_rate,
    CAST(count(*) FILTER (WHERE authentication_result = 'Failed') AS DOUBLE) / NULLIF(count(*), 0)
        AS authentication_failure_rate,
    CAST(sum(confirmed_fraud) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS fraud_rate
FROM (SELECT *, CASE WHEN transaction_timestamp < TIMESTAMP '2025-10-01 00:00:00' THEN 'Jan-Sep'
                     ELSE 'Oct-Dec' END AS period
      FROM analysis WHERE merchant_id = 'M00000000')
GROUP BY period

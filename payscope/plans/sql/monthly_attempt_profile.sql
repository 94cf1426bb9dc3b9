-- Raw attempts per month.
SELECT strftime(transaction_timestamp, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS attempts,
    CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
    avg(CASE WHEN authorisation_status = 'Approved' THEN 1.0 ELSE 0.0 END) AS approval_rate,
    avg(CAST(confirmed_fraud AS DOUBLE)) AS fraud_rate
FROM payments GROUP BY 1

-- First and last timestamp and attempts outside 2025.
SELECT min(transaction_timestamp) AS first_timestamp, max(transaction_timestamp) AS last_timestamp,
    CAST(count(*) FILTER (WHERE NOT coalesce(transaction_timestamp BETWEEN TIMESTAMP '2025-01-01 00:00:00'
        AND TIMESTAMP '2025-12-31 23:59:59', false)) AS BIGINT) AS outside_rows
FROM payments

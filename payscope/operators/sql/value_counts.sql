-- Frequency of each stored value with its share of the table's rows, to three places.
SELECT table_name, column_name, value, CAST(n AS BIGINT) AS row_count,
    CAST((2000 * CAST(n AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 1000 AS share
FROM (
    SELECT 'payments' AS table_name, 'authorisation_status' AS column_name, CAST(authorisation_status AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM payments) AS total FROM payments GROUP BY authorisation_status
    UNION ALL SELECT 'payments' AS table_name, 'authentication_result' AS column_name, CAST(authentication_result AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM payments) AS total FROM payments GROUP BY authentication_result
    UNION ALL SELECT 'payments' AS table_name, 'confirmed_fraud' AS column_name, CAST(confirmed_fraud AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM payments) AS total FROM payments GROUP BY confirmed_fraud
    UNION ALL SELECT 'payments' AS table_name, 'refund_status' AS column_name, CAST(refund_status AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM payments) AS total FROM payments GROUP BY refund_status
    UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS column_name, CAST(payment_method AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM payments) AS total FROM payments GROUP BY payment_method
    UNION ALL SELECT 'payments' AS table_name, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM payments) AS total FROM payments GROUP BY currency
    UNION ALL SELECT 'disputes' AS table_name, 'dispute_status' AS column_name, CAST(dispute_status AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM disputes) AS total FROM disputes GROUP BY dispute_status
    UNION ALL SELECT 'disputes' AS table_name, 'dispute_reason' AS column_name, CAST(dispute_reason AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM disputes) AS total FROM disputes GROUP BY dispute_reason
    UNION ALL SELECT 'customers' AS table_name, 'customer_segment' AS column_name, CAST(customer_segment AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM customers) AS total FROM customers GROUP BY customer_segment
    UNION ALL SELECT 'customers' AS table_name, 'historical_chargebacks' AS column_name, CAST(historical_chargebacks AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM customers) AS total FROM customers GROUP BY historical_chargebacks
    UNION ALL SELECT 'merchants' AS table_name, 'industry' AS column_name, CAST(industry AS VARCHAR) AS value, count(*) AS n, (SELECT count(*) FROM merchants) AS total FROM merchants GROUP BY industry
) ORDER BY row_count DESC

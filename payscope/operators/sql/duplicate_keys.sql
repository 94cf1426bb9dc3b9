-- Repeated identifiers per key.
SELECT 'merchants' AS table_name, 'merchant_id' AS key_column, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT merchant_id, count(*) AS n FROM merchants GROUP BY merchant_id)
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_column, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT customer_id, count(*) AS n FROM customers GROUP BY customer_id)
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS key_column, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT payment_id, count(*) AS n FROM payments GROUP BY payment_id)
UNION ALL
SELECT 'disputes' AS table_name, 'dispute_id' AS key_column, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT dispute_id, count(*) AS n FROM disputes GROUP BY dispute_id)
UNION ALL
SELECT 'disputes' AS table_name, 'payment_id' AS key_column, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT payment_id, count(*) AS n FROM disputes GROUP BY payment_id)

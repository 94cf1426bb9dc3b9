-- Rows of every raw table and of each loaded table.
SELECT 'raw' AS layer, 'merchants' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM merchants
UNION ALL
SELECT 'raw' AS layer, 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'raw' AS layer, 'payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payments
UNION ALL
SELECT 'raw' AS layer, 'disputes' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM disputes
UNION ALL
SELECT 'raw' AS layer, 'dispute_updates' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dispute_updates
UNION ALL
SELECT 'raw' AS layer, 'payment_files' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payment_files
UNION ALL
SELECT 'raw' AS layer, 'currency_rates' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM currency_rates
UNION ALL
SELECT 'loaded', 'merchants', CAST(count(*) AS BIGINT) FROM loaded_merchants
UNION ALL
SELECT 'loaded', 'customers', CAST(count(*) AS BIGINT) FROM loaded_customers
UNION ALL
SELECT 'loaded', 'payments', CAST(count(*) AS BIGINT) FROM loaded_payments
UNION ALL
SELECT 'loaded', 'disputes', CAST(count(*) AS BIGINT) FROM loaded_disputes

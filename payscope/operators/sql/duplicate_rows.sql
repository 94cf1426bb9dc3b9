-- Rows beyond the first of each identical row.
SELECT 'merchants' AS table_name, CAST((SELECT count(*) FROM merchants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)) AS BIGINT) AS extra_rows
UNION ALL
SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS extra_rows
UNION ALL
SELECT 'payments' AS table_name, CAST((SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS extra_rows
UNION ALL
SELECT 'disputes' AS table_name, CAST((SELECT count(*) FROM disputes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM disputes)) AS BIGINT) AS extra_rows
UNION ALL
SELECT 'dispute_updates' AS table_name, CAST((SELECT count(*) FROM dispute_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispute_updates)) AS BIGINT) AS extra_rows
UNION ALL
SELECT 'payment_files' AS table_name, CAST((SELECT count(*) FROM payment_files) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_files)) AS BIGINT) AS extra_rows
UNION ALL
SELECT 'currency_rates' AS table_name, CAST((SELECT count(*) FROM currency_rates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM currency_rates)) AS BIGINT) AS extra_rows

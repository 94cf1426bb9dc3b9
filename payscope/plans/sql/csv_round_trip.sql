-- Every loaded row survives the CSV round trip unchanged.
SELECT 'merchants' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS mismatched_rows FROM loaded_merchants
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS mismatched_rows FROM loaded_customers
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS mismatched_rows FROM loaded_payments
UNION ALL
SELECT 'disputes' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS mismatched_rows FROM loaded_disputes

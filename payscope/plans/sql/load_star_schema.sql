-- Kept and rejected rows per table under the load rules.
SELECT 'merchants' AS table_name, CAST((SELECT count(*) FROM loaded_merchants) AS BIGINT) AS kept_rows,
    CAST((SELECT count(*) FROM merchants) - (SELECT count(*) FROM loaded_merchants) AS BIGINT) AS rejected_rows
UNION ALL SELECT 'customers', CAST((SELECT count(*) FROM loaded_customers) AS BIGINT),
    CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM loaded_customers) AS BIGINT)
UNION ALL SELECT 'payments', CAST((SELECT count(*) FROM loaded_payments) AS BIGINT),
    CAST((SELECT count(*) FROM payments) - (SELECT count(*) FROM loaded_payments) AS BIGINT)
UNION ALL SELECT 'disputes', CAST((SELECT count(*) FROM loaded_disputes) AS BIGINT),
    CAST((SELECT count(*) FROM disputes) - (SELECT count(*) FROM loaded_disputes) AS BIGINT)

-- Customer dimension rules; nulls fail.
SELECT 'no_nulls' AS rule, CAST(count(*) FILTER (WHERE NOT (customer_id IS NOT NULL AND customer_country IS NOT NULL AND account_created_at IS NOT NULL AND customer_segment IS NOT NULL AND historical_orders IS NOT NULL AND historical_chargebacks IS NOT NULL AND email_age_days IS NOT NULL AND usual_device_id IS NOT NULL AND lifetime_value IS NOT NULL)) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'unique_customer_id', CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) FROM customers
UNION ALL SELECT 'lifetime_value_not_negative' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(lifetime_value >= 0, false)) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'created_by_2025_end' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(account_created_at <= DATE '2025-12-31', false)) AS BIGINT) AS violations FROM customers

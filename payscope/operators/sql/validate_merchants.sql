-- Merchant dimension rules; nulls fail.
SELECT 'no_nulls' AS rule, CAST(count(*) FILTER (WHERE NOT (merchant_id IS NOT NULL AND merchant_name IS NOT NULL AND industry IS NOT NULL AND merchant_country IS NOT NULL AND onboarding_date IS NOT NULL AND merchant_size IS NOT NULL AND risk_category IS NOT NULL AND platform_type IS NOT NULL AND reserve_rate IS NOT NULL AND expected_monthly_volume IS NOT NULL)) AS BIGINT) AS violations FROM merchants
UNION ALL SELECT 'unique_merchant_id', CAST(count(*) - count(DISTINCT merchant_id) AS BIGINT) FROM merchants
UNION ALL SELECT 'reserve_rate_0_to_1' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(reserve_rate BETWEEN 0 AND 1, false)) AS BIGINT) AS violations FROM merchants
UNION ALL SELECT 'volume_positive' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(expected_monthly_volume > 0, false)) AS BIGINT) AS violations FROM merchants
UNION ALL SELECT 'onboarded_before_2025' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(onboarding_date < DATE '2025-01-01', false)) AS BIGINT) AS violations FROM merchants

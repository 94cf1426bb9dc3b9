-- Keys, uniqueness, foreign keys, required values and string widths.
SELECT 'merchants' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) - count(DISTINCT merchant_id) AS BIGINT) AS violations FROM merchants
UNION ALL
SELECT 'merchants', 'not_null', CAST(count(*) FILTER (WHERE NOT (merchant_id IS NOT NULL AND merchant_name IS NOT NULL AND industry IS NOT NULL AND merchant_country IS NOT NULL AND onboarding_date IS NOT NULL AND merchant_size IS NOT NULL AND risk_category IS NOT NULL AND platform_type IS NOT NULL AND reserve_rate IS NOT NULL AND expected_monthly_volume IS NOT NULL)) AS BIGINT) FROM merchants
UNION ALL
SELECT 'merchants', 'max_length', CAST(count(*) FILTER (WHERE NOT (coalesce(length(merchant_id) <= 10, true) AND coalesce(length(merchant_name) <= 100, true) AND coalesce(length(industry) <= 50, true) AND coalesce(length(merchant_country) <= 2, true) AND coalesce(length(merchant_size) <= 20, true) AND coalesce(length(risk_category) <= 20, true) AND coalesce(length(platform_type) <= 30, true))) AS BIGINT) FROM merchants
UNION ALL
SELECT 'customers' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers', 'not_null', CAST(count(*) FILTER (WHERE NOT (customer_id IS NOT NULL AND customer_country IS NOT NULL AND account_created_at IS NOT NULL AND customer_segment IS NOT NULL AND historical_orders IS NOT NULL AND historical_chargebacks IS NOT NULL AND email_age_days IS NOT NULL AND usual_device_id IS NOT NULL AND lifetime_value IS NOT NULL)) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'max_length', CAST(count(*) FILTER (WHERE NOT (coalesce(length(customer_id) <= 10, true) AND coalesce(length(customer_country) <= 2, true) AND coalesce(length(customer_segment) <= 20, true) AND coalesce(length(usual_device_id) <= 20, true))) AS BIGINT) FROM customers
UNION ALL
SELECT 'payments' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) - count(DISTINCT payment_id) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'payments', 'not_null', CAST(count(*) FILTER (WHERE NOT (payment_id IS NOT NULL AND transaction_timestamp IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND processing_fee IS NOT NULL AND payment_method IS NOT NULL AND card_type IS NOT NULL AND card_network IS NOT NULL AND issuer_country IS NOT NULL AND billing_country IS NOT NULL AND ip_country IS NOT NULL AND device_type IS NOT NULL AND device_id IS NOT NULL AND is_new_device IS NOT NULL AND is_new_customer IS NOT NULL AND is_cross_border IS NOT NULL AND country_mismatch_flag IS NOT NULL AND velocity_1h IS NOT NULL AND authentication_used IS NOT NULL AND authentication_result IS NOT NULL AND risk_score IS NOT NULL AND decision IS NOT NULL AND authorisation_status IS NOT NULL AND decline_reason IS NOT NULL AND confirmed_fraud IS NOT NULL AND refund_status IS NOT NULL)) AS BIGINT) FROM payments
UNION ALL
SELECT 'payments', 'max_length', CAST(count(*) FILTER (WHERE NOT (coalesce(length(payment_id) <= 12, true) AND coalesce(length(merchant_id) <= 10, true) AND coalesce(length(customer_id) <= 10, true) AND coalesce(length(currency) <= 3, true) AND coalesce(length(payment_method) <= 30, true) AND coalesce(length(card_type) <= 20, true) AND coalesce(length(card_network) <= 20, true) AND coalesce(length(issuer_country) <= 2, true) AND coalesce(length(billing_country) <= 2, true) AND coalesce(length(ip_country) <= 2, true) AND coalesce(length(device_type) <= 20, true) AND coalesce(length(device_id) <= 20, true) AND coalesce(length(authentication_result) <= 30, true) AND coalesce(length(decision) <= 20, true) AND coalesce(length(authorisation_status) <= 20, true) AND coalesce(length(decline_reason) <= 50, true) AND coalesce(length(refund_status) <= 30, true))) AS BIGINT) FROM payments
UNION ALL
SELECT 'disputes' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) - count(DISTINCT dispute_id) AS BIGINT) AS violations FROM disputes
UNION ALL
SELECT 'disputes', 'not_null', CAST(count(*) FILTER (WHERE NOT (dispute_id IS NOT NULL AND payment_id IS NOT NULL AND dispute_date IS NOT NULL AND dispute_reason IS NOT NULL AND disputed_amount IS NOT NULL AND dispute_fee IS NOT NULL AND dispute_status IS NOT NULL AND recovered_amount IS NOT NULL AND net_dispute_loss IS NOT NULL)) AS BIGINT) FROM disputes
UNION ALL
SELECT 'disputes', 'max_length', CAST(count(*) FILTER (WHERE NOT (coalesce(length(dispute_id) <= 10, true) AND coalesce(length(payment_id) <= 12, true) AND coalesce(length(dispute_reason) <= 50, true) AND coalesce(length(dispute_status) <= 20, true))) AS BIGINT) FROM disputes
UNION ALL
SELECT 'disputes', 'unique_payment', CAST(count(*) - count(DISTINCT payment_id) AS BIGINT) FROM disputes
UNION ALL
SELECT 'payments', 'fk_merchant', CAST(count(*) FILTER (WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)) AS BIGINT) FROM payments
UNION ALL
SELECT 'payments', 'fk_customer', CAST(count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS BIGINT) FROM payments
UNION ALL
SELECT 'disputes', 'fk_payment', CAST(count(*) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM payments)) AS BIGINT) FROM disputes

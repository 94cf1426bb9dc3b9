-- Nulls per column of every table.
SELECT 'merchants' AS table_name, 'merchant_id' AS column_name, CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_name' AS column_name, CAST(count(*) FILTER (WHERE merchant_name IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'industry' AS column_name, CAST(count(*) FILTER (WHERE industry IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_country' AS column_name, CAST(count(*) FILTER (WHERE merchant_country IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'onboarding_date' AS column_name, CAST(count(*) FILTER (WHERE onboarding_date IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_size' AS column_name, CAST(count(*) FILTER (WHERE merchant_size IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'risk_category' AS column_name, CAST(count(*) FILTER (WHERE risk_category IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'platform_type' AS column_name, CAST(count(*) FILTER (WHERE platform_type IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'reserve_rate' AS column_name, CAST(count(*) FILTER (WHERE reserve_rate IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'expected_monthly_volume' AS column_name, CAST(count(*) FILTER (WHERE expected_monthly_volume IS NULL) AS BIGINT) AS null_count FROM merchants
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_country' AS column_name, CAST(count(*) FILTER (WHERE customer_country IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'account_created_at' AS column_name, CAST(count(*) FILTER (WHERE account_created_at IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_segment' AS column_name, CAST(count(*) FILTER (WHERE customer_segment IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'historical_orders' AS column_name, CAST(count(*) FILTER (WHERE historical_orders IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'historical_chargebacks' AS column_name, CAST(count(*) FILTER (WHERE historical_chargebacks IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email_age_days' AS column_name, CAST(count(*) FILTER (WHERE email_age_days IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'usual_device_id' AS column_name, CAST(count(*) FILTER (WHERE usual_device_id IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'lifetime_value' AS column_name, CAST(count(*) FILTER (WHERE lifetime_value IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'transaction_timestamp' AS column_name, CAST(count(*) FILTER (WHERE transaction_timestamp IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'merchant_id' AS column_name, CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'processing_fee' AS column_name, CAST(count(*) FILTER (WHERE processing_fee IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'card_type' AS column_name, CAST(count(*) FILTER (WHERE card_type IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'card_network' AS column_name, CAST(count(*) FILTER (WHERE card_network IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'issuer_country' AS column_name, CAST(count(*) FILTER (WHERE issuer_country IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'billing_country' AS column_name, CAST(count(*) FILTER (WHERE billing_country IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'ip_country' AS column_name, CAST(count(*) FILTER (WHERE ip_country IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'device_type' AS column_name, CAST(count(*) FILTER (WHERE device_type IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'device_id' AS column_name, CAST(count(*) FILTER (WHERE device_id IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'is_new_device' AS column_name, CAST(count(*) FILTER (WHERE is_new_device IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'is_new_customer' AS column_name, CAST(count(*) FILTER (WHERE is_new_customer IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'is_cross_border' AS column_name, CAST(count(*) FILTER (WHERE is_cross_border IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'country_mismatch_flag' AS column_name, CAST(count(*) FILTER (WHERE country_mismatch_flag IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'velocity_1h' AS column_name, CAST(count(*) FILTER (WHERE velocity_1h IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'authentication_used' AS column_name, CAST(count(*) FILTER (WHERE authentication_used IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'authentication_result' AS column_name, CAST(count(*) FILTER (WHERE authentication_result IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'risk_score' AS column_name, CAST(count(*) FILTER (WHERE risk_score IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'decision' AS column_name, CAST(count(*) FILTER (WHERE decision IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'authorisation_status' AS column_name, CAST(count(*) FILTER (WHERE authorisation_status IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'decline_reason' AS column_name, CAST(count(*) FILTER (WHERE decline_reason IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'confirmed_fraud' AS column_name, CAST(count(*) FILTER (WHERE confirmed_fraud IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'refund_status' AS column_name, CAST(count(*) FILTER (WHERE refund_status IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL
SELECT 'disputes' AS table_name, 'dispute_id' AS column_name, CAST(count(*) FILTER (WHERE dispute_id IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'dispute_date' AS column_name, CAST(count(*) FILTER (WHERE dispute_date IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'dispute_reason' AS column_name, CAST(count(*) FILTER (WHERE dispute_reason IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'disputed_amount' AS column_name, CAST(count(*) FILTER (WHERE disputed_amount IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'dispute_fee' AS column_name, CAST(count(*) FILTER (WHERE dispute_fee IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'dispute_status' AS column_name, CAST(count(*) FILTER (WHERE dispute_status IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'resolution_date' AS column_name, CAST(count(*) FILTER (WHERE resolution_date IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'recovered_amount' AS column_name, CAST(count(*) FILTER (WHERE recovered_amount IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'net_dispute_loss' AS column_name, CAST(count(*) FILTER (WHERE net_dispute_loss IS NULL) AS BIGINT) AS null_count FROM disputes
UNION ALL
SELECT 'dispute_updates' AS table_name, 'dispute_id' AS column_name, CAST(count(*) FILTER (WHERE dispute_id IS NULL) AS BIGINT) AS null_count FROM dispute_updates
UNION ALL
SELECT 'dispute_updates' AS table_name, 'dispute_status' AS column_name, CAST(count(*) FILTER (WHERE dispute_status IS NULL) AS BIGINT) AS null_count FROM dispute_updates
UNION ALL
SELECT 'dispute_updates' AS table_name, 'resolution_date' AS column_name, CAST(count(*) FILTER (WHERE resolution_date IS NULL) AS BIGINT) AS null_count FROM dispute_updates
UNION ALL
SELECT 'dispute_updates' AS table_name, 'recovered_amount' AS column_name, CAST(count(*) FILTER (WHERE recovered_amount IS NULL) AS BIGINT) AS null_count FROM dispute_updates
UNION ALL
SELECT 'dispute_updates' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count FROM dispute_updates
UNION ALL
SELECT 'payment_files' AS table_name, 'file_name' AS column_name, CAST(count(*) FILTER (WHERE file_name IS NULL) AS BIGINT) AS null_count FROM payment_files
UNION ALL
SELECT 'payment_files' AS table_name, 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS null_count FROM payment_files
UNION ALL
SELECT 'payment_files' AS table_name, 'line' AS column_name, CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_count FROM payment_files
UNION ALL
SELECT 'payment_files' AS table_name, 'received_at' AS column_name, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_count FROM payment_files
UNION ALL
SELECT 'currency_rates' AS table_name, 'currency_code' AS column_name, CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS null_count FROM currency_rates
UNION ALL
SELECT 'currency_rates' AS table_name, 'currency_name' AS column_name, CAST(count(*) FILTER (WHERE currency_name IS NULL) AS BIGINT) AS null_count FROM currency_rates
UNION ALL
SELECT 'currency_rates' AS table_name, 'gbp_conversion_rate' AS column_name, CAST(count(*) FILTER (WHERE gbp_conversion_rate IS NULL) AS BIGINT) AS null_count FROM currency_rates
UNION ALL
SELECT 'currency_rates' AS table_name, 'rate_year' AS column_name, CAST(count(*) FILTER (WHERE rate_year IS NULL) AS BIGINT) AS null_count FROM currency_rates
UNION ALL
SELECT 'currency_rates' AS table_name, 'rate_source' AS column_name, CAST(count(*) FILTER (WHERE rate_source IS NULL) AS BIGINT) AS null_count FROM currency_rates

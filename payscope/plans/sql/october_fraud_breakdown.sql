-- October fraud per dimension value and currency.
SELECT dimension, dimension_value, currency, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS BIGINT) AS fraud_payments,
    CAST((20000 * CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS HUGEINT) + sum(approved_flag)) // (2 * NULLIF(sum(approved_flag), 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
    CAST(sum(modelled_fraud_loss) AS DECIMAL(25,2)) AS fraud_losses
FROM (
    SELECT 'merchant_id' AS dimension, CAST(merchant_id AS VARCHAR) AS dimension_value, currency, approved_flag, confirmed_fraud, modelled_fraud_loss FROM enriched_payments WHERE transaction_month = '2025-10'
    UNION ALL SELECT 'merchant_country' AS dimension, CAST(merchant_country AS VARCHAR) AS dimension_value, currency, approved_flag, confirmed_fraud, modelled_fraud_loss FROM enriched_payments WHERE transaction_month = '2025-10'
    UNION ALL SELECT 'device_type' AS dimension, CAST(device_type AS VARCHAR) AS dimension_value, currency, approved_flag, confirmed_fraud, modelled_fraud_loss FROM enriched_payments WHERE transaction_month = '2025-10'
    UNION ALL SELECT 'payment_method' AS dimension, CAST(payment_method AS VARCHAR) AS dimension_value, currency, approved_flag, confirmed_fraud, modelled_fraud_loss FROM enriched_payments WHERE transaction_month = '2025-10'
) GROUP BY dimension, dimension_value, currency

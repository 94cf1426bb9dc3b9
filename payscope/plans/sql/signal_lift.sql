-- Fraud rate with each signal over the rate without it.
SELECT signal, w AS fraud_rate_with_pct, wo AS fraud_rate_without_pct, w / NULLIF(wo, 0) AS lift
FROM (
    SELECT 'is_new_device' AS signal,
        100.0 * count(*) FILTER (WHERE is_new_device = 1 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE is_new_device = 1), 0) AS w,
        100.0 * count(*) FILTER (WHERE is_new_device = 0 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE is_new_device = 0), 0) AS wo
    FROM enriched_payments
    UNION ALL SELECT 'is_new_customer' AS signal,
        100.0 * count(*) FILTER (WHERE is_new_customer = 1 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE is_new_customer = 1), 0) AS w,
        100.0 * count(*) FILTER (WHERE is_new_customer = 0 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE is_new_customer = 0), 0) AS wo
    FROM enriched_payments
    UNION ALL SELECT 'is_cross_border' AS signal,
        100.0 * count(*) FILTER (WHERE is_cross_border = 1 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE is_cross_border = 1), 0) AS w,
        100.0 * count(*) FILTER (WHERE is_cross_border = 0 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE is_cross_border = 0), 0) AS wo
    FROM enriched_payments
    UNION ALL SELECT 'country_mismatch_flag' AS signal,
        100.0 * count(*) FILTER (WHERE country_mismatch_flag = 1 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE country_mismatch_flag = 1), 0) AS w,
        100.0 * count(*) FILTER (WHERE country_mismatch_flag = 0 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE country_mismatch_flag = 0), 0) AS wo
    FROM enriched_payments
    UNION ALL SELECT 'authentication_used' AS signal,
        100.0 * count(*) FILTER (WHERE authentication_used = 1 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE authentication_used = 1), 0) AS w,
        100.0 * count(*) FILTER (WHERE authentication_used = 0 AND confirmed_fraud = 1) / NULLIF(sum(approved_flag) FILTER (WHERE authentication_used = 0), 0) AS wo
    FROM enriched_payments
)

-- Payment rows failing each validation rule; nulls fail.
SELECT * FROM (
WITH r AS (
    SELECT p.*, c.cid, c.latest_account FROM payments p
    LEFT JOIN (SELECT customer_id AS cid, max(account_created_at) AS latest_account FROM customers GROUP BY customer_id) c
        ON p.customer_id = c.cid
)
SELECT 'unique_payment_id' AS rule, CAST(count(*) - count(DISTINCT payment_id) AS BIGINT) AS violations FROM payments
UNION ALL
SELECT 'unique_row', CAST((SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT)
UNION ALL
SELECT 'no_nulls', CAST(count(*) FILTER (WHERE NOT (payment_id IS NOT NULL AND transaction_timestamp IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND processing_fee IS NOT NULL AND payment_method IS NOT NULL AND card_type IS NOT NULL AND card_network IS NOT NULL AND issuer_country IS NOT NULL AND billing_country IS NOT NULL AND ip_country IS NOT NULL AND device_type IS NOT NULL AND device_id IS NOT NULL AND is_new_device IS NOT NULL AND is_new_customer IS NOT NULL AND is_cross_border IS NOT NULL AND country_mismatch_flag IS NOT NULL AND velocity_1h IS NOT NULL AND authentication_used IS NOT NULL AND authentication_result IS NOT NULL AND risk_score IS NOT NULL AND decision IS NOT NULL AND authorisation_status IS NOT NULL AND decline_reason IS NOT NULL AND confirmed_fraud IS NOT NULL AND refund_status IS NOT NULL)) AS BIGINT) FROM payments
UNION ALL
SELECT 'in_2025' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(transaction_timestamp BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59', false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'amount_positive' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'fee_not_negative' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(processing_fee >= 0, false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'score_0_to_100' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 100, false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'velocity_at_least_1' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(velocity_1h >= 1, false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'fee_formula' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(abs(processing_fee - round(amount * 0.014 + 0.20, 2)) <= 0.01, false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'flags_binary' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(is_new_device IN (0, 1) AND is_new_customer IN (0, 1) AND is_cross_border IN (0, 1) AND country_mismatch_flag IN (0, 1) AND authentication_used IN (0, 1) AND confirmed_fraud IN (0, 1), false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'bank_transfer_no_card' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(payment_method <> 'Bank Transfer' OR (card_type = 'Not Applicable' AND card_network = 'Not Applicable'), false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'authentication_consistent' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce((authentication_used = 0) = (authentication_result = 'Not Attempted'), false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'approved_no_reason' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(authorisation_status <> 'Approved' OR decline_reason = 'Not Applicable', false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'declined_has_reason' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(authorisation_status <> 'Declined' OR decline_reason <> 'Not Applicable', false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'fraud_only_approved' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(confirmed_fraud <> 1 OR authorisation_status = 'Approved', false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'known_merchant' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(merchant_id IN (SELECT merchant_id FROM merchants), false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'known_customer' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(cid IS NOT NULL, false)) AS BIGINT) AS violations FROM r
UNION ALL
SELECT 'after_account' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(cid IS NULL OR NOT (latest_account > CAST(transaction_timestamp AS DATE)), false)) AS BIGINT) AS violations FROM r
)

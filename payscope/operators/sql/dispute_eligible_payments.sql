-- Distinct payment rows with an approval spelling, lower-cased without trimming.
SELECT payment_id, merchant_id, customer_id, transaction_timestamp, amount, currency,
    authorisation_status, confirmed_fraud, is_cross_border
FROM (SELECT DISTINCT * FROM payments)
WHERE lower(authorisation_status) IN ('approved', 'authorised', 'authorized')

-- Distinct values of the payment category columns.
SELECT 'currency' AS column_name, CAST(currency AS VARCHAR) AS value FROM payments
UNION
SELECT 'payment_method' AS column_name, CAST(payment_method AS VARCHAR) AS value FROM payments
UNION
SELECT 'card_type' AS column_name, CAST(card_type AS VARCHAR) AS value FROM payments
UNION
SELECT 'card_network' AS column_name, CAST(card_network AS VARCHAR) AS value FROM payments
UNION
SELECT 'device_type' AS column_name, CAST(device_type AS VARCHAR) AS value FROM payments
UNION
SELECT 'authentication_result' AS column_name, CAST(authentication_result AS VARCHAR) AS value FROM payments
UNION
SELECT 'decision' AS column_name, CAST(decision AS VARCHAR) AS value FROM payments
UNION
SELECT 'authorisation_status' AS column_name, CAST(authorisation_status AS VARCHAR) AS value FROM payments
UNION
SELECT 'decline_reason' AS column_name, CAST(decline_reason AS VARCHAR) AS value FROM payments
UNION
SELECT 'refund_status' AS column_name, CAST(refund_status AS VARCHAR) AS value FROM payments

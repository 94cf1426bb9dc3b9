-- Chargeback probability per loaded customer.
SELECT customer_id, CAST(LEAST(0.01 + 0.0005 * historical_orders, 0.08) AS DOUBLE) AS chargeback_propensity
FROM loaded_customers

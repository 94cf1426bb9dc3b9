-- Payments whose merchant or customer id is in no dimension row.
SELECT payment_id, merchant_id, customer_id, unknown_merchant, unknown_customer FROM (
    SELECT payment_id, merchant_id, customer_id,
        CAST(CASE WHEN merchant_id IN (SELECT merchant_id FROM merchants) THEN 0 ELSE 1 END AS INTEGER) AS unknown_merchant,
        CAST(CASE WHEN customer_id IN (SELECT customer_id FROM customers) THEN 0 ELSE 1 END AS INTEGER) AS unknown_customer
    FROM payments
) WHERE unknown_merchant = 1 OR unknown_customer = 1

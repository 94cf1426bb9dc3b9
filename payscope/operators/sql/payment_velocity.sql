-- Brute force: for each distinct triple, count the customer's triples in the hour up to it.
SELECT a.payment_id, a.customer_id, a.transaction_timestamp,
    CAST((SELECT count(*) FROM (SELECT DISTINCT payment_id, customer_id, transaction_timestamp FROM payments) b
          WHERE b.customer_id = a.customer_id
            AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 1 HOUR
            AND (b.transaction_timestamp < a.transaction_timestamp
                 OR (b.transaction_timestamp = a.transaction_timestamp AND b.payment_id <= a.payment_id)))
         AS INTEGER) AS velocity_1h
FROM (SELECT DISTINCT payment_id, customer_id, transaction_timestamp FROM payments) a

-- Payment and customer row pairs where the payment precedes the account's first midnight.
SELECT p.payment_id, p.customer_id, p.transaction_timestamp, c.account_created_at
FROM payments p JOIN customers c ON p.customer_id = c.customer_id
WHERE p.transaction_timestamp < CAST(c.account_created_at AS TIMESTAMP)

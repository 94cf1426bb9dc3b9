-- Gap-free ids in (dispute_date, payment_id) order.
SELECT dispute_id, printf('D%06d', row_number() OVER (ORDER BY dispute_date, payment_id)) AS new_dispute_id
FROM loaded_disputes

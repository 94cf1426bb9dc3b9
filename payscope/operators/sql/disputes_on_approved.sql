-- Disputes whose payment exists with status exactly Approved.
SELECT * FROM disputes
WHERE payment_id IN (SELECT payment_id FROM payments WHERE authorisation_status = 'Approved')

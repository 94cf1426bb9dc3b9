-- Loaded disputes settled by rule from their loaded payment.
SELECT d.dispute_id, d.payment_id, d.dispute_status, p.amount AS disputed_amount,
    CAST(15.00 AS DECIMAL(15,2)) AS dispute_fee,
    CAST(CASE WHEN d.dispute_status = 'Won' THEN p.amount ELSE 0 END AS DECIMAL(15,2)) AS recovered_amount,
    CAST(p.amount + 15.00 - CASE WHEN d.dispute_status = 'Won' THEN p.amount ELSE 0 END AS DECIMAL(15,2))
        AS net_dispute_loss
FROM loaded_disputes d JOIN loaded_payments p ON d.payment_id = p.payment_id

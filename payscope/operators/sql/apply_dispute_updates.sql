-- Disputes with their winning update applied.
SELECT d.dispute_id, d.payment_id, d.dispute_date, d.dispute_reason, d.disputed_amount, d.dispute_fee,
    CASE WHEN w.dispute_id IS NULL THEN d.dispute_status ELSE w.dispute_status END AS dispute_status,
    CASE WHEN w.dispute_id IS NULL THEN d.resolution_date ELSE w.resolution_date END AS resolution_date,
    CAST(CASE WHEN w.dispute_id IS NULL THEN d.recovered_amount ELSE w.recovered_amount END AS DECIMAL(15,2))
        AS recovered_amount,
    CAST(CASE WHEN w.dispute_id IS NULL THEN d.net_dispute_loss
              ELSE d.disputed_amount + d.dispute_fee - w.recovered_amount END AS DECIMAL(15,2)) AS net_dispute_loss
FROM (SELECT DISTINCT * FROM disputes) d
LEFT JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM dispute_updates)
    QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY updated_at DESC,
        CASE dispute_status WHEN 'Lost' THEN 3 WHEN 'Won' THEN 2 WHEN 'Pending' THEN 1 ELSE 0 END DESC,
        recovered_amount DESC, dispute_status DESC, resolution_date DESC NULLS LAST) = 1
) w ON d.dispute_id = w.dispute_id

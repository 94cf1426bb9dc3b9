-- Money of enriched payments in GBP, rounded to cents.
SELECT e.payment_id, e.currency, r.gbp_conversion_rate,
    CAST(round(e.amount * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS amount_gbp,
    CAST(round(e.processing_fee * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS processing_fee_gbp,
    CAST(round(e.approved_amount * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS approved_amount_gbp,
    CAST(round(e.gross_processing_revenue * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS gross_processing_revenue_gbp,
    CAST(round(e.modelled_fraud_loss * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS modelled_fraud_loss_gbp,
    CAST(round(e.modelled_nonfraud_dispute_loss * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS modelled_nonfraud_dispute_loss_gbp,
    CAST(round(e.disputed_amount * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS disputed_amount_gbp,
    CAST(round(e.dispute_fee * r.gbp_conversion_rate, 2) AS DECIMAL(25,2)) AS dispute_fee_gbp
FROM enriched_payments e LEFT JOIN currency_rates r ON e.currency = r.currency_code

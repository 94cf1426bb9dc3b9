-- Dictionary loss model per currency.
SELECT currency, CAST(rev AS DECIMAL(25,2)) AS gross_processing_revenue,
    CAST(f AS DECIMAL(25,2)) AS fraud_loss, CAST(nf AS DECIMAL(25,2)) AS nonfraud_dispute_loss,
    CAST(fee AS DECIMAL(25,2)) AS dispute_fee_loss,
    CAST(f + nf + fee AS DECIMAL(25,2)) AS total_modelled_losses,
    CAST(rev - (f + nf + fee) AS DECIMAL(25,2)) AS net_modelled_revenue
FROM (
    SELECT currency, sum(gross_processing_revenue) AS rev,
        sum(CASE WHEN confirmed_fraud = 1 THEN amount ELSE 0 END) AS f,
        sum(CASE WHEN dispute_status = 'Lost' AND confirmed_fraud = 0 THEN disputed_amount ELSE 0 END) AS nf,
        sum(CASE WHEN has_dispute = 1 THEN dispute_fee ELSE 0 END) AS fee
    FROM enriched_payments GROUP BY currency
) ORDER BY currency

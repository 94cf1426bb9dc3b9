-- Fee revenue, losses and summed row-level net revenue per currency, with their difference.
SELECT currency, CAST(g AS DECIMAL(25,2)) AS gross_revenue, CAST(l AS DECIMAL(25,2)) AS total_losses,
    CAST(r AS DECIMAL(25,2)) AS net_revenue, CAST(g - l - r AS DECIMAL(25,2)) AS reconciliation_difference
FROM (
    SELECT currency, sum(gross_processing_revenue) AS g,
        sum(modelled_fraud_loss + modelled_nonfraud_dispute_loss) AS l,
        sum(gross_processing_revenue - modelled_fraud_loss - modelled_nonfraud_dispute_loss) AS r
    FROM enriched_payments GROUP BY currency
) ORDER BY currency

-- Every merchant and currency with its first matching concern, or none.
SELECT merchant_id, merchant_name, industry, merchant_country, currency, total_attempts,
    approval_rate_pct, fraud_rate_pct, dispute_rate_pct, approved_volume,
    gross_processing_revenue, total_losses, net_revenue, volume_growth_pct,
    coalesce(investigation_reason, 'No Immediate Concern') AS investigation_reason
FROM flagged_merchants

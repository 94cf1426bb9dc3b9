-- Merchant ranking by currency, then net revenue descending.
SELECT merchant_id, merchant_name, industry, merchant_country, currency, total_attempts,
    approval_rate_pct, approved_volume, fraud_rate_pct, dispute_rate_pct,
    gross_processing_revenue, total_losses, net_revenue, volume_growth_pct
FROM merchant_perf ORDER BY currency, net_revenue DESC

-- Recomputed risk signals of loaded payments.
SELECT payment_id, account_age_days, new_customer, new_device, cross_border, country_mismatch,
    high_amount, risky_industry, seasonal_risk, chargeback_history, velocity_1h
FROM feature_rows

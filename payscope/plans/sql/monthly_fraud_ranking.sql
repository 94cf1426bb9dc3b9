-- Months by fraud rate.
SELECT transaction_month, confirmed_fraud, fraud_amount, fraud_rate FROM monthly_summary_rows

-- Fraud rate and modelled fraud losses per industry and currency.
SELECT industry, currency, CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
    CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS BIGINT) AS fraud_payments,
    CAST((20000 * CAST(count(*) FILTER (WHERE confirmed_fraud = 1) AS HUGEINT) + sum(approved_flag)) // (2 * NULLIF(sum(approved_flag), 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
    CAST(sum(modelled_fraud_loss) AS DECIMAL(25,2)) AS fraud_losses
FROM enriched_payments GROUP BY industry, currency

-- Rule dispute probability per amount_outliers row.
SELECT o.payment_id, o.merchant_id, o.amount,
    CAST(LEAST(GREATEST(0.006 + 0.35 * CASE WHEN f.fraud = 1 THEN 1 ELSE 0 END
        + 0.012 * CASE WHEN o.industry IN ('Travel', 'Ticketing') THEN 1 ELSE 0 END
        + 0.008 * CASE WHEN f.xb = 1 THEN 1 ELSE 0 END
        + 0.025 * CASE WHEN f.cb = 1 THEN 1 ELSE 0 END
        + 0.015 * CASE WHEN o.amount_outlier = 1 THEN 1 ELSE 0 END, 0), 0.80) AS DOUBLE) AS dispute_propensity
FROM (
    SELECT r.payment_id, r.merchant_id, r.amount, r.industry,
        CASE WHEN CAST(r.amount AS DOUBLE) > 3 * md.industry_median THEN 1 ELSE 0 END AS amount_outlier
    FROM (SELECT e.*, m.industry FROM (SELECT DISTINCT payment_id, merchant_id, amount FROM (SELECT DISTINCT * FROM payments)
        WHERE lower(authorisation_status) IN ('approved', 'authorised', 'authorized') AND amount IS NOT NULL) e
          LEFT JOIN loaded_merchants m ON e.merchant_id = m.merchant_id) r
    JOIN (SELECT industry, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS industry_median
          FROM (SELECT e.*, m.industry FROM (SELECT DISTINCT payment_id, merchant_id, amount FROM (SELECT DISTINCT * FROM payments)
        WHERE lower(authorisation_status) IN ('approved', 'authorised', 'authorized') AND amount IS NOT NULL) e
                LEFT JOIN loaded_merchants m ON e.merchant_id = m.merchant_id)
          GROUP BY industry) md ON r.industry IS NOT DISTINCT FROM md.industry
) o
LEFT JOIN (
    SELECT e.payment_id, e.merchant_id, e.amount, max(e.confirmed_fraud) AS fraud, max(e.is_cross_border) AS xb,
        max(CASE WHEN c.historical_chargebacks > 0 THEN 1 ELSE 0 END) AS cb
    FROM (SELECT DISTINCT * FROM payments) e
    LEFT JOIN loaded_customers c ON e.customer_id = c.customer_id
    WHERE lower(e.authorisation_status) IN ('approved', 'authorised', 'authorized')
    GROUP BY e.payment_id, e.merchant_id, e.amount
) f ON o.payment_id = f.payment_id AND o.merchant_id = f.merchant_id AND o.amount = f.amount

-- Amounts above three times the exact median of their industry (null industry its own group).
SELECT r.payment_id, r.merchant_id, r.amount, r.industry, md.industry_median,
    CASE WHEN CAST(r.amount AS DOUBLE) > 3 * md.industry_median THEN 1 ELSE 0 END AS amount_outlier
FROM (SELECT e.*, m.industry FROM (SELECT DISTINCT payment_id, merchant_id, amount FROM (SELECT DISTINCT * FROM payments)
        WHERE lower(authorisation_status) IN ('approved', 'authorised', 'authorized') AND amount IS NOT NULL) e
      LEFT JOIN loaded_merchants m ON e.merchant_id = m.merchant_id) r
JOIN (SELECT industry, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS industry_median
      FROM (SELECT e.*, m.industry FROM (SELECT DISTINCT payment_id, merchant_id, amount FROM (SELECT DISTINCT * FROM payments)
        WHERE lower(authorisation_status) IN ('approved', 'authorised', 'authorized') AND amount IS NOT NULL) e
            LEFT JOIN loaded_merchants m ON e.merchant_id = m.merchant_id)
      GROUP BY industry) md ON r.industry IS NOT DISTINCT FROM md.industry

-- Disputes of each month's payments by their age, and all up to that age.
SELECT a.transaction_month, a.currency, a.age_days, CAST(c.approved AS BIGINT) AS approved_payments,
    CAST(a.opened AS BIGINT) AS disputes_opened, CAST(sum(b.opened) AS BIGINT) AS cumulative_disputes,
    CAST((20000 * CAST(sum(b.opened) AS HUGEINT) + c.approved) // (2 * NULLIF(c.approved, 0)) AS DOUBLE) / 100
        AS cumulative_dispute_rate_pct,
    CAST(sum(b.loss) AS DECIMAL(25,2)) AS cumulative_net_loss
FROM (SELECT transaction_month, currency, CAST(dispute_date - transaction_date AS INTEGER) AS age_days, count(*) AS opened
      FROM enriched_payments WHERE dispute_id IS NOT NULL GROUP BY ALL) a
JOIN (SELECT transaction_month, currency, CAST(dispute_date - transaction_date AS INTEGER) AS age_days, count(*) AS opened,
          sum(net_dispute_loss) AS loss
      FROM enriched_payments WHERE dispute_id IS NOT NULL GROUP BY ALL) b
    ON a.transaction_month = b.transaction_month AND a.currency = b.currency AND b.age_days <= a.age_days
JOIN (SELECT transaction_month, currency, sum(approved_flag) AS approved FROM enriched_payments GROUP BY ALL) c
    ON a.transaction_month = c.transaction_month AND a.currency = c.currency
GROUP BY a.transaction_month, a.currency, a.age_days, c.approved, a.opened

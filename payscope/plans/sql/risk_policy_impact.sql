-- Every threshold against every payment's recomputed score.
SELECT currency, threshold, CAST(stopped_fraud AS BIGINT) AS stopped_fraud, CAST(stopped_good AS BIGINT) AS stopped_good,
    CAST((20000 * CAST(stopped_fraud AS HUGEINT) + fraud) // (2 * NULLIF(fraud, 0)) AS DOUBLE) / 100 AS fraud_stopped_pct,
    CAST((20000 * CAST(stopped_good AS HUGEINT) + good) // (2 * NULLIF(good, 0)) AS DOUBLE) / 100 AS good_stopped_pct,
    CAST((20000 * CAST(fraud + good - stopped_fraud - stopped_good AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100
        AS approval_rate_pct,
    CAST(avoided AS DECIMAL(25,2)) AS avoided_losses, CAST(lost AS DECIMAL(25,2)) AS lost_revenue,
    CAST(avoided - lost AS DECIMAL(25,2)) AS net_effect
FROM (
    SELECT e.currency, CAST(t.threshold AS INTEGER) AS threshold, count(*) AS n,
        count(*) FILTER (WHERE approved_flag = 1 AND confirmed_fraud = 1) AS fraud,
        count(*) FILTER (WHERE approved_flag = 1 AND confirmed_fraud <> 1) AS good,
        count(*) FILTER (WHERE approved_flag = 1 AND confirmed_fraud = 1 AND score >= threshold) AS stopped_fraud,
        count(*) FILTER (WHERE approved_flag = 1 AND confirmed_fraud <> 1 AND score >= threshold) AS stopped_good,
        coalesce(sum(modelled_fraud_loss + modelled_nonfraud_dispute_loss)
            FILTER (WHERE approved_flag = 1 AND score >= threshold), 0) AS avoided,
        coalesce(sum(gross_processing_revenue) FILTER (WHERE approved_flag = 1 AND score >= threshold), 0) AS lost
    FROM enriched_payments e JOIN (SELECT payment_id, rule_risk_score AS score FROM scored_rows) s USING (payment_id)
    CROSS JOIN range(101) t(threshold)
    GROUP BY e.currency, t.threshold)

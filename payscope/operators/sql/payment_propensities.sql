-- Rule probabilities computed in decimals, returned as doubles.
SELECT payment_id,
    CAST(LEAST(GREATEST(0.97 - 0.10 * new_device - 0.16 * country_mismatch
        - 0.003 * GREATEST(rule_risk_score - 40, 0), 0.25), 0.99) AS DOUBLE) AS authentication_propensity,
    CAST(LEAST(GREATEST(0.975 - 0.002 * rule_risk_score
        - 0.48 * CASE WHEN authentication_result = 'Failed' THEN 1 ELSE 0 END
        + 0.02 * CASE WHEN authentication_result = 'Successful' THEN 1 ELSE 0 END, 0.03), 0.995) AS DOUBLE)
        AS approval_propensity,
    CAST(LEAST(GREATEST(0.001 + 0.0001 * rule_risk_score + 0.003 * new_device + 0.006 * country_mismatch
        + 0.005 * CASE WHEN velocity_1h >= 3 THEN 1 ELSE 0 END + 0.002 * risky_industry
        + 0.020 * seasonal_risk, 0), 0.20) AS DOUBLE) AS fraud_propensity
FROM scored_rows

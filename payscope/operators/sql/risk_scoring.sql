-- Rule score, step-up need and decision.
SELECT payment_id, rule_risk_score AS risk_score,
    CASE WHEN payment_method <> 'Bank Transfer' AND rule_risk_score >= 30 THEN 1 ELSE 0 END AS step_up_required,
    CASE WHEN rule_risk_score < 60 THEN 'Approve' WHEN rule_risk_score < 80 THEN 'Review' ELSE 'Block' END AS decision
FROM scored_rows

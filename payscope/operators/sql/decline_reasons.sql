-- Stored against rule decline reason per attempt.
SELECT payment_id, decline_reason, rule_decline_reason,
    CASE WHEN decline_reason = rule_decline_reason THEN 1 ELSE 0 END AS matches
FROM (SELECT *, CASE WHEN authorisation_status = 'Approved' THEN 'Not Applicable'
                     WHEN decision = 'Block' THEN 'Risk Block'
                     WHEN authentication_result = 'Failed' THEN 'Authentication Failed'
                     WHEN velocity_1h >= 3 THEN 'Velocity Limit'
                     ELSE 'Issuer Decline' END AS rule_decline_reason FROM payments)

-- Standing answers per payment: the last one given, a failure before a success at the same time.
SELECT p.payment_id, authentication_used, a.outcome AS authentication_outcome,
    coalesce(a.corrected, 0) AS authentication_corrected, authentication_result, r.result AS rule_authentication_result,
    CASE WHEN authentication_result = r.result THEN 1 ELSE 0 END AS authentication_matches,
    decision, i.outcome AS issuer_outcome, coalesce(i.corrected, 0) AS issuer_corrected, authorisation_status,
    r.status AS rule_authorisation_status,
    CASE WHEN authorisation_status = r.status THEN 1 ELSE 0 END AS status_matches
FROM payments p
LEFT JOIN (SELECT payment_id, first(outcome ORDER BY responded_at DESC, outcome = 'Failed' DESC) AS outcome,
               CASE WHEN count(DISTINCT outcome) > 1 THEN 1 ELSE 0 END AS corrected
           FROM authorisation_events WHERE source = 'Authentication' GROUP BY payment_id) a ON a.payment_id = p.payment_id
LEFT JOIN (SELECT payment_id, first(outcome ORDER BY responded_at DESC, outcome = 'Refused' DESC) AS outcome,
               CASE WHEN count(DISTINCT outcome) > 1 THEN 1 ELSE 0 END AS corrected
           FROM authorisation_events WHERE source = 'Issuer' GROUP BY payment_id) i ON i.payment_id = p.payment_id
CROSS JOIN LATERAL (SELECT
    CASE WHEN coalesce(authentication_used, 0) <> 1 THEN 'Not Attempted'
         WHEN a.outcome = 'Succeeded' THEN 'Successful' ELSE 'Failed' END AS result,
    CASE WHEN i.outcome = 'Approved' AND decision <> 'Block' THEN 'Approved' ELSE 'Declined' END AS status) r

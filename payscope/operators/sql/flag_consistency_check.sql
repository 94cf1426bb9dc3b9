-- Stored against recomputed signals.
SELECT signal, CAST(count(*) AS BIGINT) AS compared_rows,
    CAST(count(*) FILTER (WHERE differs) AS BIGINT) AS mismatches
FROM (
    SELECT 'is_new_device' AS signal, is_new_device IS DISTINCT FROM new_device AS differs FROM scored_rows
    UNION ALL SELECT 'is_new_customer', is_new_customer IS DISTINCT FROM new_customer FROM scored_rows
    UNION ALL SELECT 'is_cross_border', is_cross_border IS DISTINCT FROM cross_border FROM scored_rows
    UNION ALL SELECT 'country_mismatch_flag', country_mismatch_flag IS DISTINCT FROM country_mismatch FROM scored_rows
    UNION ALL SELECT 'velocity_1h', stored_velocity_1h IS DISTINCT FROM velocity_1h FROM scored_rows
    UNION ALL SELECT 'risk_score', risk_score IS DISTINCT FROM rule_risk_score FROM scored_rows
    UNION ALL SELECT 'decision', decision IS DISTINCT FROM CASE WHEN rule_risk_score < 60 THEN 'Approve'
        WHEN rule_risk_score < 80 THEN 'Review' ELSE 'Block' END FROM scored_rows
) GROUP BY signal

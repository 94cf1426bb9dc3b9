-- Internal decision against final authorisation outcome.
SELECT decision, CAST(count(*) AS BIGINT) AS total_attempts,
    CAST(count(*) FILTER (WHERE authorisation_status = 'Approved') AS BIGINT) AS approved,
    CAST(count(*) FILTER (WHERE authorisation_status = 'Declined') AS BIGINT) AS declined,
    CAST(count(*) FILTER (WHERE authorisation_status IS NULL
                          OR authorisation_status NOT IN ('Approved', 'Declined')) AS BIGINT) AS other_status
FROM enriched_payments GROUP BY decision ORDER BY decision

-- End-of-run checks of the analysis path.
SELECT check_name, observed, expected, coalesce(observed = expected, false) AS passed FROM (
    SELECT 'rows_kept' AS check_name, CAST((SELECT count(*) FROM analysis) AS BIGINT) AS observed,
        CAST((SELECT count(*) FROM keyed_payments) AS BIGINT) AS expected
    UNION ALL SELECT 'duplicate_payment_ids',
        CAST((SELECT count(*) - count(DISTINCT payment_id) FROM analysis) AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL SELECT 'unmatched_merchants',
        CAST((SELECT count(*) FILTER (WHERE merchant_name IS NULL) FROM analysis) AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL SELECT 'unmatched_customers',
        CAST((SELECT count(*) FILTER (WHERE customer_country IS NULL) FROM analysis) AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL SELECT 'flagged_disputes', CAST((SELECT sum(has_dispute) FROM analysis) AS BIGINT),
        CAST((SELECT count(*) FROM loaded_disputes) AS BIGINT)
    UNION ALL SELECT 'unbalanced_attempts',
        CAST((SELECT count(*) - sum(approved_flag) - sum(declined_flag) FROM analysis) AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL SELECT 'months', CAST((SELECT count(*) FROM monthly_summary_rows) AS BIGINT), CAST(12 AS BIGINT)
    UNION ALL SELECT 'rates_out_of_range', CAST((SELECT count(*) FROM monthly_summary_rows
        WHERE approval_rate < 0 OR approval_rate > 1 OR fraud_rate < 0 OR fraud_rate > 1
           OR dispute_rate < 0 OR dispute_rate > 1) AS BIGINT), CAST(0 AS BIGINT)
)

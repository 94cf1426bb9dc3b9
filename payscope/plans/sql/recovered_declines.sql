-- Chains of attempts an hour or less apart whose first attempt was declined.
SELECT currency, decline_reason, CAST(count(*) AS BIGINT) AS declined_purchases,
    CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried_purchases,
    CAST(count(approved) AS BIGINT) AS recovered_purchases,
    CAST((20000 * CAST(count(approved) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS recovery_rate_pct,
    CAST(coalesce(sum(approved), 0) AS DECIMAL(25,2)) AS recovered_volume,
    CAST(coalesce(sum(amount) FILTER (WHERE approved IS NULL), 0) AS DECIMAL(25,2)) AS lost_volume
FROM (
    SELECT customer_id, merchant_id, currency, chain, count(*) AS attempts,
        first(declined_flag ORDER BY transaction_timestamp, payment_id) AS declined,
        first(decline_reason ORDER BY transaction_timestamp, payment_id) AS decline_reason,
        first(amount ORDER BY transaction_timestamp, payment_id) AS amount,
        first(amount ORDER BY transaction_timestamp, payment_id) FILTER (WHERE approved_flag = 1) AS approved
    FROM (
        SELECT *, sum(starts) OVER (PARTITION BY customer_id, merchant_id, currency
                                    ORDER BY transaction_timestamp, payment_id) AS chain
        FROM (
            SELECT *, CASE WHEN transaction_timestamp - lag(transaction_timestamp) OVER (
                    PARTITION BY customer_id, merchant_id, currency ORDER BY transaction_timestamp, payment_id)
                <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
            FROM enriched_payments))
    GROUP BY customer_id, merchant_id, currency, chain)
WHERE declined = 1
GROUP BY currency, decline_reason

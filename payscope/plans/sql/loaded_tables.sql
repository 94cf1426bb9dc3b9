-- Common table expressions shared by the reference SQL of the reports (DuckDB dialect).
-- The load rules: drop rows with a null required column, keep one copy of exact repeats,
-- drop every row of a key held by two or more distinct rows; the inner joins of
-- enriched_payments then drop payments with an unknown merchant or customer.
loaded_merchants AS (
    SELECT * FROM (SELECT DISTINCT * FROM merchants WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY merchant_id) = 1
),
loaded_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customers WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
keyed_payments AS (
    SELECT * FROM (SELECT DISTINCT * FROM payments WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY payment_id) = 1
),
keyed_disputes AS (
    SELECT * FROM (
        SELECT * FROM (SELECT DISTINCT * FROM disputes
                       WHERE COLUMNS(* EXCLUDE (resolution_date)) IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY dispute_id) = 1
    ) QUALIFY count(*) OVER (PARTITION BY payment_id) = 1
),
loaded_payments AS (
    SELECT p.* FROM keyed_payments p
    WHERE p.merchant_id IN (SELECT merchant_id FROM loaded_merchants)
      AND p.customer_id IN (SELECT customer_id FROM loaded_customers)
),
loaded_disputes AS (
    SELECT d.* FROM keyed_disputes d WHERE d.payment_id IN (SELECT payment_id FROM loaded_payments)
),
enriched_payments AS (
    SELECT p.*,
        m.merchant_name, m.industry, m.merchant_country, m.merchant_size,
        m.risk_category AS merchant_risk_category, m.platform_type, m.reserve_rate,
        m.expected_monthly_volume,
        c.customer_country, c.account_created_at, c.customer_segment, c.historical_orders,
        c.historical_chargebacks, c.email_age_days, c.usual_device_id, c.lifetime_value,
        d.dispute_id, d.dispute_date, d.dispute_reason, d.disputed_amount, d.dispute_fee,
        d.dispute_status, d.resolution_date, d.recovered_amount, d.net_dispute_loss,
        CAST(p.transaction_timestamp AS DATE) AS transaction_date,
        strftime(p.transaction_timestamp, '%Y-%m') AS transaction_month,
        CASE WHEN p.authorisation_status = 'Approved' THEN 1 ELSE 0 END AS approved_flag,
        CASE WHEN p.authorisation_status = 'Declined' THEN 1 ELSE 0 END AS declined_flag,
        CASE WHEN d.dispute_id IS NOT NULL THEN 1 ELSE 0 END AS has_dispute,
        CASE WHEN p.authorisation_status = 'Approved' THEN p.amount ELSE 0 END AS approved_amount,
        CASE WHEN p.authorisation_status = 'Approved' THEN p.processing_fee ELSE 0 END
            AS gross_processing_revenue,
        CASE WHEN p.confirmed_fraud = 1 AND d.dispute_id IS NOT NULL THEN d.net_dispute_loss
             WHEN p.confirmed_fraud = 1 THEN p.amount ELSE 0 END AS modelled_fraud_loss,
        CASE WHEN p.confirmed_fraud = 0 AND d.dispute_id IS NOT NULL THEN d.net_dispute_loss
             ELSE 0 END AS modelled_nonfraud_dispute_loss
    FROM keyed_payments p
    JOIN loaded_merchants m ON p.merchant_id = m.merchant_id
    JOIN loaded_customers c ON p.customer_id = c.customer_id
    LEFT JOIN keyed_disputes d ON p.payment_id = d.payment_id
),
core_by_currency AS (
    SELECT currency,
        count(*) AS n, sum(approved_flag) AS ok, sum(declined_flag) AS dec,
        sum(approved_amount) AS vol, count(*) FILTER (WHERE confirmed_fraud = 1) AS fr,
        sum(has_dispute) AS dis, sum(gross_processing_revenue) AS rev,
        sum(modelled_fraud_loss) AS fl, sum(modelled_nonfraud_dispute_loss) AS nfl
    FROM enriched_payments GROUP BY currency
),
core_by_month AS (
    SELECT transaction_month, currency,
        count(*) AS n, sum(approved_flag) AS ok, sum(declined_flag) AS dec,
        sum(approved_amount) AS vol, count(*) FILTER (WHERE confirmed_fraud = 1) AS fr,
        sum(has_dispute) AS dis, sum(gross_processing_revenue) AS rev,
        sum(modelled_fraud_loss) AS fl, sum(modelled_nonfraud_dispute_loss) AS nfl
    FROM enriched_payments GROUP BY transaction_month, currency
),
merchant_sums AS (
    SELECT merchant_id, merchant_name, industry, merchant_country, merchant_size,
        merchant_risk_category, currency,
        count(*) AS n, sum(approved_flag) AS ok, sum(declined_flag) AS dec,
        sum(approved_amount) AS vol, count(*) FILTER (WHERE confirmed_fraud = 1) AS fr,
        sum(has_dispute) AS dis, sum(gross_processing_revenue) AS rev,
        sum(modelled_fraud_loss) AS fl, sum(modelled_nonfraud_dispute_loss) AS nfl,
        sum(CASE WHEN month(transaction_timestamp) <= 6 THEN approved_amount ELSE 0 END) AS h1,
        sum(CASE WHEN month(transaction_timestamp) >= 7 THEN approved_amount ELSE 0 END) AS h2
    FROM enriched_payments
    GROUP BY merchant_id, merchant_name, industry, merchant_country, merchant_size,
        merchant_risk_category, currency
),
merchant_perf AS (
    SELECT merchant_id, merchant_name, industry, merchant_country, merchant_size,
        merchant_risk_category, currency,
        CAST(n AS BIGINT) AS total_attempts, CAST(ok AS BIGINT) AS approved_payments,
        CAST(dec AS BIGINT) AS declined_payments,
        CAST((20000 * CAST(ok AS HUGEINT) + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS approval_rate_pct,
        CAST(vol AS DECIMAL(25,2)) AS approved_volume, CAST(fr AS BIGINT) AS fraud_payments,
        CAST((20000 * CAST(fr AS HUGEINT) + ok) // (2 * NULLIF(ok, 0)) AS DOUBLE) / 100 AS fraud_rate_pct,
        CAST(dis AS BIGINT) AS disputed_payments,
        CAST((20000 * CAST(dis AS HUGEINT) + ok) // (2 * NULLIF(ok, 0)) AS DOUBLE) / 100 AS dispute_rate_pct,
        CAST(rev AS DECIMAL(25,2)) AS gross_processing_revenue,
        CAST(fl + nfl AS DECIMAL(25,2)) AS total_losses,
        CAST(rev - fl - nfl AS DECIMAL(25,2)) AS net_revenue,
        CAST(h1 AS DECIMAL(25,2)) AS first_half_volume,
        CAST(h2 AS DECIMAL(25,2)) AS second_half_volume,
        CAST(sign(CAST((h2 - h1) * 100 AS HUGEINT)) * sign(CAST(h1 * 100 AS HUGEINT))
             * ((200 * abs(CAST((h2 - h1) * 100 AS HUGEINT) * 100) + abs(CAST(h1 * 100 AS HUGEINT)))
                // (2 * NULLIF(abs(CAST(h1 * 100 AS HUGEINT)), 0))) AS DOUBLE) / 100
            AS volume_growth_pct
    FROM merchant_sums
),
flagged_merchants AS (
    SELECT *,
        CASE WHEN net_revenue < 0 THEN 'Unprofitable'
             WHEN fraud_rate_pct >= 2 OR dispute_rate_pct >= 2 THEN 'High Risk'
             WHEN approval_rate_pct < 85 THEN 'Low Approval'
             WHEN volume_growth_pct <= -20 THEN 'Declining Volume' END AS investigation_reason
    FROM merchant_perf
),
analysis AS (
    SELECT p.*,
        m.merchant_name, m.industry, m.merchant_country, m.merchant_size, m.risk_category,
        m.platform_type, m.reserve_rate, m.expected_monthly_volume,
        c.customer_country, c.account_created_at, c.customer_segment, c.historical_orders,
        c.historical_chargebacks, c.email_age_days, c.usual_device_id, c.lifetime_value,
        d.dispute_id, d.dispute_date, coalesce(d.dispute_reason, 'No Dispute') AS dispute_reason,
        CAST(coalesce(d.disputed_amount, 0) AS DECIMAL(15,2)) AS disputed_amount,
        CAST(coalesce(d.dispute_fee, 0) AS DECIMAL(15,2)) AS dispute_fee,
        coalesce(d.dispute_status, 'No Dispute') AS dispute_status,
        d.resolution_date, d.recovered_amount, d.net_dispute_loss,
        strftime(p.transaction_timestamp, '%Y-%m') AS transaction_month,
        CASE WHEN p.authorisation_status = 'Approved' THEN 1 ELSE 0 END AS approved_flag,
        CASE WHEN p.authorisation_status = 'Declined' THEN 1 ELSE 0 END AS declined_flag,
        CASE WHEN d.dispute_id IS NOT NULL THEN 1 ELSE 0 END AS has_dispute,
        CAST(CASE WHEN p.authorisation_status = 'Approved' THEN p.amount ELSE 0 END AS DECIMAL(15,2))
            AS approved_amount,
        CAST(CASE WHEN p.confirmed_fraud = 1 THEN p.amount ELSE 0 END AS DECIMAL(15,2)) AS fraud_amount,
        CAST(CASE WHEN p.authorisation_status = 'Approved' THEN p.processing_fee ELSE 0 END
             AS DECIMAL(15,2)) AS gross_processing_revenue
    FROM keyed_payments p
    LEFT JOIN loaded_merchants m ON p.merchant_id = m.merchant_id
    LEFT JOIN loaded_customers c ON p.customer_id = c.customer_id
    LEFT JOIN loaded_disputes d ON p.payment_id = d.payment_id
),
monthly_summary_rows AS (
    SELECT transaction_month, CAST(count(*) AS BIGINT) AS payment_attempts,
        CAST(sum(approved_flag) AS BIGINT) AS approved_payments,
        CAST(sum(declined_flag) AS BIGINT) AS declined_payments,
        CAST(sum(approved_amount) AS DECIMAL(25,2)) AS approved_volume,
        CAST(sum(confirmed_fraud) AS BIGINT) AS confirmed_fraud,
        CAST(sum(fraud_amount) AS DECIMAL(25,2)) AS fraud_amount,
        CAST(sum(has_dispute) AS BIGINT) AS disputes,
        CAST(sum(gross_processing_revenue) AS DECIMAL(25,2)) AS gross_processing_revenue,
        CAST(sum(approved_flag) AS DOUBLE) / NULLIF(count(*), 0) AS approval_rate,
        CAST(sum(confirmed_fraud) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS fraud_rate,
        CAST(sum(has_dispute) AS DOUBLE) / NULLIF(sum(approved_flag), 0) AS dispute_rate
    FROM analysis GROUP BY transaction_month
),
loaded_velocity AS (
    SELECT a.payment_id,
        CAST((SELECT count(*) FROM (SELECT DISTINCT payment_id, customer_id, transaction_timestamp
                                    FROM loaded_payments) b
              WHERE b.customer_id = a.customer_id
                AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 1 HOUR
                AND (b.transaction_timestamp < a.transaction_timestamp
                     OR (b.transaction_timestamp = a.transaction_timestamp
                         AND b.payment_id <= a.payment_id))) AS INTEGER) AS velocity_1h
    FROM loaded_payments a
),
feature_rows AS (
    SELECT p.* EXCLUDE (velocity_1h), p.velocity_1h AS stored_velocity_1h,
        m.industry, m.merchant_country, m.risk_category,
        c.account_created_at, c.historical_orders, c.historical_chargebacks, c.usual_device_id,
        CAST(CAST(p.transaction_timestamp AS DATE) - c.account_created_at AS INTEGER) AS account_age_days,
        CASE WHEN CAST(p.transaction_timestamp AS DATE) - c.account_created_at <= 90
                  OR c.historical_orders = 0 THEN 1 ELSE 0 END AS new_customer,
        CASE WHEN p.device_id <> c.usual_device_id THEN 1 ELSE 0 END AS new_device,
        CASE WHEN p.issuer_country <> m.merchant_country THEN 1 ELSE 0 END AS cross_border,
        CASE WHEN p.issuer_country <> p.billing_country OR p.ip_country <> p.billing_country
             THEN 1 ELSE 0 END AS country_mismatch,
        CASE WHEN p.amount > 0.65 * CASE m.industry WHEN 'Food Delivery' THEN 60 WHEN 'Gaming' THEN 100
                 WHEN 'Digital Products' THEN 150 WHEN 'Fashion' THEN 200
                 WHEN 'Subscription Software' THEN 500 WHEN 'Ticketing' THEN 500
                 WHEN 'Marketplace' THEN 1000 WHEN 'Electronics' THEN 1500 WHEN 'Travel' THEN 2000
                 ELSE 0 END THEN 1 ELSE 0 END AS high_amount,
        CASE WHEN m.industry IN ('Gaming', 'Electronics', 'Ticketing', 'Travel', 'Digital Products')
             THEN 1 ELSE 0 END AS risky_industry,
        CASE WHEN m.industry IN ('Gaming', 'Electronics', 'Ticketing', 'Travel', 'Digital Products')
                  AND month(p.transaction_timestamp) = 10 THEN 1 ELSE 0 END AS seasonal_risk,
        CASE WHEN c.historical_chargebacks > 0 THEN 1 ELSE 0 END AS chargeback_history,
        v.velocity_1h
    FROM loaded_payments p
    JOIN loaded_merchants m ON p.merchant_id = m.merchant_id
    JOIN loaded_customers c ON p.customer_id = c.customer_id
    JOIN loaded_velocity v ON p.payment_id = v.payment_id
),
scored_rows AS (
    SELECT *,
        CAST(LEAST(GREATEST(5 + CASE risk_category WHEN 'Low' THEN 0 WHEN 'Medium' THEN 8
                                   WHEN 'High' THEN 16 ELSE 0 END
            + 15 * new_device + 8 * new_customer + 7 * cross_border + 20 * country_mismatch
            + 18 * CASE WHEN velocity_1h >= 3 THEN 1 ELSE 0 END + 12 * chargeback_history
            + 8 * high_amount + 5 * risky_industry + 5 * seasonal_risk, 0), 100) AS INTEGER) AS rule_risk_score
    FROM feature_rows
)

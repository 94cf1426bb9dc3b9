-- Count, mean, sample deviation, min, interpolated quartiles and max.
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count(amount) AS BIGINT) AS count, avg(CAST(amount AS DOUBLE)) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS std, min(CAST(amount AS DOUBLE)) AS min, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median, quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q75, max(CAST(amount AS DOUBLE)) AS max FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'processing_fee' AS column_name, CAST(count(processing_fee) AS BIGINT) AS count, avg(CAST(processing_fee AS DOUBLE)) AS mean, stddev_samp(CAST(processing_fee AS DOUBLE)) AS std, min(CAST(processing_fee AS DOUBLE)) AS min, quantile_cont(CAST(processing_fee AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(processing_fee AS DOUBLE), 0.5) AS median, quantile_cont(CAST(processing_fee AS DOUBLE), 0.75) AS q75, max(CAST(processing_fee AS DOUBLE)) AS max FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'risk_score' AS column_name, CAST(count(risk_score) AS BIGINT) AS count, avg(CAST(risk_score AS DOUBLE)) AS mean, stddev_samp(CAST(risk_score AS DOUBLE)) AS std, min(CAST(risk_score AS DOUBLE)) AS min, quantile_cont(CAST(risk_score AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(risk_score AS DOUBLE), 0.5) AS median, quantile_cont(CAST(risk_score AS DOUBLE), 0.75) AS q75, max(CAST(risk_score AS DOUBLE)) AS max FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'velocity_1h' AS column_name, CAST(count(velocity_1h) AS BIGINT) AS count, avg(CAST(velocity_1h AS DOUBLE)) AS mean, stddev_samp(CAST(velocity_1h AS DOUBLE)) AS std, min(CAST(velocity_1h AS DOUBLE)) AS min, quantile_cont(CAST(velocity_1h AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(velocity_1h AS DOUBLE), 0.5) AS median, quantile_cont(CAST(velocity_1h AS DOUBLE), 0.75) AS q75, max(CAST(velocity_1h AS DOUBLE)) AS max FROM payments
UNION ALL
SELECT 'customers' AS table_name, 'historical_orders' AS column_name, CAST(count(historical_orders) AS BIGINT) AS count, avg(CAST(historical_orders AS DOUBLE)) AS mean, stddev_samp(CAST(historical_orders AS DOUBLE)) AS std, min(CAST(historical_orders AS DOUBLE)) AS min, quantile_cont(CAST(historical_orders AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(historical_orders AS DOUBLE), 0.5) AS median, quantile_cont(CAST(historical_orders AS DOUBLE), 0.75) AS q75, max(CAST(historical_orders AS DOUBLE)) AS max FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'lifetime_value' AS column_name, CAST(count(lifetime_value) AS BIGINT) AS count, avg(CAST(lifetime_value AS DOUBLE)) AS mean, stddev_samp(CAST(lifetime_value AS DOUBLE)) AS std, min(CAST(lifetime_value AS DOUBLE)) AS min, quantile_cont(CAST(lifetime_value AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(lifetime_value AS DOUBLE), 0.5) AS median, quantile_cont(CAST(lifetime_value AS DOUBLE), 0.75) AS q75, max(CAST(lifetime_value AS DOUBLE)) AS max FROM customers

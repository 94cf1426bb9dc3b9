-- Keys held by two or more rows on a side that must be unique.
SELECT 'merchants' AS join_name, 'many_to_one' AS required,
    CAST((SELECT count(*) FROM (SELECT merchant_id FROM merchants GROUP BY merchant_id HAVING count(*) > 1)) AS BIGINT) AS violating_keys
UNION ALL
SELECT 'customers', 'many_to_one',
    CAST((SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL
SELECT 'disputes', 'one_to_one',
    CAST((SELECT count(*) FROM (SELECT payment_id FROM payments GROUP BY payment_id HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT payment_id FROM disputes GROUP BY payment_id HAVING count(*) > 1)) AS BIGINT)

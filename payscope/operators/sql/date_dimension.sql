-- Calendar rows from the first to the last payment day.
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS SMALLINT) AS calendar_year,
    CAST(quarter(d) AS TINYINT) AS calendar_quarter, CAST(month(d) AS TINYINT) AS month_number,
    strftime(d, '%B') AS month_name, strftime(d, '%Y-%m') AS year_month,
    CAST(day(d) AS TINYINT) AS day_of_month, strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(CAST(min(transaction_timestamp) AS DATE),
                                    CAST(max(transaction_timestamp) AS DATE), INTERVAL 1 DAY)) AS d
      FROM payments)

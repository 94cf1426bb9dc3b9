-- Currency implied by the merchant country against the stored one.
SELECT payment_id, merchant_country, currency, expected_currency,
    CASE WHEN currency = expected_currency THEN 1 ELSE 0 END AS currency_matches
FROM (SELECT *, CASE merchant_country WHEN 'GB' THEN 'GBP' WHEN 'US' THEN 'USD' WHEN 'CA' THEN 'CAD'
        WHEN 'AU' THEN 'AUD' WHEN 'FR' THEN 'EUR' WHEN 'DE' THEN 'EUR' WHEN 'NL' THEN 'EUR'
        WHEN 'IE' THEN 'EUR' WHEN 'ES' THEN 'EUR' WHEN 'IT' THEN 'EUR' END AS expected_currency
      FROM enriched_payments)

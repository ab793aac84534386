-- uses: fact_orders
SELECT currency, code AS likely_currency, count(DISTINCT order_id) AS order_count,
       sum(total_zar) AS booked_zar, sum(quantity * unit_price * rate) AS restated_zar
FROM fact_orders
LEFT JOIN (VALUES ('ZAR', 1.00), ('USD', 17.50), ('EUR', 19.20), ('AUD', 11.80)) rates (code, rate)
    ON code = upper(trim(currency, ' '))
WHERE code IS NULL OR code != currency
GROUP BY ALL

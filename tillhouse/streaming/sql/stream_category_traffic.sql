-- uses: silver_clickstream, silver_products
SELECT event_timestamp::date AS event_date, category,
       count(*) FILTER (event_type = 'product_view') AS "views",
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds
FROM silver_clickstream LEFT JOIN silver_products USING (product_id)
WHERE event_timestamp IS NOT NULL AND event_type IN ('product_view', 'add_to_cart')
GROUP BY event_date, category

WITH listed AS (
    SELECT * FROM products_feed
    WHERE product_id IS NOT NULL AND sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, batch_no
        ORDER BY sku DESC, name DESC, category DESC, weight_kg DESC, price_usd DESC
    ) = 1
), openings AS (
    SELECT *, lag(price_usd) OVER by_delivery AS previous_price_usd
    FROM listed
    WINDOW by_delivery AS (PARTITION BY product_id ORDER BY batch_no)
    QUALIFY row_number() OVER by_delivery = 1 OR price_usd IS DISTINCT FROM previous_price_usd
)
SELECT product_id, batch_no AS from_batch,
       lead(batch_no) OVER (PARTITION BY product_id ORDER BY batch_no) AS to_batch,
       price_usd, previous_price_usd
FROM openings

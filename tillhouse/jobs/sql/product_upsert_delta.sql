-- uses: silver_products
WITH exports AS (
    SELECT *, batch_no = (SELECT max(batch_no) FROM products_feed) AS is_newest
    FROM products_feed
    WHERE product_id IS NOT NULL AND sku IS NOT NULL
), earlier AS (
    SELECT product_id, sku, name, category, weight_kg, price_usd
    FROM exports
    WHERE NOT is_newest
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY batch_no DESC, sku DESC, name DESC, category DESC, weight_kg DESC, price_usd DESC
    ) = 1
)
SELECT later.*,
       CASE WHEN earlier.product_id IS NULL THEN 'insert'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged'
            ELSE 'update' END AS "action",
       earlier.price_usd AS old_price_usd
FROM silver_products later LEFT JOIN earlier ON earlier.product_id = later.product_id
WHERE later.product_id IN (SELECT product_id FROM exports WHERE is_newest)

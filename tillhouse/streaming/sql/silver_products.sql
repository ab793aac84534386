-- uses: bronze_products
SELECT product_id, sku, name, category, weight_kg, price_usd
FROM bronze_products
WHERE NOT is_quarantined
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY batch_no DESC, sku DESC, name DESC, category DESC, weight_kg DESC, price_usd DESC
) = 1

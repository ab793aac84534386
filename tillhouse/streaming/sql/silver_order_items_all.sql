-- uses: bronze_order_items
SELECT order_item_id, order_id, product_id, sku, quantity, unit_price, batch_no
FROM bronze_order_items
WHERE NOT is_quarantined AND sku IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY sku DESC, batch_no DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC
) = 1

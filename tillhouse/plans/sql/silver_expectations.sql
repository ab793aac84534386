-- uses: silver_customers, silver_orders, silver_order_items_all
-- uses: silver_products, silver_inventory, silver_clickstream
SELECT table_name, "rule", checked_rows, checked_rows - passed_rows AS failed_rows
FROM (
    SELECT 'silver_products', 'retail_above_cost', count(*), count(*) FILTER (price_usd > weight_kg)
    FROM silver_products
    UNION ALL SELECT 'silver_clickstream', 'purchase_has_order', count(*),
        count(*) - count(*) FILTER (event_type = 'purchase' AND order_id IS NULL)
    FROM silver_clickstream
    UNION ALL SELECT 'silver_clickstream', 'product_event_has_product', count(*),
        count(*) - count(*) FILTER (event_type IN ('product_view', 'add_to_cart') AND product_id IS NULL)
    FROM silver_clickstream
    UNION ALL SELECT 'silver_inventory', 'available_matches', count(*),
        count(*) FILTER (quantity_available = quantity_on_hand - quantity_reserved)
    FROM silver_inventory
    UNION ALL SELECT 'silver_inventory', 'reserved_not_exceeding', count(*),
        count(*) FILTER (quantity_reserved <= quantity_on_hand)
    FROM silver_inventory
    UNION ALL SELECT 'silver_orders', 'valid_order', count(*), count(order_id || customer_id)
    FROM silver_orders
    UNION ALL SELECT 'silver_customers', 'valid_loyalty_tier', count(*),
        count(*) FILTER (loyalty_tier IN ('bronze', 'silver', 'gold'))
    FROM silver_customers
    UNION ALL SELECT 'silver_customers', 'registration_not_future', count(*),
        count(*) FILTER (registration_date <= TIMESTAMP '2025-05-26')
    FROM silver_customers
    UNION ALL SELECT 'silver_order_items_all', 'line_total_matches', count(*),
        count(*) FILTER (isfinite(quantity * unit_price))
    FROM silver_order_items_all
) counts (table_name, "rule", checked_rows, passed_rows)

WITH tested AS (
    SELECT 'customers' AS feed, "after".customer_id IS NOT NULL AND "after".email IS NOT NULL AS complete,
           "after".loyalty_tier IN ('bronze', 'silver', 'gold') AS good
    FROM customers_feed
    UNION ALL
    SELECT 'inventory', snapshot_id IS NOT NULL AND product_id IS NOT NULL, quantity_on_hand >= 0
    FROM inventory_feed
    UNION ALL
    SELECT 'order_items', order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL,
           quantity > 0
    FROM order_items_feed
)
SELECT feed,
       CASE WHEN complete AND good IS NOT FALSE THEN 'valid' ELSE 'quarantined' END AS intended_route,
       CASE WHEN good THEN 'valid' WHEN NOT good THEN 'quarantined' WHEN complete THEN 'valid' ELSE 'lost' END
           AS written_route,
       count(*) AS row_count
FROM tested
GROUP BY ALL

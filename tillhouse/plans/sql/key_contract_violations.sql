WITH variants (feed, key_value, copies) AS (
    SELECT 'products', product_id, copies
    FROM (SELECT * EXCLUDE (batch_no), count(*) AS copies FROM products_feed GROUP BY ALL)
    UNION ALL SELECT 'order_items', order_item_id, copies
    FROM (SELECT * EXCLUDE (batch_no), count(*) AS copies FROM order_items_feed GROUP BY ALL)
    UNION ALL SELECT 'inventory', snapshot_id, copies
    FROM (SELECT * EXCLUDE (batch_no), count(*) AS copies FROM inventory_feed GROUP BY ALL)
    UNION ALL SELECT 'clickstream', event_id, copies
    FROM (SELECT * EXCLUDE (batch_no), count(*) AS copies FROM clickstream_feed GROUP BY ALL)
)
SELECT feed, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation,
       sum(copies)::bigint AS row_count, count(*) AS variant_count
FROM variants
GROUP BY feed, key_value
HAVING key_value IS NULL OR row_count > 1

-- uses: gate_outcomes
WITH gates (feed, rules) AS (
    VALUES ('customers', ['valid_customer_id', 'valid_email', 'valid_loyalty_tier']),
           ('orders', ['valid_order_id', 'valid_customer_ref']),
           ('order_items', ['valid_order_item_id', 'valid_order_ref', 'valid_product_ref', 'valid_quantity']),
           ('products', ['valid_product_id', 'valid_sku']),
           ('inventory', ['valid_snapshot_id', 'valid_product_ref', 'valid_quantity_on_hand']),
           ('clickstream', ['valid_event_id', 'valid_event_type', 'valid_event_timestamp'])
)
SELECT feed, "rule", count(batch_no) AS checked_rows, count(*) FILTER (fails["rule"]) AS failed_rows
FROM (SELECT feed, unnest(rules) AS "rule" FROM gates) LEFT JOIN gate_outcomes USING (feed)
GROUP BY ALL

-- uses: silver_order_items_all
SELECT order_item_id, quantity * unit_price AS line_total,
       CASE WHEN line_total IS NULL THEN 'lost' WHEN abs(line_total) < 0.01 THEN 'clean' ELSE 'quarantined' END
           AS written_route,
       CASE WHEN isfinite(line_total) THEN 'clean' ELSE 'quarantined' END AS intended_route
FROM silver_order_items_all

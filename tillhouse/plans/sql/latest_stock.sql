-- uses: silver_inventory
SELECT product_id, warehouse_id, snapshot_id, snapshot_date, quantity_available
FROM silver_inventory
QUALIFY row_number() OVER (
    PARTITION BY product_id, warehouse_id
    ORDER BY snapshot_date DESC, snapshot_id DESC, quantity_available DESC
) = 1

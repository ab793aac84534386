-- uses: silver_inventory
WITH reports AS (
    SELECT * FROM silver_inventory
    WHERE snapshot_date IS NOT NULL AND quantity_available IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY snapshot_id DESC, quantity_available DESC
    ) = 1
), awaiting AS (
    SELECT *, min(snapshot_date) FILTER (quantity_available >= 25)
                  OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC) AS recovered_on
    FROM reports
)
SELECT product_id, warehouse_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS report_count, min(quantity_available) AS lowest_available, recovered_on
FROM awaiting
WHERE quantity_available < 25
GROUP BY ALL

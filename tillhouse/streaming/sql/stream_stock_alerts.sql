-- uses: valid_snapshots
WITH latest AS (
    SELECT delivery.batch_no, product_id, quantity_available
    FROM (SELECT DISTINCT batch_no FROM valid_snapshots) delivery
    JOIN valid_snapshots snapshots ON snapshots.batch_no <= delivery.batch_no
    QUALIFY row_number() OVER (
        PARTITION BY delivery.batch_no, product_id, warehouse_id
        ORDER BY snapshot_date DESC, snapshot_id DESC, quantity_available DESC
    ) = 1
), levels AS (
    SELECT product_id, batch_no, coalesce(sum(quantity_available), 0)::bigint AS current_stock,
           if(current_stock < 25, 'low', 'ok') AS state
    FROM latest
    GROUP BY product_id, batch_no
)
SELECT product_id, batch_no, state, current_stock
FROM levels
QUALIFY state != lag(state, 1, 'ok') OVER (PARTITION BY product_id ORDER BY batch_no)

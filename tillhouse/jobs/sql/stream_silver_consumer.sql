-- uses: valid_events, valid_snapshots
WITH newest AS (
    SELECT max(batch_no) FROM (SELECT batch_no FROM clickstream_feed UNION ALL SELECT batch_no FROM inventory_feed)
), received (table_name, batch_no, row_date, id) AS (
    SELECT 'silver_clickstream', batch_no, event_timestamp::date, event_id FROM valid_events
    UNION ALL SELECT 'silver_inventory', batch_no, snapshot_date, snapshot_id FROM valid_snapshots
)
SELECT table_name, if(batch_no = (FROM newest), 3, 1) AS run_no, row_date,
       count(*) AS row_count, count(DISTINCT id) AS id_count
FROM received
GROUP BY 1, 2, 3

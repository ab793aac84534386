-- uses: ingestion_run, transformation_run
SELECT table_name, row_count FROM transformation_run
UNION ALL SELECT 'silver_order_items_all', count(*) FROM silver_order_items_all
UNION ALL SELECT 'bronze_' || feed, raw_rows FROM ingestion_run
UNION ALL SELECT 'bronze_' || feed || '_valid', valid_rows FROM ingestion_run
UNION ALL SELECT 'bronze_' || feed || '_quarantined', quarantined_rows FROM ingestion_run

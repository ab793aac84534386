-- uses: archived_records
SELECT file_path,
       document ->> 'event_id' AS event_id, document ->> 'session_id' AS session_id,
       document ->> 'customer_id' AS customer_id, document ->> 'event_type' AS event_type,
       document ->> 'event_timestamp' AS event_timestamp, document ->> 'product_id' AS product_id,
       document ->> 'page_url' AS page_url, document ->> 'referrer' AS referrer,
       document ->> 'device_type' AS device_type, document ->> 'order_id' AS order_id
FROM archived_records
WHERE feed = 'clickstream'

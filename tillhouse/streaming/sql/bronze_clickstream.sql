SELECT event_id, session_id, customer_id, event_type, event_timestamp,
       product_id, page_url, referrer, device_type, order_id, batch_no,
       event_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL AS is_quarantined
FROM clickstream_feed

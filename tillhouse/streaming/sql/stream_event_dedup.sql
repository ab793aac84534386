-- uses: valid_events
SELECT * FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY batch_no, event_timestamp, session_id, customer_id, event_type,
             product_id, page_url, referrer, device_type, order_id
) = 1

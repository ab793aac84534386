-- uses: bronze_clickstream
SELECT event_id, session_id, customer_id, event_type,
       CASE WHEN event_timestamp ~ '.*[+-]\d\d:\d\d'
            THEN timezone('UTC', try_cast(event_timestamp AS timestamptz))
            ELSE try_cast(event_timestamp AS timestamp) END AS event_timestamp,
       product_id, page_url, referrer, device_type, order_id, batch_no
FROM bronze_clickstream
WHERE NOT is_quarantined

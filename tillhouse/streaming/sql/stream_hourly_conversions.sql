-- uses: silver_clickstream
SELECT date_trunc('hour', event_timestamp) AS hour_start, device_type,
       count(*) AS total_click_events,
       count(*) FILTER (event_type = 'purchase') AS successful_purchases,
       (successful_purchases * 100000 // total_click_events + 5) // 10 / 100 AS conversion_rate_percentage
FROM silver_clickstream
WHERE event_timestamp IS NOT NULL
GROUP BY hour_start, device_type

-- uses: silver_clickstream
SELECT device_type,
       count(*) AS total_click_events,
       count(*) FILTER (event_type = 'purchase') AS successful_purchases,
       (successful_purchases * 100000 // total_click_events + 5) // 10 / 100 AS conversion_rate_percentage
FROM silver_clickstream
GROUP BY device_type

-- uses: silver_clickstream
WITH pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER by_time AS pause
    FROM silver_clickstream
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER so_far AS visit
    FROM pauses
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY event_timestamp)
)
SELECT customer_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered
GROUP BY customer_id, visit

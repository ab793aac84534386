-- uses: silver_clickstream
SELECT * FROM silver_clickstream WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL

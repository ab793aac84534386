-- uses: archived_records
WITH verdicts AS (
    SELECT feed, file_path, CASE feed
        WHEN 'products' THEN fields[1] || fields[2] IS NOT NULL
        WHEN 'orders' THEN fields[1] || fields[2] IS NOT NULL
        WHEN 'order_items' THEN fields[1] || fields[2] || fields[3] IS NOT NULL
            AND coalesce(try_cast(fields[5] AS bigint) > 0, true)
        WHEN 'inventory' THEN fields[1] || fields[3] IS NOT NULL
            AND coalesce(try_cast(fields[6] AS bigint) >= 0, true)
        WHEN 'clickstream' THEN
            (document ->> 'event_id') || (document ->> 'event_type') || (document ->> 'event_timestamp')
                IS NOT NULL
        ELSE (document ->> '$.after.customer_id') || (document ->> '$.after.email') IS NOT NULL
            AND coalesce((document ->> '$.after.loyalty_tier') IN ('bronze', 'silver', 'gold'), true)
    END AS is_valid
    FROM archived_records
)
SELECT feed, file_path, count(is_valid) AS raw_rows, count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows
FROM (SELECT DISTINCT feed, file_path FROM landing_lines JOIN feed_formats USING (feed))
LEFT JOIN verdicts USING (feed, file_path)
GROUP BY ALL

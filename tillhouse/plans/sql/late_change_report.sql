WITH sent AS (
    SELECT 'customers' AS feed, "after".customer_id AS id, ts_ms AS moment, batch_no FROM customers_feed
    UNION ALL
    SELECT 'orders', order_id, floor(epoch_us(
       CASE WHEN "timestamp" ~ '.*[+-]\d\d:\d\d'
            THEN timezone('UTC', try_cast("timestamp" AS timestamptz))
            ELSE try_cast("timestamp" AS timestamp) END
    ) / 1000)::bigint, batch_no FROM orders_feed
), classified AS (
    SELECT feed, batch_no, coalesce(repeats, false) AS replayed,
           CASE WHEN NOT replayed AND high_mark > moment THEN high_mark - moment END AS lateness
    FROM sent, LATERAL (
        SELECT bool_or(earlier.moment = sent.moment) AS repeats, max(earlier.moment) AS high_mark
        FROM sent earlier
        WHERE earlier.feed = sent.feed AND earlier.id = sent.id AND earlier.batch_no < sent.batch_no
    )
    WHERE id IS NOT NULL AND moment IS NOT NULL
)
SELECT feed, batch_no, count(*) AS change_rows, count(*) FILTER (replayed) AS replayed_rows,
       count(lateness) AS late_rows, max(lateness) AS max_lateness_ms
FROM classified
GROUP BY ALL

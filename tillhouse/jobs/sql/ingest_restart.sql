WITH sizes AS (
    SELECT count(*) AS total,
           count(*) FILTER (batch_no < (SELECT max(batch_no) FROM clickstream_feed)) AS backlog
    FROM clickstream_feed
)
SELECT 1 AS run_no, backlog AS added_rows, backlog AS total_rows FROM sizes
UNION ALL SELECT 2, 0, backlog FROM sizes
UNION ALL SELECT 3, total - backlog, total FROM sizes
UNION ALL SELECT 4, 0, total FROM sizes

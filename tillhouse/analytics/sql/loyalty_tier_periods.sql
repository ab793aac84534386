-- uses: silver_customers
WITH openings AS (
    SELECT customer_id, start_at, loyalty_tier, lag(loyalty_tier) OVER by_time AS previous_tier,
           row_number() OVER by_time AS version_no, count(*) OVER (PARTITION BY customer_id) AS versions
    FROM silver_customers
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY start_at)
    QUALIFY version_no = 1 OR loyalty_tier IS DISTINCT FROM previous_tier
)
SELECT customer_id, start_at, lead(start_at) OVER periods AS end_at, loyalty_tier, previous_tier,
       coalesce(lead(version_no) OVER periods, versions + 1) - version_no AS version_count
FROM openings
WINDOW periods AS (PARTITION BY customer_id ORDER BY start_at)

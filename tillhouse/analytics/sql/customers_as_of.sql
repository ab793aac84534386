-- uses: silver_customers
SELECT * EXCLUDE (end_at) FROM silver_customers
WHERE start_at <= 1744588800000 AND coalesce(end_at > 1744588800000, true)

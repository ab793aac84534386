-- uses: silver_customers
WITH claims AS (
    SELECT "before".customer_id AS customer_id, ts_ms, "before" AS image
    FROM customers_feed
    WHERE ts_ms IS NOT NULL AND "before".customer_id IS NOT NULL
), compared AS (
    SELECT claims.customer_id, ts_ms,
           unnest(['email', 'loyalty_tier', 'country']) AS field_name,
           unnest([image.email, image.loyalty_tier, image.country]) AS before_value,
           unnest([history.email, history.loyalty_tier, history.country]) AS stored_value
    FROM claims LEFT JOIN silver_customers history
        ON history.customer_id = claims.customer_id AND start_at < ts_ms AND coalesce(end_at >= ts_ms, true)
)
SELECT DISTINCT * FROM compared WHERE before_value IS NOT NULL AND before_value IS DISTINCT FROM stored_value

-- uses: bronze_orders
SELECT order_id, customer_id,
       CASE WHEN "timestamp" ~ '.*[+-]\d\d:\d\d'
            THEN timezone('UTC', try_cast("timestamp" AS timestamptz))
            ELSE try_cast("timestamp" AS timestamp) END AS "timestamp",
       sales_channel, currency, batch_no
FROM bronze_orders
WHERE NOT is_quarantined

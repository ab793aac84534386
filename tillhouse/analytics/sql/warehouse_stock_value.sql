-- uses: latest_stock, silver_products
SELECT warehouse_id, category, count(*) AS product_count, count(*) - count(price_usd) AS unpriced_count,
       coalesce(sum(quantity_available), 0)::bigint AS units,
       coalesce(sum(quantity_available * price_usd), 0) AS value_usd,
       min(snapshot_date) AS oldest_snapshot
FROM latest_stock LEFT JOIN silver_products USING (product_id)
GROUP BY ALL

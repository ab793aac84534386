-- uses: bronze_inventory
SELECT * EXCLUDE (is_quarantined) REPLACE (try_cast(snapshot_date AS date) AS snapshot_date)
FROM bronze_inventory
WHERE NOT is_quarantined

-- uses: archived_records
-- A cast alone would also take words such as nan and inf, which a CSV number cannot be spelled as.
SELECT file_path, fields[1] AS product_id, fields[2] AS sku, fields[3] AS name, fields[4] AS category,
       numbers[5] AS weight_kg, numbers[6] AS price_usd
FROM (
    SELECT *, [
        if(regexp_matches(field, '\d|^NaN$|^-?Inf(inity)?$'), try_cast(field AS double), NULL) FOR field IN fields
    ] AS numbers
    FROM archived_records
    WHERE feed = 'products'
)

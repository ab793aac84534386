-- uses: archived_records
SELECT file_path, document ->> 'op' AS op,
       CASE WHEN json_type(document, '$.ts_ms') LIKE '%BIGINT' THEN try_cast(document ->> 'ts_ms' AS bigint) END
           AS ts_ms,
       images[1] AS "before", images[2] AS "after"
FROM (
    SELECT *, [
        CASE WHEN json_type(image) = 'OBJECT' THEN {
            customer_id: image ->> 'customer_id', email: image ->> 'email',
            first_name: image ->> 'first_name', last_name: image ->> 'last_name',
            registration_date: image ->> 'registration_date', loyalty_tier: image ->> 'loyalty_tier',
            country: image ->> 'country',
            is_active: if(json_type(image, '$.is_active') = 'BOOLEAN', (image ->> 'is_active') = 'true', NULL),
            updated_at: image ->> 'updated_at'
        } END
        FOR image IN [json_extract(document, '$.before'), json_extract(document, '$.after')]
    ] AS images
    FROM archived_records
    WHERE feed = 'customers'
)

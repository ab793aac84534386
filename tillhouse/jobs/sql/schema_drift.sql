-- uses: feed_formats
WITH layouts (feed, prefix, declared) AS (
    VALUES ('orders', '', 'order_id,customer_id,timestamp,sales_channel,currency'),
           ('order_items', '', 'order_item_id,order_id,product_id,sku,quantity,unit_price'),
           ('products', '', 'product_id,sku,name,category,weight_kg,price_usd'),
           ('inventory', '', 'snapshot_id,snapshot_date,product_id,sku,warehouse_id,'
               || 'quantity_on_hand,quantity_reserved,quantity_available'),
           ('clickstream', '', 'event_id,session_id,customer_id,event_type,event_timestamp,'
               || 'product_id,page_url,referrer,device_type,order_id'),
           ('customers', '', 'op,ts_ms,before,after')
    UNION ALL SELECT 'customers', unnest(['before.', 'after.']),
        'customer_id,email,first_name,last_name,registration_date,loyalty_tier,country,is_active,updated_at'
), lines AS (
    SELECT *, if(json_valid(line_text), line_text, 'null')::json AS document, '$' || rtrim('.' || prefix, '.') AS path,
           len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) AS fields
    FROM landing_lines JOIN feed_formats USING (feed) JOIN layouts USING (feed)
    WHERE trim(line_text, ' ') != ''
), members AS (
    SELECT *, unnest(list_distinct(present || expected)) AS member
    FROM (
        SELECT *, json_keys(document, path) AS present, string_split(declared, ',') AS expected
        FROM lines WHERE format = 'json' AND json_type(document, path) = 'OBJECT'
    )
), findings AS (
    SELECT feed, batch_no, file_path, 'changed_header' AS drift, line_text AS detail
    FROM lines WHERE format = 'csv' AND line_no = 1 AND line_text != declared
    UNION ALL SELECT feed, batch_no, file_path, 'field_count', fields::text
    FROM lines WHERE format = 'csv' AND line_no != 1 AND fields != len(string_split(declared, ','))
    UNION ALL SELECT feed, batch_no, file_path, 'not_an_object', ''
    FROM lines WHERE format = 'json' AND prefix = '' AND json_type(document) != 'OBJECT'
    UNION ALL SELECT feed, batch_no, file_path, 'unknown_member', prefix || member
    FROM members WHERE NOT list_contains(expected, member)
    UNION ALL SELECT feed, batch_no, file_path, 'missing_member', prefix || member
    FROM members WHERE NOT list_contains(present, member)
)
SELECT feed, batch_no, drift, detail, count(*) AS line_count, min(file_path) AS example_file
FROM findings
GROUP BY ALL

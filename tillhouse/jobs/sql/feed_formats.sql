SELECT * FROM (
    VALUES ('customers', 'json'), ('orders', 'csv'), ('order_items', 'csv'),
           ('products', 'csv'), ('inventory', 'csv'), ('clickstream', 'json')
) feeds (feed, format)

-- uses: basket_members
WITH RECURSIVE total AS (
    SELECT count(DISTINCT order_id) AS n FROM basket_members
), occurrences AS (
    SELECT order_id, [product_id] AS items FROM basket_members
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM occurrences JOIN basket_members USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= (SELECT greatest(10, n / 100000) FROM total)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::int AS set_size, count(*) AS baskets,
       baskets / (SELECT n FROM total) AS support
FROM occurrences
WHERE len(items) > 1
GROUP BY items

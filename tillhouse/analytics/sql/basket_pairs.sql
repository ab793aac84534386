-- uses: basket_members
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.holding AS confidence_a_b, baskets / b.holding AS confidence_b_a,
       baskets * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.holding * b.holding) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING baskets >= 3

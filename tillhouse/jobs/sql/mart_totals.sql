-- uses: gold_customer_360, gold_product_performance, gold_web_conversions
SELECT (SELECT count(*) FROM gold_customer_360) AS customers,
       (SELECT coalesce(sum(order_count), 0)::bigint FROM gold_customer_360) AS order_count,
       (SELECT coalesce(sum(lifetime_value_zar), 0) FROM gold_customer_360) AS lifetime_value_zar,
       (SELECT count(*) FROM gold_product_performance) AS products,
       (SELECT coalesce(sum(units_sold), 0)::bigint FROM gold_product_performance) AS units_sold,
       (SELECT count(*) FROM gold_product_performance WHERE stockout_risk) AS products_at_risk,
       (SELECT coalesce(sum(total_click_events), 0)::bigint FROM gold_web_conversions) AS total_click_events,
       (SELECT coalesce(sum(successful_purchases), 0)::bigint FROM gold_web_conversions)
           AS successful_purchases

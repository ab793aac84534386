-- uses: gold_customer_360
SELECT (row_number() OVER (ORDER BY round(lifetime_value_zar, 4) DESC, customer_id))::int AS "position",
       customer_id, loyalty_tier, country, lifetime_value_zar, order_count,
       lifetime_value_zar / nullif(sum(lifetime_value_zar) OVER (), 0) AS value_share
FROM gold_customer_360
WHERE lifetime_value_zar IS NOT NULL
QUALIFY "position" <= 100

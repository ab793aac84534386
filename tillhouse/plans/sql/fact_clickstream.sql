-- uses: silver_clickstream
SELECT * EXCLUDE (page_url) FROM silver_clickstream

SELECT op, ts_ms, "before", "after", batch_no,
       "after".customer_id IS NULL OR "after".email IS NULL
           OR coalesce("after".loyalty_tier NOT IN ('bronze', 'silver', 'gold'), false) AS is_quarantined
FROM customers_feed

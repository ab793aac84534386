"""Registry of the streaming jobs that maintain the live tables, keyed by output table name."""

from tillhouse.streaming import counters, events, products

LIVE_JOBS = {
    "live_delivery_quality": counters.watch_delivery_quality,
    "live_hourly_conversions": counters.track_hourly_conversions,
    "live_category_traffic": counters.track_category_traffic,
    "live_unique_events": events.keep_unique_events,
    "live_customer_visits": events.track_visits,
    "live_confirmed_purchases": events.confirm_purchases,
    "live_stock_alerts": products.watch_stock,
    "live_product_sales": products.track_product_sales,
}

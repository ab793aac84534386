"""Silver-layer transformations shared by the streaming jobs and batch reports.

The functions accept batch or streaming feed rows, apply the feed's validation rules and preserve lineage columns.
Rows already validated by a warehouse use their stored quarantine flag, because its rules may have been changed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tillhouse.functions.times import parse_date, parse_time, utc_date
from tillhouse.operators.changes import CurrentState, History
from tillhouse.operators.rules import IS_QUARANTINED, Rules, passes
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    CUSTOMER_IMAGE,
    CUSTOMERS,
    INVENTORY,
    LINEAGE,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)

CUSTOMER_HISTORY = History(
    keys=["customer_id"],
    sequence="ts_ms",
    fields=[name for name in CUSTOMER_IMAGE if name != "customer_id"],
    precedence=["batch_no"],
)
ORDER_HISTORY = History(
    keys=["order_id"],
    sequence="timestamp",
    fields=["customer_id", "sales_channel", "currency"],
    precedence=["batch_no"],
)
CURRENT_PRODUCTS = CurrentState(
    keys=["product_id"],
    order=["batch_no", "sku", "name", "category", "weight_kg", "price_usd"],
)
# A substitution with a greater SKU takes precedence over batch order; for the same SKU, the latest batch wins.
CURRENT_LINES = CurrentState(
    keys=["order_item_id"],
    order=["sku", "batch_no", "order_id", "product_id", "quantity", "unit_price"],
)

# Spark sorts NaN above infinity, so this is true if and only if the total is finite.
LINE_CHECK = {"line_total_matches": "abs(quantity * unit_price) < double('infinity')"}


def business_rules(as_of: date) -> dict[str, Rules]:
    """Return the business rules reported per silver table. Only the line check excludes rows from the marts."""
    return {
        "silver_customers": {
            "valid_loyalty_tier": "loyalty_tier IN ('bronze', 'silver', 'gold')",
            "registration_not_future": f"registration_date <= TIMESTAMP '{as_of.isoformat()} 00:00:00Z'",
        },
        "silver_orders": {
            "valid_order": "order_id IS NOT NULL AND customer_id IS NOT NULL"
        },
        "silver_order_items_all": LINE_CHECK,
        "silver_products": {"retail_above_cost": "price_usd > weight_kg"},
        "silver_inventory": {
            "available_matches": "quantity_available = try_subtract(quantity_on_hand, quantity_reserved)",
            "reserved_not_exceeding": "quantity_reserved <= quantity_on_hand",
        },
        "silver_clickstream": {
            "purchase_has_order": "event_type != 'purchase' OR order_id IS NOT NULL",
            "product_event_has_product": (
                "event_type NOT IN ('product_view', 'add_to_cart') OR product_id IS NOT NULL"
            ),
        },
    }


def _valid(rows: DataFrame, feed: Feed) -> DataFrame:
    is_valid = (
        ~col(IS_QUARANTINED) if IS_QUARANTINED in rows.columns else passes(feed.gate)
    )
    return rows.where(is_valid).select(*feed.columns, *_lineage_columns(rows))


def _lineage_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name in LINEAGE]


def flatten_customers(envelopes: DataFrame) -> DataFrame:
    """Flatten each valid CDC envelope to its after image, with parsed timestamps, plus ``op`` and ``ts_ms``."""
    flattened = _valid(envelopes, CUSTOMERS).select(
        "after.*", "op", "ts_ms", *_lineage_columns(envelopes)
    )
    return flattened.withColumns(
        {name: parse_time(name) for name in ("registration_date", "updated_at")}
    )


def customer_changes(envelopes: DataFrame) -> DataFrame:
    """Return valid customer changes with a non-null ``ts_ms``. Deletes have no after image and are ignored."""
    return flatten_customers(envelopes).where(isnotnull("ts_ms")).drop("op")


def conform_orders(rows: DataFrame) -> DataFrame:
    """Return valid order rows with a parsed timestamp, which is null if parsing fails."""
    return _valid(rows, ORDERS).withColumn("timestamp", parse_time("timestamp"))


def order_changes(rows: DataFrame) -> DataFrame:
    """Return valid order rows that have a timestamp to sequence the history by."""
    return conform_orders(rows).where(isnotnull("timestamp"))


def product_changes(rows: DataFrame) -> DataFrame:
    """Return valid catalog rows, the candidates for each product's current version."""
    return _valid(rows, PRODUCTS)


def line_changes(rows: DataFrame) -> DataFrame:
    """Return valid order lines with a non-null SKU, the candidates for each line's current version."""
    return _valid(rows, ORDER_ITEMS).where(isnotnull("sku"))


def conform_events(rows: DataFrame) -> DataFrame:
    """Return valid events, including duplicates, with a parsed timestamp and date; both are null if parsing fails."""
    events = _valid(rows, CLICKSTREAM).withColumn(
        "event_timestamp", parse_time("event_timestamp")
    )
    return events.withColumn("event_date", utc_date("event_timestamp"))


def conform_snapshots(rows: DataFrame) -> DataFrame:
    """Return valid inventory snapshots, including duplicates, with a parsed date, which is null if parsing fails."""
    return _valid(rows, INVENTORY).withColumn(
        "snapshot_date", parse_date("snapshot_date")
    )


def is_clean_line() -> Column:
    """Return whether an order line passes the line check; never null."""
    return passes(LINE_CHECK).eqNullSafe(True)


def is_event_type(event_type: str) -> Column:
    """Return whether an event's type exactly matches ``event_type``."""
    return col("event_type") == event_type

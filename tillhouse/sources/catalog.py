"""Definitions of all warehouse tables: names, descriptions, schemas and keys."""

from tillhouse.operators.changes import END_MARKER, OMITTED
from tillhouse.operators.rules import FAILED_RULES, IS_QUARANTINED
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    CUSTOMER_IMAGE,
    CUSTOMERS,
    DELIVERY,
    FEEDS,
    INVENTORY,
    LINEAGE,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
    text,
)
from tillhouse.sources.formats import UNPARSED
from tillhouse.sources.sinks import APPEND_NO, SinkDefinition
from tillhouse.sources.tables import TableDefinition


def _counts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


CUSTOMER_COLUMNS = {
    **CUSTOMER_IMAGE,
    "registration_date": "timestamp",
    "updated_at": "timestamp",
}
ORDER_COLUMNS = {**ORDERS.columns, "timestamp": "timestamp"}
EVENT_COLUMNS = {**CLICKSTREAM.columns, "event_timestamp": "timestamp"}
SNAPSHOT_COLUMNS = {**INVENTORY.columns, "snapshot_date": "date"}

_RULE_COUNT_COLUMNS = {"rule": "string", **_counts("checked_rows", "failed_rows")}
_CONVERSION_COLUMNS = {
    **_counts("total_click_events", "successful_purchases"),
    "conversion_rate_percentage": "double",
}


def _expectations(table_name: str) -> TableDefinition:
    description = (
        f"Failures per rule among the rows that each micro-batch wrote to {table_name}."
    )
    return TableDefinition(
        f"{table_name}_expectations",
        description,
        {"step": "bigint", **_RULE_COUNT_COLUMNS},
    )


def _bronze_definitions(feed: Feed) -> list[SinkDefinition | TableDefinition]:
    """Return the bronze table definitions for a feed.

    The data is stored once, partitioned by the quarantine flag. The valid and quarantined tables are those partitions.
    """
    name = f"bronze_{feed.name}"
    columns = {
        **feed.columns,
        **LINEAGE,
        **text(UNPARSED, FAILED_RULES),
        IS_QUARANTINED: "boolean",
    }
    views = [
        (name, f"Every {feed.name} record as it arrived, with its lineage.", "true"),
        (
            f"{name}_valid",
            f"The {feed.name} records that passed the gate.",
            f"NOT {IS_QUARANTINED}",
        ),
        (
            f"{name}_quarantined",
            f"The {feed.name} records that failed the gate.",
            IS_QUARANTINED,
        ),
    ]
    tables = [
        SinkDefinition(view, desc, columns, name, [IS_QUARANTINED], predicate)
        for view, desc, predicate in views
    ]
    return [*tables, _expectations(name)]


def _rejected(feed: Feed) -> TableDefinition:
    description = f"The {feed.name} records that could not be merged, such as those without a sequence value."
    columns = {**feed.columns, **LINEAGE, FAILED_RULES: "string"}
    return TableDefinition(f"silver_{feed.name}_rejected", description, columns)


_SILVER = [
    TableDefinition(
        "silver_customers",
        "Every version of every customer, in force from start_at until before end_at (epoch milliseconds).",
        {**CUSTOMER_COLUMNS, **_counts("start_at", "end_at")},
        keys=["customer_id", END_MARKER],
        bookkeeping={
            "ts_ms": "bigint",
            **DELIVERY,
            OMITTED: "array<boolean>",
            END_MARKER: "struct<end_at: bigint>",
        },
        bucket_by=["customer_id", END_MARKER],
    ),
    TableDefinition(
        "silver_orders",
        "Every version of every order, in force from start_at until before end_at, with its lineage.",
        {**ORDER_COLUMNS, "start_at": "timestamp", "end_at": "timestamp", **LINEAGE},
        keys=["order_id", END_MARKER],
        bookkeeping={
            OMITTED: "array<boolean>",
            END_MARKER: "struct<end_at: timestamp>",
        },
        bucket_by=["order_id", END_MARKER],
    ),
    TableDefinition(
        "silver_order_items_all",
        "The current row of every order line, before the check of its total.",
        {**ORDER_ITEMS.columns, **LINEAGE},
        keys=["order_item_id"],
        bucket_by=["order_item_id"],
    ),
    TableDefinition(
        "silver_products",
        "The current catalog: each product as its latest delivery described it.",
        PRODUCTS.columns,
        keys=["product_id"],
        enforce_keys=True,
        bucket_by=["product_id"],
        bookkeeping=DELIVERY,
    ),
    SinkDefinition(
        "silver_inventory",
        "Every valid stock count, with a real date.",
        SNAPSHOT_COLUMNS,
        "silver_inventory",
    ),
    SinkDefinition(
        "silver_clickstream",
        "Every valid storefront event, with a real time and its UTC date.",
        {**EVENT_COLUMNS, "event_date": "date"},
        stored_in="silver_clickstream",
        partition_by=["event_date", APPEND_NO],
    ),
]

_CHECKED_LINES = [
    TableDefinition(
        "silver_order_items",
        "The current order lines whose total is a finite number. The marts read these.",
        ORDER_ITEMS.columns,
        keys=["order_item_id"],
        enforce_keys=True,
        bucket_by=["order_item_id"],
    ),
    TableDefinition(
        "silver_order_items_quarantined",
        "The current order lines whose total cannot be computed, with their lineage.",
        {**ORDER_ITEMS.columns, **LINEAGE},
        keys=["order_item_id"],
    ),
]

_GOLD = [
    TableDefinition(
        "gold_customer_360",
        "Per current customer: lifetime value in ZAR, number of orders and days since the last one.",
        {
            **text("customer_id", "first_name", "last_name", "loyalty_tier", "country"),
            "lifetime_value_zar": "double",
            "order_count": "bigint",
            "last_order_date": "timestamp",
            "days_since_last_order": "int",
        },
    ),
    TableDefinition(
        "gold_product_performance",
        "Per current product: units sold, revenue in USD, stock over all warehouses and stock-out risk.",
        {
            **text("product_id", "sku", "name", "category"),
            "units_sold": "bigint",
            "revenue_usd": "double",
            "current_stock": "bigint",
            "stockout_risk": "boolean",
        },
    ),
    TableDefinition(
        "gold_web_conversions",
        "Per device type: storefront events, purchases, and purchases as a percentage of events.",
        {"device_type": "string", **_CONVERSION_COLUMNS},
    ),
]

_STAR = [
    TableDefinition(
        "dim_customers",
        "The current version of every customer.",
        text(
            "customer_id", "email", "first_name", "last_name", "loyalty_tier", "country"
        ),
    ),
    TableDefinition(
        "dim_products", "The current version of every product.", PRODUCTS.columns
    ),
    TableDefinition(
        "fact_orders",
        "Every clean order line with the customer, time and currency of its order, priced in ZAR.",
        {
            **text("order_item_id", "order_id", "customer_id", "product_id"),
            "timestamp": "timestamp",
            "sales_channel": "string",
            "quantity": "bigint",
            "unit_price": "double",
            "currency": "string",
            "exchange_rate": "double",
            "total_zar": "double",
        },
    ),
    TableDefinition(
        "fact_inventory",
        "Every stock count of a product in a warehouse.",
        {
            "snapshot_id": "string",
            "snapshot_date": "date",
            **text("product_id", "warehouse_id"),
            **_counts("qty_on_hand", "qty_reserved", "qty_avail"),
        },
    ),
    TableDefinition(
        "fact_clickstream",
        "Every storefront event.",
        {name: dtype for name, dtype in EVENT_COLUMNS.items() if name != "page_url"},
    ),
]

_REPORTS = [
    TableDefinition(
        "bronze_expectations",
        "Failures per feed and gate rule, over all rows.",
        {"feed": "string", **_RULE_COUNT_COLUMNS},
    ),
    TableDefinition(
        "silver_expectations",
        "Failures per silver table and business rule, over all rows.",
        {"table_name": "string", **_RULE_COUNT_COLUMNS},
    ),
    TableDefinition(
        "quality_history",
        "Per run, table and rule: failures over all rows so far, and their change since the run before.",
        {
            "run_no": "int",
            "table_name": "string",
            **_RULE_COUNT_COLUMNS,
            "failed_change": "bigint",
        },
    ),
    TableDefinition(
        "replayed_order_items",
        "The quarantined order lines that were repaired and sent again, with their original lineage.",
        {**ORDER_ITEMS.columns, **LINEAGE, "replay_no": "bigint"},
    ),
    TableDefinition(
        "product_recommendations",
        "The products to recommend to each buyer, best first.",
        {
            "customer_id": "string",
            "position": "int",
            "product_id": "string",
            "score": "double",
        },
    ),
]

_LIVE = [
    TableDefinition(
        "live_delivery_quality",
        "Per feed and delivery: rows, quarantined rows, and an alert if their share is too high.",
        {
            "feed": "string",
            **_counts("batch_no", "raw_rows", "quarantined_rows"),
            "quarantine_rate": "double",
            "alert": "boolean",
        },
        keys=["feed", "batch_no"],
    ),
    TableDefinition(
        "live_hourly_conversions",
        "Per UTC hour and device type: events, purchases and conversion.",
        {"hour_start": "timestamp", "device_type": "string", **_CONVERSION_COLUMNS},
        keys=["hour_start", "device_type"],
    ),
    TableDefinition(
        "live_category_traffic",
        "Per UTC date and product category: views and cart adds.",
        {"event_date": "date", "category": "string", **_counts("views", "cart_adds")},
        keys=["event_date", "category"],
    ),
    TableDefinition(
        "live_unique_events",
        "The first copy of every storefront event.",
        {**EVENT_COLUMNS, **DELIVERY},
        keys=["event_id"],
        bucket_by=["event_id"],
    ),
    TableDefinition(
        "live_customer_visits",
        "The spells of activity of every customer on the storefront.",
        {
            "customer_id": "string",
            "started_at": "timestamp",
            "ended_at": "timestamp",
            **_counts("event_count", "purchase_count"),
        },
        keys=["customer_id", "started_at"],
        bucket_by=["customer_id"],
    ),
    TableDefinition(
        "live_order_sightings",
        "Every distinct purchase event, and order row (without event_id), kept for partners that come later.",
        {"order_id": "string", "seen_at": "timestamp", "event_id": "string"},
        bookkeeping={"_hour": "bigint"},
        bucket_by=["order_id", "_hour"],
    ),
    TableDefinition(
        "live_confirmed_purchases",
        "Purchase events with the order rows that confirm them.",
        {
            "event_id": "string",
            "purchased_at": "timestamp",
            "order_id": "string",
            "ordered_at": "timestamp",
            "delay_micros": "bigint",
        },
    ),
    TableDefinition(
        "live_stock_reports",
        "The latest stock count of each product and warehouse within each part of a delivery.",
        {
            **text("product_id", "warehouse_id", "snapshot_id"),
            "snapshot_date": "date",
            **_counts("quantity_available", "batch_no"),
        },
        bookkeeping={"_step": "bigint"},
        bucket_by=["product_id"],
    ),
    TableDefinition(
        "live_stock_alerts",
        "Every delivery after which a product ran low or recovered.",
        {
            "product_id": "string",
            **DELIVERY,
            "state": "string",
            "current_stock": "bigint",
        },
        keys=["product_id", "batch_no"],
        bucket_by=["product_id"],
    ),
    TableDefinition(
        "live_order_items",
        "The order lines that live_product_sales currently stands on.",
        {**ORDER_ITEMS.columns, **DELIVERY},
        keys=["order_item_id"],
        bucket_by=["order_item_id"],
    ),
    TableDefinition(
        "live_product_sales",
        "Per product: clean lines, units and revenue in USD.",
        {
            "product_id": "string",
            **_counts("line_count", "units_sold"),
            "revenue_usd": "double",
        },
        keys=["product_id"],
        bookkeeping={"_fixed_revenue": "decimal(37,12)", "_outsized_revenue": "double"},
        bucket_by=["product_id"],
    ),
]

TABLES = {
    table.name: table
    for table in (
        *[table for feed in FEEDS for table in _bronze_definitions(feed)],
        *_SILVER,
        *_CHECKED_LINES,
        *[_expectations(table.name) for table in _SILVER],
        *map(_rejected, (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)),
        *_GOLD,
        *_STAR,
        *_REPORTS,
        *_LIVE,
    )
}

"""The retailer's six source feeds: file formats, schemas and structural validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass

from tillhouse.operators.rules import Rules

# Ordered mapping of column names to Spark SQL types.
Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def text(*names: str) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


def cdc_envelope_columns(image_columns: Columns) -> dict[str, str]:
    """Return the CDC envelope columns: operation, timestamp in epoch milliseconds, and before/after row images."""
    image_type = f"struct<{to_ddl(image_columns)}>"
    return {
        "op": "string",
        "ts_ms": "bigint",
        "before": image_type,
        "after": image_type,
    }


@dataclass(frozen=True, eq=False)
class Feed:
    """A stream of source files with a shared schema. Rows that fail a validation rule in ``gate`` are quarantined."""

    name: str
    format: str
    columns: Columns
    gate: Rules


# Source system schemas, with columns in file order, and the validation rules each row must pass.
CUSTOMER_IMAGE = {
    **text(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "registration_date",
        "loyalty_tier",
        "country",
    ),
    "is_active": "boolean",
    "updated_at": "string",
}
CUSTOMERS = Feed(
    "customers",
    "json",
    cdc_envelope_columns(CUSTOMER_IMAGE),
    gate={
        "valid_customer_id": "after.customer_id IS NOT NULL",
        "valid_email": "after.email IS NOT NULL",
        "valid_loyalty_tier": "after.loyalty_tier IS NULL OR after.loyalty_tier IN ('bronze', 'silver', 'gold')",
    },
)
ORDERS = Feed(
    "orders",
    "csv",
    text("order_id", "customer_id", "timestamp", "sales_channel", "currency"),
    gate={
        "valid_order_id": "order_id IS NOT NULL",
        "valid_customer_ref": "customer_id IS NOT NULL",
    },
)
ORDER_ITEMS = Feed(
    "order_items",
    "csv",
    {
        **text("order_item_id", "order_id", "product_id", "sku"),
        "quantity": "bigint",
        "unit_price": "double",
    },
    gate={
        "valid_order_item_id": "order_item_id IS NOT NULL",
        "valid_order_ref": "order_id IS NOT NULL",
        "valid_product_ref": "product_id IS NOT NULL",
        "valid_quantity": "quantity IS NULL OR quantity > 0",
    },
)
PRODUCTS = Feed(
    "products",
    "csv",
    {
        **text("product_id", "sku", "name", "category"),
        "weight_kg": "double",
        "price_usd": "double",
    },
    gate={"valid_product_id": "product_id IS NOT NULL", "valid_sku": "sku IS NOT NULL"},
)
INVENTORY = Feed(
    "inventory",
    "csv",
    {
        **text("snapshot_id", "snapshot_date", "product_id", "sku", "warehouse_id"),
        "quantity_on_hand": "bigint",
        "quantity_reserved": "bigint",
        "quantity_available": "bigint",
    },
    gate={
        "valid_snapshot_id": "snapshot_id IS NOT NULL",
        "valid_product_ref": "product_id IS NOT NULL",
        "valid_quantity_on_hand": "quantity_on_hand IS NULL OR quantity_on_hand >= 0",
    },
)
CLICKSTREAM = Feed(
    "clickstream",
    "json",
    text(
        "event_id",
        "session_id",
        "customer_id",
        "event_type",
        "event_timestamp",
        "product_id",
        "page_url",
        "referrer",
        "device_type",
        "order_id",
    ),
    gate={
        "valid_event_id": "event_id IS NOT NULL",
        "valid_event_type": "event_type IS NOT NULL",
        "valid_event_timestamp": "event_timestamp IS NOT NULL",
    },
)

FEEDS = (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS, INVENTORY, CLICKSTREAM)

# Lineage columns: batch number (higher means later), source file and ingestion timestamp.
DELIVERY = {"batch_no": "bigint"}
LINEAGE = {**DELIVERY, "_source_file": "string", "_ingested_at": "timestamp"}

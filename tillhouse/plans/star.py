"""The star schema for BI tools: two dimensions, three fact tables and their primary and foreign key checks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import union_all
from tillhouse.operators.keys import key_counts, find_orphan_keys
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import RetailData, open_retail
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.warehouse import Warehouse, resolve_warehouse

PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "fact_orders": "order_item_id",
    "fact_inventory": "snapshot_id",
    "fact_clickstream": "event_id",
}
_STOCK_MEASURES = {
    "quantity_on_hand": "qty_on_hand",
    "quantity_reserved": "qty_reserved",
    "quantity_available": "qty_avail",
}
# Publishing projects each source onto the table's declared columns.
_SOURCES = {
    "dim_customers": lambda data: data.customers(),
    "dim_products": lambda data: data.products(),
    "fact_orders": lambda data: data.sold_lines(),
    "fact_inventory": lambda data: data.snapshots().withColumnsRenamed(_STOCK_MEASURES),
    "fact_clickstream": lambda data: data.events(),
}


def publish_table(warehouse: Warehouse, data: RetailData, name: str) -> DataFrame:
    """Overwrite one star schema table and return the stored result."""
    return warehouse.publish(name, _SOURCES[name](data))


def publish_star(warehouse: Warehouse, data: RetailData) -> DataFrame:
    """Overwrite all five tables and report whether each primary key is unique. No rows are dropped."""
    run_concurrently(
        warehouse.spark,
        [partial(publish_table, warehouse, data, name) for name in PRIMARY_KEYS],
    )
    return count_keys(warehouse, PRIMARY_KEYS).withColumn(
        "key_is_unique", col("row_count") == col("key_count")
    )


def count_keys(warehouse: Warehouse, key_by_table: Mapping[str, str]) -> DataFrame:
    """Count rows and distinct keys per stored table, given a mapping of table name to key column."""
    return union_all(
        key_counts(warehouse.read(name), key).select(lit(name).alias("table_name"), "*")
        for name, key in key_by_table.items()
    )


def star_schema_publish(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the five star schema tables and check their primary keys."""
    return publish_star(
        resolve_warehouse(spark, root, environment),
        open_retail(spark, data_dir, parameters),
    )


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the customer dimension: the current version of each customer, including inactive customers."""
    return publish_table(
        resolve_warehouse(spark, root, environment),
        open_retail(spark, data_dir),
        "dim_customers",
    )


def dim_products(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the product dimension: the current catalog."""
    return publish_table(
        resolve_warehouse(spark, root, environment),
        open_retail(spark, data_dir),
        "dim_products",
    )


def fact_orders(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the sales fact table: clean lines joined to their current orders, priced in ZAR."""
    return publish_table(
        resolve_warehouse(spark, root, environment),
        open_retail(spark, data_dir, parameters),
        "fact_orders",
    )


def fact_inventory(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the inventory fact table: all valid snapshots for each product and warehouse."""
    return publish_table(
        resolve_warehouse(spark, root, environment),
        open_retail(spark, data_dir),
        "fact_inventory",
    )


def fact_clickstream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish the clickstream fact table: all valid events, without the URL column."""
    return publish_table(
        resolve_warehouse(spark, root, environment),
        open_retail(spark, data_dir),
        "fact_clickstream",
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer, product and order foreign keys that have no parent row in the star schema."""
    data = open_retail(spark, data_dir)
    sales_keys = materialize(
        data.sold_lines().select("order_id", "customer_id", "product_id")
    )
    children = {
        "fact_orders": sales_keys.select("customer_id", "product_id"),
        "fact_inventory": data.snapshots().select("product_id"),
        "fact_clickstream": data.events().select(
            "customer_id", "product_id", "order_id"
        ),
        "silver_order_items": data.lines().select("order_id"),
    }
    parents = [
        data.customers().select("customer_id"),
        data.products().select("product_id"),
        sales_keys.select("order_id"),
    ]
    return find_orphan_keys(children, parents)

"""The gold layer: customer value, product performance and web conversion."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    zeroifnull,
)

from tillhouse.functions.numbers import percentage
from tillhouse.functions.times import utc_date
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.pricing import line_total
from tillhouse.plans.retail import RetailData, StoredRetailData, open_retail
from tillhouse.plans.silver import is_event_type
from tillhouse.plans.stock import with_current_stock
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse, resolve_warehouse


def summarize_customers(
    customers: DataFrame, sold_orders: DataFrame, as_of: date, count_lines: bool = False
) -> DataFrame:
    """Aggregate spend, order count and recency per customer. All are null for customers with no purchases.

    With ``count_lines``, ``order_count`` counts order lines instead of orders.
    """
    order_metrics = sold_orders.groupBy("customer_id").agg(
        F.sum("total_zar").alias("lifetime_value_zar"),
        (F.sum("line_count") if count_lines else count("*")).alias("order_count"),
        F.max("timestamp").alias("last_order_date"),
        datediff(lit(as_of), utc_date(F.max("timestamp"))).alias(
            "days_since_last_order"
        ),
    )
    profiles = customers.select(
        "customer_id", "first_name", "last_name", "loyalty_tier", "country"
    )
    return profiles.join(order_metrics, "customer_id", "left")


def summarize_products(
    products: DataFrame, lines: DataFrame, snapshots: DataFrame, stockout_threshold: int
) -> DataFrame:
    """Aggregate sales and stock per product, including order lines that have no matching order."""
    sales = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_total()).alias("usd")
    )
    product_sales = products.join(sales, "product_id", "left").select(
        "product_id",
        "sku",
        "name",
        "category",
        zeroifnull("units").alias("units_sold"),
        zeroifnull("usd").alias("revenue_usd"),
    )
    return with_current_stock(product_sales, snapshots).withColumn(
        "stockout_risk", col("current_stock") < stockout_threshold
    )


def summarize_conversions(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate event count, purchase count and conversion percentage per group, for batch or streaming input."""
    counts = events.groupBy(*group_cols).agg(
        count("*").alias("total_click_events"),
        count_if(is_event_type("purchase")).alias("successful_purchases"),
    )
    return counts.withColumn(
        "conversion_rate_percentage",
        percentage("successful_purchases", "total_click_events"),
    )


def customer_mart(data: RetailData) -> DataFrame:
    """Build the ``gold_customer_360`` mart."""
    return summarize_customers(
        data.customers(), data.sold_orders(), data.parameters.as_of
    )


def get_buyers(data: RetailData) -> DataFrame:
    """Return the ``gold_customer_360`` rows for customers with at least one purchase."""
    return customer_mart(data).where(isnotnull("order_count"))


def product_mart(data: RetailData) -> DataFrame:
    """Build the ``gold_product_performance`` mart."""
    return summarize_products(
        data.products(),
        data.lines(),
        data.snapshots(),
        data.parameters.stockout_threshold,
    )


def web_mart(data: RetailData) -> DataFrame:
    """The rows of ``gold_web_conversions``."""
    return summarize_conversions(data.events(), "device_type")


MARTS = {
    "gold_customer_360": customer_mart,
    "gold_product_performance": product_mart,
    "gold_web_conversions": web_mart,
}


def refresh_marts(warehouse: Warehouse, parameters: Parameters = DEFAULTS) -> None:
    """Rebuild and overwrite the three marts from the warehouse's silver tables."""
    data = StoredRetailData(warehouse, parameters)
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.publish, name, mart(data)) for name, mart in MARTS.items()],
    )


def gold_customer_360(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish each current customer's lifetime value in ZAR, order count and days since the last order."""
    mart = customer_mart(open_retail(spark, data_dir, parameters))
    return resolve_warehouse(spark, root, environment).publish(
        "gold_customer_360", mart
    )


def gold_product_performance(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish each product's units sold, revenue, stock across all warehouses and stockout risk."""
    mart = product_mart(open_retail(spark, data_dir, parameters))
    return resolve_warehouse(spark, root, environment).publish(
        "gold_product_performance", mart
    )


def gold_web_conversions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish clickstream event count, purchase count and conversion percentage per device type."""
    return resolve_warehouse(spark, root, environment).publish(
        "gold_web_conversions", web_mart(open_retail(spark, data_dir))
    )

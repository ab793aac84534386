"""Data access layer for the reports, backed by either a staging directory or a warehouse."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import HadoopFileSystem
from tillhouse.operators.changes import get_current_versions
from tillhouse.operators.rules import IS_QUARANTINED, Rules
from tillhouse.plans import pricing, silver
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.sources.catalog import (
    CUSTOMER_COLUMNS,
    EVENT_COLUMNS,
    ORDER_COLUMNS,
    SNAPSHOT_COLUMNS,
)
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from tillhouse.sources.staging import Staging
from tillhouse.sources.warehouse import Warehouse


class RetailData(ABC):
    """Interface to the feeds, silver tables and priced sales for one set of business ``parameters``."""

    def __init__(self, parameters: Parameters):
        self.parameters = parameters

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return all rows of a feed, before validation, with their ``batch_no``."""

    @abstractmethod
    def stream(self, feed: Feed) -> DataFrame:
        """Return the raw feed as a streaming DataFrame with lineage columns."""

    @abstractmethod
    def customer_history(self) -> DataFrame:
        """Return the SCD Type 2 customer history."""

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return the current version of each customer."""

    @abstractmethod
    def order_history(self) -> DataFrame:
        """Return the SCD Type 2 order history."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return the current version of each order."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return the current product catalog."""

    @abstractmethod
    def all_lines(self) -> DataFrame:
        """Return the current version of each order line with its ``batch_no``, even if it fails the line check."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the order lines that pass the line check."""

    @abstractmethod
    def events(self) -> DataFrame:
        """Return valid clickstream events, including duplicates, with their ``event_date``."""

    @abstractmethod
    def snapshots(self) -> DataFrame:
        """Return valid inventory snapshots, including duplicates."""

    def gate(self, feed: Feed) -> Rules:
        """Return the feed's validation rules."""
        return feed.gate

    def judged(self, feed: Feed) -> DataFrame:
        """Return the ``raw`` rows as input for the silver transformations, with the quarantine flag if stored."""
        return self.raw(feed)

    def silver_table(self, table_name: str) -> DataFrame:
        """Return a feed's silver table by table name."""
        readers = {
            "silver_customers": self.customer_history,
            "silver_orders": self.order_history,
            "silver_order_items_all": self.all_lines,
            "silver_products": self.products,
            "silver_inventory": self.snapshots,
            "silver_clickstream": self.events,
        }
        return readers[table_name]()

    def customer_changes(self) -> DataFrame:
        """Return valid customer CDC records, including partial updates and duplicates."""
        return silver.customer_changes(self.judged(CUSTOMERS))

    def timed_events(self, *required_cols: str) -> DataFrame:
        """Return events whose ``event_timestamp`` and ``required_cols`` are all non-null."""
        return self.events().where(
            " AND ".join(
                f"{name} IS NOT NULL" for name in (*required_cols, "event_timestamp")
            )
        )

    def sold_lines(self) -> DataFrame:
        """Return clean lines that have a matching order, priced in ZAR."""
        return pricing.price_lines(self.lines(), self.orders(), self.parameters)

    def sold_orders(self) -> DataFrame:
        """Return current orders that have clean lines, priced in ZAR."""
        return pricing.price_orders(self.lines(), self.orders(), self.parameters)


class StagedRetailData(RetailData):
    """Derives the silver tables from a staging directory on demand, reading only what a report needs."""

    def __init__(self, staging: Staging, parameters: Parameters = DEFAULTS):
        super().__init__(parameters)
        self.staging = staging

    def raw(self, feed: Feed) -> DataFrame:
        return self.staging.read(feed)

    def stream(self, feed: Feed) -> DataFrame:
        return self.staging.stream(feed)

    def customer_history(self) -> DataFrame:
        return silver.CUSTOMER_HISTORY.build(self.customer_changes()).select(
            *CUSTOMER_COLUMNS, "start_at", "end_at"
        )

    def customers(self) -> DataFrame:
        return silver.CUSTOMER_HISTORY.current(self.customer_changes()).select(
            *CUSTOMER_COLUMNS
        )

    def order_history(self) -> DataFrame:
        history = silver.ORDER_HISTORY.build(silver.order_changes(self.raw(ORDERS)))
        return history.select(*ORDER_COLUMNS, "start_at", "end_at")

    def orders(self) -> DataFrame:
        return silver.ORDER_HISTORY.current(
            silver.order_changes(self.raw(ORDERS))
        ).select(*ORDER_COLUMNS)

    def products(self) -> DataFrame:
        return silver.CURRENT_PRODUCTS.build(
            silver.product_changes(self.raw(PRODUCTS))
        ).drop("batch_no")

    def all_lines(self) -> DataFrame:
        return silver.CURRENT_LINES.build(silver.line_changes(self.raw(ORDER_ITEMS)))

    def lines(self) -> DataFrame:
        return self.all_lines().where(silver.is_clean_line()).drop("batch_no")

    def events(self) -> DataFrame:
        return silver.conform_events(self.raw(CLICKSTREAM)).select(
            *EVENT_COLUMNS, "event_date"
        )

    def snapshots(self) -> DataFrame:
        return silver.conform_snapshots(self.raw(INVENTORY)).select(*SNAPSHOT_COLUMNS)


class StoredRetailData(RetailData):
    """Reads the bronze and silver tables maintained by the warehouse jobs."""

    def __init__(self, warehouse: Warehouse, parameters: Parameters = DEFAULTS):
        super().__init__(parameters)
        self.warehouse = warehouse

    def raw(self, feed: Feed) -> DataFrame:
        return self.warehouse.read(f"bronze_{feed.name}").select(
            *feed.columns, "batch_no"
        )

    def gate(self, feed: Feed) -> Rules:
        return self.warehouse.gate(feed)

    def judged(self, feed: Feed) -> DataFrame:
        return self.warehouse.read(f"bronze_{feed.name}").select(
            *feed.columns, "batch_no", IS_QUARANTINED
        )

    def stream(self, feed: Feed) -> DataFrame:
        return self.warehouse.table(f"bronze_{feed.name}").stream()

    def customer_history(self) -> DataFrame:
        return self.warehouse.read("silver_customers")

    def customers(self) -> DataFrame:
        return get_current_versions(self.customer_history()).select(*CUSTOMER_COLUMNS)

    def order_history(self) -> DataFrame:
        return self.warehouse.read("silver_orders").select(
            *ORDER_COLUMNS, "start_at", "end_at"
        )

    def orders(self) -> DataFrame:
        return get_current_versions(self.order_history()).select(*ORDER_COLUMNS)

    def products(self) -> DataFrame:
        return self.warehouse.read("silver_products")

    def all_lines(self) -> DataFrame:
        return self.warehouse.read("silver_order_items_all").select(
            *ORDER_ITEMS.columns, "batch_no"
        )

    def lines(self) -> DataFrame:
        return self.warehouse.read("silver_order_items")

    def events(self) -> DataFrame:
        return self.warehouse.read("silver_clickstream")

    def snapshots(self) -> DataFrame:
        return self.warehouse.read("silver_inventory")


def open_retail(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> RetailData:
    """Open a staging directory or a warehouse's ``<root>/<environment>`` directory."""
    path = str(data_dir).rstrip("/")
    if HadoopFileSystem(spark).find(path, "tables/bronze_*") or HadoopFileSystem(
        spark
    ).find(path, "revisions/*.json"):
        root, _, environment = path.rpartition("/")
        return StoredRetailData(Warehouse(spark, root or ".", environment), parameters)
    return StagedRetailData(Staging(spark, path), parameters)

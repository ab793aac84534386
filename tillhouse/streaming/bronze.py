"""Exactly-once ingestion of landing files into bronze tables, split into valid and quarantined rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.files import HadoopFileSystem
from tillhouse.operators.joins import union_all
from tillhouse.operators.rules import (
    FAILED_RULES,
    IS_QUARANTINED,
    to_flag_rules,
    flag_failures,
    rule_report,
)
from tillhouse.plans.retail import open_retail
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse
from tillhouse.streaming.runner import run_available_now, run_foreach_batch


def append_new_files(
    warehouse: Warehouse, feed: Feed, progress_folder: str | None = None
) -> None:
    """Append the feed's new files to its bronze table, with lineage columns and validation results.

    The rows are written once, without a shuffle. The quarantine flag is the partition column, so the valid and
    quarantined tables are published by the same commit and their union always equals the raw table.
    """
    append_records(
        warehouse, feed, warehouse.landing.stream(feed), "landing", progress_folder
    )


def append_records(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    source: str,
    progress_folder: str | None = None,
) -> None:
    """Validate a stream of records and append it to the feed's bronze table. ``source`` must match the first load."""
    name = f"bronze_{feed.name}"
    fs = HadoopFileSystem(warehouse.spark)
    checkpoint_dir = progress_folder or warehouse.progress_folder(name)
    if not (source_markers := fs.find(checkpoint_dir, "from_*")):
        fs.make_folder(f"{checkpoint_dir}/from_{source}")
    elif source_markers != [f"from_{source}"]:
        raise ValueError(
            f"{name} is fed {source_markers[0].replace('_', ' ')}; rows from {source} could be doubled"
        )
    run_available_now(
        warehouse.table(name).writer(flag_failures(records, warehouse.gate(feed))),
        checkpoint_dir,
    )
    warehouse.announce(name, f"{name}_valid", f"{name}_quarantined")


def record_gate_failures(warehouse: Warehouse, feed: Feed) -> None:
    """Record failure counts per validation rule for the bronze rows added since the last run."""
    name = f"bronze_{feed.name}_expectations"
    rules = to_flag_rules(warehouse.gate(feed))

    def write_failure_counts(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(name).write(
            batch_id, rule_report(batch_df, rules).withColumn("step", lit(batch_id))
        )

    validation_results = (
        warehouse.table(f"bronze_{feed.name}").stream().select(FAILED_RULES)
    )
    run_foreach_batch(
        validation_results, warehouse.progress_folder(name), write_failure_counts
    )


def ingest_feed(warehouse: Warehouse, feed: Feed) -> None:
    """Update one feed's bronze tables and rule failure counts from its landing folder."""
    append_new_files(warehouse, feed)
    record_gate_failures(warehouse, feed)


def ingest(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Ingest the feeds concurrently. Feeds without new files are left unchanged."""
    run_concurrently(
        warehouse.spark, [partial(ingest_feed, warehouse, feed) for feed in feeds]
    )


def count_routes(bronze_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the raw, valid and quarantined rows in each group."""
    return bronze_df.groupBy(*group_cols).agg(
        count("*").alias("raw_rows"),
        count_if(~col(IS_QUARANTINED)).alias("valid_rows"),
        count_if(IS_QUARANTINED).alias("quarantined_rows"),
    )


def ingestion_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row per feed with its format and its raw, valid and quarantined row counts."""
    return union_all(
        count_routes(warehouse.read(f"bronze_{feed.name}")).select(
            lit(feed.name).alias("feed"), lit(feed.format).alias("format"), "*"
        )
        for feed in FEEDS
    )


def _land_and_ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = ScratchWarehouse(spark)
    warehouse.landing.deliver(feed, open_retail(spark, data_dir).raw(feed))
    ingest_feed(warehouse, feed)
    return warehouse.read(f"bronze_{feed.name}").select(
        *feed.columns, "batch_no", IS_QUARANTINED
    )


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer CDC envelopes, quarantining those without an id or email or with an unknown tier."""
    return _land_and_ingest(spark, data_dir, CUSTOMERS)


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files, quarantining rows without an order id or a customer id."""
    return _land_and_ingest(spark, data_dir, ORDERS)


def bronze_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order-line files, quarantining rows that lack an id or have a quantity of 0 or less."""
    return _land_and_ingest(spark, data_dir, ORDER_ITEMS)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalog exports, quarantining rows without a product id or a SKU."""
    return _land_and_ingest(spark, data_dir, PRODUCTS)


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inventory snapshots, quarantining rows that lack an id or have negative stock on hand."""
    return _land_and_ingest(spark, data_dir, INVENTORY)


def bronze_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest clickstream events, quarantining those without an id, a type or a timestamp."""
    return _land_and_ingest(spark, data_dir, CLICKSTREAM)

"""Scheduled warehouse jobs: ingestion, transformation, and the end-to-end pipeline."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, zeroifnull

from tillhouse.files import HadoopFileSystem
from tillhouse.operators.joins import union_all
from tillhouse.plans.marts import refresh_marts
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import RetailData, open_retail
from tillhouse.plans.star import count_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.formats import UNPARSED
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse, resolve_warehouse
from tillhouse.streaming import bronze, silver

# Tables published by the transformation job, mapped to their business key columns.
TRANSFORMED_TABLES = {
    "silver_customers": "customer_id",
    "silver_orders": "order_id",
    "silver_products": "product_id",
    "silver_order_items": "order_item_id",
    "silver_order_items_quarantined": "order_item_id",
    "silver_inventory": "snapshot_id",
    "silver_clickstream": "event_id",
    "gold_customer_360": "customer_id",
    "gold_product_performance": "product_id",
    "gold_web_conversions": "device_type",
}
PUBLISHED_TABLES = (
    *[
        f"bronze_{feed.name}{suffix}"
        for feed in FEEDS
        for suffix in ("", "_valid", "_quarantined")
    ],
    "silver_order_items_all",
    *TRANSFORMED_TABLES,
)


def land(warehouse: Warehouse, feed_dfs: Mapping[Feed, DataFrame]) -> None:
    """Write each feed's rows to files in the landing zone, skipping rows that have already landed."""
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.landing.deliver, *item) for item in feed_dfs.items()],
    )


def transform(warehouse: Warehouse, parameters: Parameters = DEFAULTS) -> None:
    """Merge new valid bronze rows into silver, then rebuild the marts."""
    run_concurrently(
        warehouse.spark,
        [partial(silver.maintain, warehouse, feed, parameters) for feed in FEEDS],
    )
    refresh_marts(warehouse, parameters)


def follow_bronze(
    warehouse: Warehouse, feed: Feed, parameters: Parameters = DEFAULTS
) -> None:
    """Update a feed's validation failure counts and silver tables from its bronze table."""
    record_failures = partial(bronze.record_gate_failures, warehouse, feed)
    run_concurrently(
        warehouse.spark,
        [record_failures, partial(silver.maintain, warehouse, feed, parameters)],
    )


def run(warehouse: Warehouse, parameters: Parameters = DEFAULTS) -> None:
    """Process all newly landed files through bronze, silver and gold. Idempotent and resumable.

    Feeds are independent upstream of the marts, so they are processed through silver concurrently.
    """

    def process_feed(feed: Feed) -> None:
        bronze.append_new_files(warehouse, feed)
        follow_bronze(warehouse, feed, parameters)

    run_concurrently(warehouse.spark, [partial(process_feed, feed) for feed in FEEDS])
    refresh_marts(warehouse, parameters)


def run_incremental_loads(
    warehouse: Warehouse, data: RetailData, parameters: Parameters = DEFAULTS
) -> Iterator[int]:
    """Run a backfill, then load the last two batches one at a time, yielding the run number after each run."""
    latest = get_latest_batch_no(data, *FEEDS)
    batch_no = col("batch_no")
    for run_no, batch_filter in enumerate(
        (batch_no < latest - 1, batch_no == latest - 1, batch_no == latest), start=1
    ):
        land(warehouse, {feed: data.raw(feed).where(batch_filter) for feed in FEEDS})
        run(warehouse, parameters)
        yield run_no


def sum_per_table(counts_df: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Sum all other columns by ``table_name``, returning 0 for any of ``table_names`` that has no rows."""
    names_df = counts_df.sparkSession.range(1).select(
        explode(lit(list(table_names))).alias("table_name")
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in counts_df.columns
        if name != "table_name"
    ]
    return union_all([counts_df, names_df]).groupBy("table_name").agg(*sums)


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, with 0 for empty tables."""
    counts_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", "1 AS row_count")
        for name, df in tables.items()
    )
    return sum_per_table(counts_df, list(tables))


def count_stored_rows(
    warehouse: Warehouse, table_names: Sequence[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Return the row count of each of the given warehouse tables."""
    return count_rows_per_table({name: warehouse.read(name) for name in table_names})


def mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of control totals for the current snapshot of the three marts, unaffected by later refreshes."""
    marts_df = union_all(
        [
            warehouse.read("gold_customer_360").select(
                "customer_id", "order_count", "lifetime_value_zar"
            ),
            warehouse.read("gold_product_performance").select(
                "product_id", "units_sold", "stockout_risk"
            ),
            warehouse.read("gold_web_conversions").select(
                "total_click_events", "successful_purchases"
            ),
        ]
    )

    def sum_or_zero(col_name: str):
        return zeroifnull(F.sum(col_name)).alias(col_name)

    return marts_df.agg(
        count("customer_id").alias("customers"),
        sum_or_zero("order_count"),
        sum_or_zero("lifetime_value_zar"),
        count("product_id").alias("products"),
        sum_or_zero("units_sold"),
        count_if("stockout_risk").alias("products_at_risk"),
        sum_or_zero("total_click_events"),
        sum_or_zero("successful_purchases"),
    )


def get_latest_batch_no(data: RetailData, *feeds: Feed) -> int:
    """Return the maximum ``batch_no`` across the feeds, or 0 if they are empty."""
    batch_nos_df = union_all(data.raw(feed).select("batch_no") for feed in feeds)
    return batch_nos_df.agg(F.max("batch_no")).first()[0] or 0


def create_landed_warehouse(
    spark: SparkSession, data_dir: str, root: str | None, environment: str | None
) -> Warehouse:
    """Return the target warehouse after writing all rows from ``data_dir`` to its landing zone."""
    warehouse = resolve_warehouse(spark, root, environment)
    data = open_retail(spark, data_dir)
    land(warehouse, {feed: data.raw(feed) for feed in FEEDS})
    return warehouse


def landing_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Land all six feeds, process them through bronze, silver and gold, and return each published table's row count.

    If ``root`` is given, the warehouse is persisted there and subsequent calls load only new rows.
    """
    warehouse = create_landed_warehouse(spark, data_dir, root, environment)
    run(warehouse, parameters)
    return count_stored_rows(warehouse)


def ingestion_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Land and ingest all six feeds, and count each feed's raw, valid and quarantined rows."""
    warehouse = create_landed_warehouse(spark, data_dir, root, environment)
    bronze.ingest(warehouse)
    return bronze.ingestion_summary(warehouse)


def transformation_run(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Build silver and gold using only the stored valid bronze tables, and count each table's rows and keys.

    Bronze is first updated from ``data_dir``, unless that is the target warehouse's own directory.
    """
    warehouse = resolve_warehouse(spark, root, environment)
    data = open_retail(spark, data_dir)

    def load_bronze(feed: Feed) -> None:
        bronze.append_records(
            warehouse,
            feed,
            data.stream(feed).withColumn(UNPARSED, lit(None)),
            "staging",
        )

    fs = HadoopFileSystem(spark)
    if fs.qualified(str(data_dir)) != fs.qualified(warehouse.folder):
        run_concurrently(spark, [partial(load_bronze, feed) for feed in FEEDS])
    transform(warehouse, parameters)
    return count_keys(warehouse, TRANSFORMED_TABLES)


def incremental_run(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Run a backfill, then load the last two batches one at a time, and return the mart totals after each run.

    Each run starts from persisted state only. The totals show how late-arriving rows and corrections change the marts.
    """
    warehouse = ScratchWarehouse(spark)
    completed_runs = run_incremental_loads(
        warehouse, open_retail(spark, data_dir), parameters
    )
    return union_all(
        mart_totals(warehouse).select(lit(run_no).alias("run_no"), "*")
        for run_no in completed_runs
    )

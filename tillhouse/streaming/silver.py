"""Incremental silver table updates: each micro-batch of valid rows is merged or appended to its target."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from tillhouse.files import HadoopFileSystem
from tillhouse.functions.times import parse_time
from tillhouse.operators.changes import (
    END_MARKER,
    CurrentState,
    History,
    with_end_marker,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.rules import FAILED_RULES, get_failed_rows, rule_report
from tillhouse.plans import silver
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.session import materialize, run_concurrently, create_scratch_folder
from tillhouse.sources.buckets import get_bucket_count
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    CUSTOMERS,
    INVENTORY,
    LINEAGE,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from tillhouse.sources.formats import UNPARSED
from tillhouse.sources.tables import TOMBSTONE, VersionedTable
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse
from tillhouse.streaming.runner import run_available_now, run_foreach_batch


def _publish_clean_lines(table: VersionedTable, lines: DataFrame, step: int) -> None:
    """Upsert valid order lines. An invalid correction deletes the line without restoring an older version."""
    table.write(step, lines.withColumn(TOMBSTONE, ~silver.is_clean_line()))


def _quarantine_lines(table: VersionedTable, lines: DataFrame, step: int) -> None:
    """Quarantine invalid order lines and release those that receive a valid correction."""
    valid_ids = lines.where(silver.is_clean_line()).select("order_item_id")

    def build_changes(quarantined_lines: DataFrame) -> DataFrame:
        released_lines = quarantined_lines.join(valid_ids, "order_item_id", "left_semi")
        return union_all(
            [
                lines.where(~silver.is_clean_line()),
                released_lines.withColumn(TOMBSTONE, lit(True)),
            ]
        )

    table.merge(step, valid_ids, build_changes)


@dataclass(frozen=True)
class Flow:
    """Configuration for loading a feed into its silver ``table``.

    Rows are merged in ``sequence`` order if ``kept_as`` sets a merge strategy, and appended otherwise. Rows
    written by a merge are passed to ``followers``, which maps downstream table names to their writers.
    """

    table: str
    conform: Callable[[DataFrame], DataFrame]
    kept_as: CurrentState | History | None = None
    sequence: Callable[[], Column] | None = None
    followers: Mapping[str, Callable[[VersionedTable, DataFrame, int], None]] = field(
        default_factory=dict
    )


FLOWS = {
    CUSTOMERS: Flow(
        "silver_customers",
        silver.customer_changes,
        silver.CUSTOMER_HISTORY,
        lambda: col("ts_ms"),
    ),
    ORDERS: Flow(
        "silver_orders",
        silver.order_changes,
        silver.ORDER_HISTORY,
        lambda: parse_time("timestamp"),
    ),
    ORDER_ITEMS: Flow(
        "silver_order_items_all",
        silver.line_changes,
        silver.CURRENT_LINES,
        lambda: col("sku"),
        followers={
            "silver_order_items": _publish_clean_lines,
            "silver_order_items_quarantined": _quarantine_lines,
        },
    ),
    PRODUCTS: Flow(
        "silver_products",
        silver.product_changes,
        silver.CURRENT_PRODUCTS,
        lambda: col("batch_no"),
    ),
    INVENTORY: Flow("silver_inventory", silver.conform_snapshots),
    CLICKSTREAM: Flow("silver_clickstream", silver.conform_events),
}


def merge_changes(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, step: int
) -> DataFrame:
    """Merge a micro-batch into the feed's keyed silver table and return the rows written."""
    flow = FLOWS[feed]
    table = warehouse.table(flow.table)
    changes = flow.conform(rows).drop(
        *(LINEAGE.keys() - table.definition.stored_columns.keys())
    )
    if not table.exists():
        return table.write(
            step, _build_initial_rows(flow.kept_as, changes, table.definition.bucket_by)
        )
    if isinstance(flow.kept_as, History):
        return _merge_history(table, flow.kept_as, changes, step)
    return table.merge(
        step,
        changes.select(*flow.kept_as.keys),
        lambda existing: flow.kept_as.merge(existing, changes),
    )


def _build_initial_rows(
    strategy: CurrentState | History, changes: DataFrame, bucket_by: Sequence[str]
) -> DataFrame:
    """Build the initial load of a keyed table from its first micro-batch, which contains the full backlog.

    The source file path is larger than all other fields combined, so it is dictionary-encoded until rows are
    shuffled into buckets. Collecting the paths is safe: Spark's file source already lists them on the driver.
    """

    def build_rows(changes: DataFrame) -> DataFrame:
        return (
            with_end_marker(strategy.build(changes))
            if isinstance(strategy, History)
            else strategy.build(changes)
        )

    if "_source_file" not in changes.columns:
        return build_rows(changes)
    spark = changes.sparkSession
    paths = changes.select("_source_file").distinct().toArrow().sort_by("_source_file")
    file_lookup = broadcast(
        spark.createDataFrame(
            paths.append_column("_file_no", pa.array(range(len(paths)), "int32"))
        )
    )
    columns = [
        "_file_no" if name == "_source_file" else name for name in changes.columns
    ]
    initial_rows = build_rows(
        changes.join(file_lookup, "_source_file", "left").select(columns)
    )
    return initial_rows.repartition(get_bucket_count(spark), *bucket_by).join(
        file_lookup, "_file_no", "left"
    )


def _merge_history(
    table: VersionedTable, history: History, changes: DataFrame, step: int
) -> DataFrame:
    """Merge changes into an SCD Type 2 table.

    An in-order change needs only its key's current version, which is in a known bucket. Closed versions are
    read only for keys with late or duplicate changes.
    """
    keys = list(history.keys)
    null_end_at = lit(None).cast(table.definition.columns["end_at"]).alias("end_at")
    # Materialize to prevent constant folding of end_at. Spark would otherwise join on the keys alone and ignore bucketing.
    changed_keys = materialize(
        with_end_marker(
            changes.groupBy(keys).agg(
                F.min(history.sequence).alias("earliest"), null_end_at
            )
        )
    )

    def merge_versions(current_versions: DataFrame) -> DataFrame:
        current_versions = materialize(current_versions)
        late_keys = (
            current_versions.join(changed_keys, keys)
            .where("earliest <= start_at")
            .select(keys)
        )
        closed_versions = table.read_state(late_keys).where(isnotnull("end_at"))
        return with_end_marker(
            history.merge(
                current_versions.unionByName(closed_versions).drop(END_MARKER), changes
            )
        )

    return table.merge(step, changed_keys.select(*keys, END_MARKER), merge_versions)


def _write_expectations(
    warehouse: Warehouse,
    table: str,
    parameters: Parameters,
    written: DataFrame,
    step: int,
) -> None:
    failures = rule_report(written, silver.business_rules(parameters.as_of)[table])
    warehouse.table(f"{table}_expectations").write(
        step, failures.withColumn("step", lit(step))
    )


def apply_step(
    warehouse: Warehouse, feed: Feed, parameters: Parameters, rows: DataFrame, step: int
) -> None:
    """Write all outputs for one micro-batch of a keyed feed. Idempotent: completed writes are skipped."""
    flow = FLOWS[feed]

    def write_rejected_rows() -> None:
        rules = {**warehouse.gate(feed), "valid_sequence": "_sequence IS NOT NULL"}
        rejected = get_failed_rows(rows.withColumn("_sequence", flow.sequence()), rules)
        warehouse.table(f"silver_{feed.name}_rejected").write(step, rejected)

    def write_valid_rows() -> None:
        written = merge_changes(warehouse, feed, rows, step)
        jobs = [
            partial(write_downstream, warehouse.table(name), written, step)
            for name, write_downstream in flow.followers.items()
        ]
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    _write_expectations,
                    warehouse,
                    flow.table,
                    parameters,
                    written,
                    step,
                ),
                *jobs,
            ],
        )

    run_concurrently(warehouse.spark, [write_valid_rows, write_rejected_rows])


def maintain(
    warehouse: Warehouse,
    feed: Feed,
    parameters: Parameters = DEFAULTS,
    rows: DataFrame | None = None,
) -> None:
    """Incrementally update a feed's silver tables from its valid bronze table, or the ``rows`` stream if given."""
    flow, backlog_bytes = FLOWS[feed], 0
    table = warehouse.table(flow.table)
    checkpoint_dir = warehouse.progress_folder(flow.table)
    if rows is None:
        source = warehouse.table(f"bronze_{feed.name}_valid")
        rows = source.stream()
        if source.exists() and not (flow.kept_as or table.exists()):
            backlog_bytes = HadoopFileSystem(warehouse.spark).size(source.folder)
    if flow.kept_as:
        # Spark does not prune the columns of a micro-batch.
        run_foreach_batch(
            rows.drop(UNPARSED, FAILED_RULES),
            checkpoint_dir,
            partial(apply_step, warehouse, feed, parameters),
        )
    else:
        rows = flow.conform(rows)
        run_available_now(
            (
                table.backlog_writer(rows, backlog_bytes)
                if backlog_bytes
                else table.writer(rows)
            ),
            checkpoint_dir,
        )
        conditions = " ".join(
            silver.business_rules(parameters.as_of)[flow.table].values()
        )
        rows_to_validate = table.stream().select(
            *[name for name in table.definition.columns if name in conditions]
        )
        write_report = partial(_write_expectations, warehouse, flow.table, parameters)
        run_foreach_batch(
            rows_to_validate,
            warehouse.progress_folder(f"{flow.table}_expectations"),
            write_report,
        )
    warehouse.announce(flow.table, *flow.followers)


def _stream_to_silver(
    spark: SparkSession, data_dir: str, feed: Feed, parameters: Parameters = DEFAULTS
) -> Warehouse:
    warehouse = ScratchWarehouse(spark)
    maintain(warehouse, feed, parameters, open_retail(spark, data_dir).stream(feed))
    return warehouse


def silver_customers(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Maintain SCD Type 2 customer history from a CDC stream with partial, late and duplicate updates."""
    return _stream_to_silver(spark, data_dir, CUSTOMERS, parameters).read(
        "silver_customers"
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 order history from a stream with partial, late and duplicate order rows."""
    return (
        _stream_to_silver(spark, data_dir, ORDERS).read("silver_orders").drop(*LINEAGE)
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each catalog export; a product's latest batch overwrites earlier values, even with nulls."""
    return _stream_to_silver(spark, data_dir, PRODUCTS).read("silver_products")


def silver_order_items_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current version and batch number of each order line, before line total validation."""
    lines = _stream_to_silver(spark, data_dir, ORDER_ITEMS).read(
        "silver_order_items_all"
    )
    return lines.select(*ORDER_ITEMS.columns, "batch_no")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines and publish those with a finite total for the downstream marts."""
    return _stream_to_silver(spark, data_dir, ORDER_ITEMS).read("silver_order_items")


def silver_order_items_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current order lines whose total cannot be computed, with their batch number."""
    lines = _stream_to_silver(spark, data_dir, ORDER_ITEMS).read(
        "silver_order_items_quarantined"
    )
    return lines.select(*ORDER_ITEMS.columns, "batch_no")


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid inventory snapshots, with parsed dates, into an append-only time series."""
    return _stream_to_silver(spark, data_dir, INVENTORY).read("silver_inventory")


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid clickstream events, with parsed timestamps, to an event log without deduplicating."""
    return (
        _stream_to_silver(spark, data_dir, CLICKSTREAM)
        .read("silver_clickstream")
        .drop("event_date")
    )


_CHANGE_FEEDS = {
    CUSTOMERS: silver.flatten_customers,
    ORDERS: silver.conform_orders,
    ORDER_ITEMS: silver.line_changes,
    PRODUCTS: silver.product_changes,
}


def register_change_feed(rows: DataFrame, feed: Feed) -> str:
    """Register a feed's valid, typed changes as a non-materialized streaming temp view and return its name."""
    view_name = f"{feed.name}_change_feed"
    _CHANGE_FEEDS[feed](rows).createOrReplaceTempView(view_name)
    return view_name


def _consume_change_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the change feed by view name, as a downstream job would, and return all available rows."""
    changes = spark.readStream.table(
        register_change_feed(open_retail(spark, data_dir).stream(feed), feed)
    ).drop(*LINEAGE)
    scratch_dir = create_scratch_folder(spark)
    run_available_now(
        changes.writeStream.format("parquet").option("path", f"{scratch_dir}/received"),
        f"{scratch_dir}/progress",
    )
    return spark.read.schema(changes.schema).parquet(f"{scratch_dir}/received")


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid customer CDC envelopes into a named, typed change feed for downstream jobs."""
    return _consume_change_feed(spark, data_dir, CUSTOMERS)


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose valid order rows, with parsed timestamps, as a named change feed for downstream jobs."""
    return _consume_change_feed(spark, data_dir, ORDERS)

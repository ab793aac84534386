"""Backfill jobs: applying new quality gates to ingested data, and erasing customers.

Both rerun the regular jobs for the affected feeds only, in a separate draft warehouse. A single small file then
commits all tables atomically, so an interrupted rebuild leaves the warehouse unchanged and is safe to retry.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, greatest, lit, when

from tillhouse.jobs import runs
from tillhouse.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    split_by_keys,
    union_all,
)
from tillhouse.operators.keys import row_digest
from tillhouse.operators.rules import Rules
from tillhouse.plans import star
from tillhouse.plans.marts import MARTS
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import StoredRetailData
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.catalog import TABLES
from tillhouse.sources.feeds import (
    CLICKSTREAM,
    CUSTOMERS,
    FEEDS,
    LINEAGE,
    ORDER_ITEMS,
    ORDERS,
    Feed,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import bronze, silver
from tillhouse.streaming.live import LIVE_JOBS

ERASED = "ERASED"

REVISED_QUALITY_GATES = {
    "customers": {
        **CUSTOMERS.gate,
        "valid_loyalty_tier": f"{CUSTOMERS.gate['valid_loyalty_tier']} OR after.loyalty_tier = 'platinum'",
    },
    "order_items": {
        **ORDER_ITEMS.gate,
        "valid_unit_price": "unit_price IS NULL OR unit_price >= 0",
    },
}

# Source feeds for each table downstream of silver.
SOURCE_FEEDS_BY_TABLE = {
    "gold_customer_360": {"customers", "orders", "order_items"},
    "gold_product_performance": {"products", "order_items", "inventory"},
    "gold_web_conversions": {"clickstream"},
    "dim_customers": {"customers"},
    "dim_products": {"products"},
    "fact_orders": {"orders", "order_items"},
    "fact_inventory": {"inventory"},
    "fact_clickstream": {"clickstream"},
    "live_delivery_quality": {feed.name for feed in FEEDS},
    "live_hourly_conversions": {"clickstream"},
    "live_category_traffic": {"clickstream", "products"},
    "live_unique_events": {"clickstream"},
    "live_customer_visits": {"clickstream"},
    "live_order_sightings": {"clickstream", "orders"},
    "live_confirmed_purchases": {"clickstream", "orders"},
    "live_stock_reports": {"inventory"},
    "live_stock_alerts": {"inventory"},
    "live_order_items": {"order_items"},
    "live_product_sales": {"order_items"},
}

_PII_FEEDS = (CUSTOMERS, ORDERS, CLICKSTREAM)
# Floating-point sums are excluded because their last digits vary between runs.
_DIFF_EXCLUDED_COLUMNS = {*LINEAGE, "lifetime_value_zar", "revenue_usd"}


class ErasureError(RuntimeError):
    """Raised when a rebuilt table still contains a customer id that should have been erased."""


def _get_bronze_tables(feeds: Iterable[Feed]) -> list[str]:
    return [
        f"bronze_{feed.name}{suffix}"
        for feed in feeds
        for suffix in ("", "_valid", "_quarantined")
    ]


def _get_downstream_tables(feeds: Iterable[Feed]) -> list[str]:
    """Return the names of the tables derived from these feeds' bronze tables."""
    table_names = []
    for feed in feeds:
        flow = silver.FLOWS[feed]
        table_names += [flow.table, *flow.followers, f"silver_{feed.name}_rejected"]
        table_names += [
            f"bronze_{feed.name}_expectations",
            f"{flow.table}_expectations",
        ]
        table_names += [
            name
            for name, source_feeds in SOURCE_FEEDS_BY_TABLE.items()
            if feed.name in source_feeds
        ]
    return [name for name in TABLES if name in table_names]


def _rebuild_downstream_of_silver(
    warehouse: Warehouse,
    draft: Warehouse,
    table_names: Sequence[str],
    parameters: Parameters,
) -> None:
    """Rebuild the given mart, star schema and live tables in ``draft``, skipping those absent from ``warehouse``."""
    data = StoredRetailData(draft, parameters)
    jobs = []
    for name in (name for name in table_names if warehouse.table(name).exists()):
        if name in MARTS:
            jobs.append(partial(draft.publish, name, MARTS[name](data)))
        elif name in star.PRIMARY_KEYS:
            jobs.append(partial(star.publish_table, draft, data, name))
        elif name in LIVE_JOBS:
            jobs.append(partial(LIVE_JOBS[name], draft, data))
    run_concurrently(draft.spark, jobs)


def update_quality_gates(
    warehouse: Warehouse, gates: Mapping[str, Rules], parameters: Parameters = DEFAULTS
) -> None:
    """Apply new quality gates, keyed by feed name, to all existing and future rows. Unchanged gates are skipped.

    Bronze files are not rewritten and landing files are not reread. Instead, each affected feed's valid and
    quarantined tables are redefined to validate the raw rows on read.
    """
    if unknown_feeds := set(gates) - {feed.name for feed in FEEDS}:
        raise ValueError(f"no such feed: {', '.join(sorted(unknown_feeds))}")
    requested_feeds = [feed for feed in FEEDS if feed.name in gates]
    if changed_feeds := [
        feed for feed in requested_feeds if gates[feed.name] != warehouse.gate(feed)
    ]:
        table_names = _get_downstream_tables(changed_feeds)
        with warehouse.rebuilding(
            table_names, gates={feed.name: gates[feed.name] for feed in changed_feeds}
        ) as draft:
            run_concurrently(
                draft.spark,
                [
                    partial(runs.follow_bronze, draft, feed, parameters)
                    for feed in changed_feeds
                ],
            )
            _rebuild_downstream_of_silver(warehouse, draft, table_names, parameters)
    _announce(
        warehouse,
        [
            *_get_bronze_tables(requested_feeds),
            *_get_downstream_tables(requested_feeds),
        ],
    )


def _announce(warehouse: Warehouse, table_names: Sequence[str]) -> None:
    """Register the given tables that exist. Called even without a rebuild, as a prior run may have stopped here."""
    warehouse.announce(
        *[name for name in table_names if warehouse.table(name).exists()]
    )


def compare_tables(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the before, after, added and removed row counts for each table, including duplicates.

    A first pass computes row counts and checksums. Only tables that differ are shuffled for a row-level diff.
    """
    hashes_df = union_all(
        df.select(
            lit(name).alias("table_name"), lit(sign).alias("sign"), *row_digest(df)
        )
        for sign, tables in ((-1, before), (1, after))
        for name, df in tables.items()
    )
    sign = col("sign")
    hash_cols = hashes_df.columns[2:]
    deltas = [
        F.sum(sign),
        *[F.sum(col(hash_col).cast("decimal(20,0)") * sign) for hash_col in hash_cols],
    ]
    stats_df = materialize(
        hashes_df.groupBy("table_name").agg(
            count_if(sign < 0).alias("rows_before"),
            count_if(sign > 0).alias("rows_after"),
            greatest(*[delta != 0 for delta in deltas]).alias("differs"),
        )
    )
    changed_df = hashes_df.where(
        col("table_name").isin(
            [row.table_name for row in stats_df.collect() if row.differs]
        )
    )
    net_counts_df = changed_df.groupBy("table_name", *hash_cols).agg(
        F.sum(sign).alias("gain")
    )
    diff_df = net_counts_df.selectExpr(
        "table_name",
        "greatest(gain, 0) AS added_rows",
        "greatest(-gain, 0) AS removed_rows",
    )
    return runs.sum_per_table(
        union_all([stats_df.drop("differs"), diff_df]), list(after)
    )


def rule_change_backfill(
    spark: SparkSession,
    data_dir: str,
    gates: Mapping[str, Rules] = REVISED_QUALITY_GATES,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Backfill a loaded warehouse with new quality gates and count rows added and removed per silver table and mart."""
    warehouse = runs.create_landed_warehouse(spark, data_dir, root, environment)
    runs.run(warehouse, parameters)

    def read_for_diff(name: str) -> DataFrame:
        retained_cols = (
            {"batch_no"} if name == "silver_order_items_quarantined" else set()
        )
        return warehouse.read(name).drop(*(_DIFF_EXCLUDED_COLUMNS - retained_cols))

    before = {name: read_for_diff(name) for name in runs.TRANSFORMED_TABLES}
    update_quality_gates(warehouse, gates, parameters)
    return compare_tables(before, {name: read_for_diff(name) for name in before})


def find_deleted_customers(cdc_df: DataFrame) -> DataFrame:
    """Return each ``customer_id`` whose latest delete has no later change event, whether valid or invalid."""
    events_df = cdc_df.selectExpr(
        "stack(2, before.customer_id, if(op = 'd', ts_ms, NULL), NULL, after.customer_id, NULL, ts_ms)"
        " AS (customer_id, deleted, changed)"
    )
    latest_df = events_df.groupBy("customer_id").agg(
        F.max("deleted").alias("deleted"), F.max("changed").alias("changed")
    )
    return (
        latest_df.where("deleted >= coalesce(changed, deleted)")
        .select("customer_id")
        .dropna()
    )


def erase_customers_from_feed(rows: DataFrame, feed: Feed, ids: DataFrame) -> DataFrame:
    """Erase customers from a feed by dropping their CDC records, or masking ``customer_id`` in orders and events.

    Only rows that may reference one of the customers are shuffled.
    """

    def flag_matches(df: DataFrame, id_col: str, flag_col: str) -> DataFrame:
        lookup_df = ids.select(
            col("customer_id").alias("_id"), lit(True).alias(flag_col)
        )
        candidates_df, unmatched_df = split_by_keys(
            df.withColumn("_id", col(id_col)), lookup_df.select("_id")
        )
        return union_all(
            [lookup_join(candidates_df, lookup_df, ["_id"]), unmatched_df]
        ).drop("_id")

    if feed is CUSTOMERS:
        flagged_df = flag_matches(
            flag_matches(rows, "before.customer_id", "_was"), "after.customer_id", "_is"
        )
        return flagged_df.where("_was IS NULL AND _is IS NULL").select(rows.columns)
    masked_id = when(col("_is"), ERASED if feed is ORDERS else None).otherwise(
        col("customer_id")
    )
    return (
        flag_matches(rows, "customer_id", "_is")
        .withColumn("customer_id", masked_id)
        .select(rows.columns)
    )


def erase_deleted_customers(
    warehouse: Warehouse, parameters: Parameters = DEFAULTS
) -> int:
    """Rewrite landing files without deleted customers, rebuild downstream tables and return the erased id count.

    Customers are selected by ``find_deleted_customers``. Unparsed text is also dropped, as it may contain anyone's
    PII. No table reads the old files afterwards, and a scratch warehouse deletes them. A persistent warehouse never
    deletes files written by an earlier run or an upstream producer, so its erasure is complete only once the paths
    listed by ``superseded_folders`` and ``landing.superseded_files`` have been deleted.
    """
    bronze.ingest(warehouse, _PII_FEEDS)
    ids = materialize(find_deleted_customers(warehouse.read("bronze_customers")))
    table_names = [
        *_get_bronze_tables(_PII_FEEDS),
        *_get_downstream_tables(_PII_FEEDS),
        "product_recommendations",
    ]
    if erased_count := ids.count():
        _rebuild_without_customers(warehouse, ids, table_names, parameters)
    _announce(warehouse, table_names)
    warehouse.discard_superseded()
    return erased_count


def _rebuild_without_customers(
    warehouse: Warehouse,
    ids: DataFrame,
    table_names: Sequence[str],
    parameters: Parameters,
) -> None:
    with warehouse.rebuilding(table_names, restated=_PII_FEEDS) as draft:

        def reprocess_feed(feed: Feed) -> None:
            raw_df = warehouse.read(f"bronze_{feed.name}")
            draft.landing.restate(
                feed,
                erase_customers_from_feed(raw_df, feed, ids),
                raw_df,
                warehouse.landing,
            )
            bronze.append_new_files(draft, feed)
            runs.follow_bronze(draft, feed, parameters)

        run_concurrently(
            draft.spark, [partial(reprocess_feed, feed) for feed in _PII_FEEDS]
        )
        _rebuild_downstream_of_silver(warehouse, draft, table_names, parameters)
        if warehouse.table("product_recommendations").exists():
            recommendations_df = warehouse.read("product_recommendations").join(
                ids, "customer_id", "left_anti"
            )
            draft.publish("product_recommendations", recommendations_df)
        _verify_erased(draft, ids)


def _verify_erased(warehouse: Warehouse, ids: DataFrame) -> None:
    def get_id_columns(name: str) -> list[str]:
        id_paths = {
            "customer_id": "customer_id",
            "before": "before.customer_id",
            "after": "after.customer_id",
        }
        return [
            id_path
            for column, id_path in id_paths.items()
            if column in TABLES[name].columns
        ]

    stored_ids_df = union_all(
        warehouse.read(name).select(
            lit(name).alias("table_name"), explode(array(*id_cols)).alias("customer_id")
        )
        for name in TABLES
        if (id_cols := get_id_columns(name))
        and not name.endswith(("_valid", "_quarantined"))
    )
    candidates_df = prefilter_by_keys(stored_ids_df, ids).distinct()
    if violation := candidates_df.join(
        ids.where(col("customer_id") != ERASED), "customer_id", "left_semi"
    ).first():
        raise ErasureError(f"{violation.table_name} still holds an erased id")


def customer_erasure_run(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Erase deleted customers from every layer of a loaded warehouse, and count each table's rows before and after."""
    warehouse = runs.create_landed_warehouse(spark, data_dir, root, environment)
    runs.run(warehouse, parameters)
    before_df = materialize(runs.count_stored_rows(warehouse)).withColumnRenamed(
        "row_count", "rows_before"
    )
    erase_deleted_customers(warehouse, parameters)

    def select_row_counters(name: str) -> DataFrame:
        is_anonymous = (
            f"coalesce(customer_id = '{ERASED}', true)"
            if "customer_id" in TABLES[name].columns
            else "false"
        )
        counter_exprs = (
            f"'{name}' AS table_name",
            "1 AS rows_after",
            f"int({is_anonymous}) AS anonymous_rows",
        )
        return warehouse.read(name).selectExpr(*counter_exprs)

    return runs.sum_per_table(
        union_all([before_df, *map(select_row_counters, runs.PUBLISHED_TABLES)]),
        runs.PUBLISHED_TABLES,
    )

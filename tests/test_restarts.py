"""Persisted results match a single full load, regardless of how rows are split across runs or where a run fails."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tests.staged import stage
from tests.support import SQL, assert_rows_equal, run_sql
from tillhouse.files import HadoopFileSystem
from tillhouse.jobs import runs
from tillhouse.plans.retail import open_retail
from tillhouse.queries import discover_queries
from tillhouse.session import settings
from tillhouse.sources.feeds import FEEDS, LINEAGE, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.staging import BATCH_BYTES_SETTING
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import silver
from tillhouse.streaming.live import LIVE_JOBS

QUERY_BY_LIVE_TABLE = {
    "live_delivery_quality": "stream_quality_monitor",
    "live_hourly_conversions": "stream_hourly_conversions",
    "live_category_traffic": "stream_category_traffic",
    "live_unique_events": "stream_event_dedup",
    "live_customer_visits": "stream_customer_visits",
    "live_confirmed_purchases": "stream_purchase_order_match",
    "live_stock_alerts": "stream_stock_alerts",
    "live_product_sales": "stream_product_sales",
}


def remove_last_commits(warehouse):
    """Simulate a crash in every stream between its last write and the checkpoint commit."""
    for commits_dir in Path(warehouse.folder).glob("progress/*/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda path: int(path.name), default=None
        )
        if last_commit:
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def lived_in(session, awkward, tmp_path_factory):
    """Build a warehouse from out-of-order batches, initially without products, with a crash between runs."""
    root = str(tmp_path_factory.mktemp("lake"))
    data = open_retail(session, awkward)
    initial_warehouse = Warehouse(session, root, "prod")
    runs.land(
        initial_warehouse,
        {
            feed: data.raw(feed).where("batch_no IN (2, 4)")
            for feed in FEEDS
            if feed is not PRODUCTS
        },
    )
    runs.run(initial_warehouse)
    remove_last_commits(initial_warehouse)
    runs.landing_to_gold_run(session, awkward, root=root, environment="prod")
    return Warehouse(session, root, "prod")


@pytest.mark.parametrize(
    "name", [*[f"bronze_{feed.name}" for feed in FEEDS], *runs.TRANSFORMED_TABLES]
)
def test_resumed_warehouse_matches_full_load(spark, lived_in, awkward, name):
    expected = run_sql(awkward, SQL[name])
    assert_rows_equal(lived_in.read(name).select(*expected.column_names), expected)


def test_catalog_has_current_version_of_published_tables(spark, lived_in):
    for name in runs.PUBLISHED_TABLES:
        assert_rows_equal(spark.table(f"prod.{name}"), lived_in.read(name))


@pytest.mark.parametrize("name", ["bronze_expectations", "dim_products"])
def test_report_is_persisted_under_given_root(spark, awkward, tmp_path, name):
    discover_queries()[name](spark, awkward, root=str(tmp_path), environment="kept")
    for stored_df in (
        Warehouse(spark, str(tmp_path), "kept").read(name),
        spark.table(f"kept.{name}"),
    ):
        assert_rows_equal(stored_df, run_sql(awkward, SQL[name]))


def test_transformation_resumes_in_place_and_rejects_duplicate_bronze_load(
    spark, lived_in, awkward
):
    location = {"root": str(Path(lived_in.folder).parent), "environment": "prod"}
    assert_rows_equal(
        runs.transformation_run(spark, lived_in.folder, **location),
        run_sql(awkward, SQL["transformation_run"]),
    )
    with pytest.raises(ValueError, match="doubled"):
        runs.transformation_run(spark, awkward, **location)


def test_resumed_warehouse_counts_each_rule_failure_once(spark, lived_in, awkward):
    for feed in FEEDS:
        by_rule = lived_in.read(f"bronze_{feed.name}_expectations").groupBy("rule")
        totals = by_rule.agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("failed_rows").alias("failed_rows"),
        )
        feed_sql = f"SELECT * EXCLUDE (feed) FROM ({SQL['bronze_expectations']}) WHERE feed = '{feed.name}'"
        assert_rows_equal(totals, run_sql(awkward, feed_sql))


def test_run_without_new_files_is_noop(spark, lived_in, awkward):
    def list_files():
        return {
            path
            for layer in ("bronze", "silver")
            for path in Path(lived_in.folder).glob(f"tables/{layer}*/**/*")
        }

    files_before = list_files()
    runs.run(lived_in)
    assert list_files() == files_before
    assert_rows_equal(
        runs.count_stored_rows(lived_in), run_sql(awkward, SQL["landing_to_gold_run"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "silver_expectations",
        "row_accounting",
        "revenue_cube",
        "stream_quality_monitor",
        "customers_as_of",
    ],
)
def test_reports_match_for_warehouse_and_staging_inputs(spark, lived_in, awkward, name):
    assert_rows_equal(
        discover_queries()[name](spark, lived_in.folder), run_sql(awkward, SQL[name])
    )


def test_marts_cover_all_loaded_batches_after_each_run(spark, awkward):
    totals = runs.incremental_run(spark, awkward).toArrow().sort_by("run_no")
    assert totals["run_no"].to_pylist() == [1, 2, 3]
    for index, latest_batch_no in enumerate((2, 3, 4)):
        expected = run_sql(
            awkward, SQL["mart_totals"], rows=f"batch_no <= {latest_batch_no}"
        )
        assert_rows_equal(totals.slice(index, 1).drop_columns("run_no"), expected)


@pytest.mark.parametrize("table", LIVE_JOBS)
def test_live_table_handles_split_batches_and_crash_recovery(
    spark, warehouse, awkward_tables, tmp_path, table
):
    data_dir = stage(tmp_path / "staging", products=awkward_tables["products"])
    for part in range(3):
        stage(
            Path(data_dir),
            **{
                name: rows[part::3]
                for name, rows in awkward_tables.items()
                if name != "products"
            },
        )
        if part == 2:
            remove_last_commits(warehouse)
        result = LIVE_JOBS[table](warehouse, open_retail(spark, data_dir))
    assert_rows_equal(result, run_sql(data_dir, SQL[QUERY_BY_LIVE_TABLE[table]]))


def test_partial_batch_does_not_trigger_stock_alert(spark, warehouse, tmp_path):
    snapshot = {
        "product_id": "p",
        "snapshot_date": "2025-03-04",
        "quantity_available": 20,
    }
    data_dir = stage(
        tmp_path / "in",
        2,
        inventory=[
            {**snapshot, "snapshot_id": id_, "warehouse_id": id_} for id_ in "ab"
        ],
    )
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        LIVE_JOBS["live_stock_alerts"](warehouse, open_retail(spark, data_dir))
    assert warehouse.table("live_stock_reports").next_step() == 2
    for step in (1, 2):
        assert_rows_equal(
            warehouse.table("live_stock_alerts").read_state(before_step=step), []
        )


def test_backlog_is_loaded_in_multiple_micro_batches(spark, warehouse, awkward):
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        silver.maintain(
            warehouse, ORDERS, rows=open_retail(spark, awkward).stream(ORDERS)
        )
    assert warehouse.table("silver_orders").next_step() == 2
    assert_rows_equal(
        warehouse.read("silver_orders").drop(*LINEAGE),
        run_sql(awkward, SQL["silver_orders"]),
    )


def test_micro_batch_recovers_from_failure_between_table_writes(
    spark, warehouse, awkward_tables, tmp_path, monkeypatch
):
    def load(rows):
        data_dir = stage(tmp_path / "staging", order_items=rows)
        silver.maintain(
            warehouse,
            ORDER_ITEMS,
            rows=open_retail(spark, data_dir).stream(ORDER_ITEMS),
        )
        return data_dir

    def fail_on_order_items_write(fs, path, text, create=HadoopFileSystem.create):
        if "/silver_order_items/" in path:
            raise OSError("storage is gone")
        create(fs, path, text)

    load(awkward_tables["order_items"][::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is gone"
    ):
        patch.setattr(HadoopFileSystem, "create", fail_on_order_items_write)
        load(awkward_tables["order_items"][1::2])
    for superseded_dir in warehouse.superseded_folders():
        shutil.rmtree(superseded_dir)

    data_dir = load([])
    for name in ("silver_order_items", "silver_order_items_quarantined"):
        expected = run_sql(data_dir, SQL[name])
        assert_rows_equal(warehouse.read(name).select(*expected.column_names), expected)


@pytest.mark.parametrize("name", ["customer_identity_groups", "frequent_product_sets"])
def test_iterative_result_survives_loss_of_shuffle_and_cached_data(
    spark, awkward, name
):
    result = discover_queries()[name](spark, awkward)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows_equal(result, run_sql(awkward, SQL[name]))


def test_rejected_rows_are_stored_with_failed_rules(spark, warehouse, tmp_path):
    orders = [
        {"order_id": "good", "customer_id": "c", "timestamp": "2025-03-04T10:00:00"},
        {"order_id": "timeless", "customer_id": "c", "timestamp": "n/a"},
        {"order_id": "ownerless", "timestamp": "2025-03-04T10:00:00"},
    ]
    silver.maintain(
        warehouse,
        ORDERS,
        rows=open_retail(spark, stage(tmp_path / "in", orders=orders)).stream(ORDERS),
    )
    rejected_df = warehouse.read("silver_orders_rejected").select(
        "order_id", "_failed_rules"
    )
    assert_rows_equal(
        rejected_df,
        [("timeless", "valid_sequence"), ("ownerless", "valid_customer_ref")],
    )
    assert_rows_equal(
        warehouse.read("silver_orders").select("order_id", isnotnull("_source_file")),
        [("good", True)],
    )
    assert_rows_equal(
        warehouse.read("silver_orders_expectations"), [(0, "valid_order", 1, 0)]
    )

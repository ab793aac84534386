"""After a quality gate change or an erasure, the warehouse matches a full rebuild and keeps loading new batches."""

import gzip
import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.staged import stage
from tests.support import SQL, assert_rows_equal, collect_sorted_rows, run_sql
from tillhouse.jobs import rebuilds, runs
from tillhouse.plans.retail import StoredRetailData, open_retail
from tillhouse.sources.feeds import FEEDS, ORDERS
from tillhouse.sources.revisions import Revision
from tillhouse.sources.warehouse import ScratchWarehouse
from tillhouse.streaming.live import LIVE_JOBS

SQL_DEFINED_TABLES = [
    *(f"bronze_{feed.name}" for feed in FEEDS),
    *runs.TRANSFORMED_TABLES,
]
# A synthetic customer who requested erasure.
DELETED_CUSTOMER = {"customer_id": "forget-me", "email": "forget-me@example.com"}


def under_revised_gates(statement: str) -> str:
    statement = statement.replace(
        "NOT IN ('bronze', ", "NOT IN ('platinum', 'bronze', "
    )
    return re.sub(r"\bquantity <= 0", "(quantity <= 0 OR unit_price < 0)", statement)


def assert_matches_full_rebuild(warehouse, data_dir, rewrite_sql=str):
    for name in SQL_DEFINED_TABLES:
        expected = run_sql(data_dir, rewrite_sql(SQL[name]))
        assert_rows_equal(warehouse.read(name).select(*expected.column_names), expected)


def load(warehouse, data_dir, predicate="true"):
    runs.land(
        warehouse,
        {
            feed: open_retail(warehouse.spark, data_dir).raw(feed).where(predicate)
            for feed in FEEDS
        },
    )
    runs.run(warehouse)


def run_with_injected_failure(monkeypatch, target, attr_name, job):
    def fail(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(target, attr_name, fail)
        job()


def find_files_containing(warehouse, text):
    def read_as_text(path):
        if path.suffix == ".gz":
            return gzip.decompress(path.read_bytes()).decode()
        return (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text()
        )

    files = [path for path in Path(warehouse.folder).rglob("[!.]*") if path.is_file()]
    return [path for path in files if text in read_as_text(path)]


@pytest.fixture(scope="module")
def with_platinum(awkward_tables, tmp_path_factory):
    """Stage data in which every fifth customer change has a loyalty tier that only the revised gate accepts."""
    changes = list(awkward_tables["customers"])
    changes[::5] = [
        {**row, "after": {**(row["after"] or {}), "loyalty_tier": "platinum"}}
        for row in changes[::5]
    ]
    return stage(
        tmp_path_factory.mktemp("platinum"), **{**awkward_tables, "customers": changes}
    )


@pytest.fixture(scope="module")
def with_a_delete(awkward_tables):
    extra_rows = {
        "customers": [
            {"op": "c", "ts_ms": 1, "after": DELETED_CUSTOMER},
            {"op": "d", "ts_ms": 1, "before": DELETED_CUSTOMER},
        ],
        "orders": [
            {**DELETED_CUSTOMER, "order_id": "o1", "timestamp": "2025-05-30"},
            {**DELETED_CUSTOMER, "order_id": "timeless"},
        ],
        "clickstream": [
            {
                **DELETED_CUSTOMER,
                "event_id": "theirs",
                "event_type": "search",
                "event_timestamp": "2025-05-01",
            },
            DELETED_CUSTOMER,
        ],
    }
    return {
        name: [*rows, *extra_rows.get(name, ())]
        for name, rows in awkward_tables.items()
    }


def with_modified_records(tables):
    def get_id(row, image):
        return (row.get(image) or {}).get("customer_id")

    sorted_changes = sorted(
        (row for row in tables["customers"] if row["ts_ms"] is not None),
        key=lambda row: row["ts_ms"],
    )
    deleted_at = {
        get_id(row, "before"): row["ts_ms"]
        for row in sorted_changes
        if row["op"] == "d"
    }
    recreated_ids = {
        get_id(row, "after")
        for row in sorted_changes
        if row["ts_ms"] > deleted_at.get(get_id(row, "after"), row["ts_ms"])
    }
    erased_ids = deleted_at.keys() - recreated_ids - {None}

    def anonymize(name, placeholder):
        return [
            (
                {**row, "customer_id": placeholder}
                if row.get("customer_id") in erased_ids
                else row
            )
            for row in tables[name]
        ]

    changes = [
        row
        for row in tables["customers"]
        if not erased_ids & {get_id(row, "before"), get_id(row, "after")}
    ]
    orders = anonymize("orders", "ERASED")
    events = anonymize("clickstream", None)
    return {**tables, "customers": changes, "orders": orders, "clickstream": events}


def test_backfill_reports_row_diffs_against_full_rebuild(spark, with_platinum):
    def get_row_multiset(statement):
        table = run_sql(with_platinum, statement)
        exact_columns = [
            name
            for name in table.column_names
            if name not in ("lifetime_value_zar", "revenue_usd")
        ]
        return Counter(map(repr, collect_sorted_rows(table.select(exact_columns))))

    expected = []
    for name in runs.TRANSFORMED_TABLES:
        before = get_row_multiset(SQL[name])
        after = get_row_multiset(under_revised_gates(SQL[name]))
        expected.append(
            (
                name,
                before.total(),
                after.total(),
                (after - before).total(),
                (before - after).total(),
            )
        )
    assert {"silver_customers", "silver_order_items"} <= {
        name for name, *_, added, _ in expected if added
    }
    assert_rows_equal(rebuilds.rule_change_backfill(spark, with_platinum), expected)


def test_gate_update_recovers_from_failure_and_applies_to_later_batches(
    spark, warehouse, with_platinum, monkeypatch
):
    def list_files():
        return set(Path(warehouse.folder).glob("tables/**/*"))

    load(warehouse, with_platinum, "batch_no < 4")
    files_before = list_files()
    customers_before = warehouse.read("silver_customers").toArrow()
    run_with_injected_failure(
        monkeypatch,
        Revision,
        "commit",
        lambda: rebuilds.update_quality_gates(
            warehouse, rebuilds.REVISED_QUALITY_GATES
        ),
    )
    assert_rows_equal(spark.table("dev.silver_customers"), customers_before)
    rebuilds.update_quality_gates(warehouse, rebuilds.REVISED_QUALITY_GATES)
    assert list_files() == files_before and not list(
        Path(warehouse.folder).glob("revisions/*/tables/*_web_*")
    )
    load(warehouse, with_platinum)
    assert_matches_full_rebuild(warehouse, with_platinum, under_revised_gates)
    assert_rows_equal(
        spark.table("dev.bronze_customers_valid"),
        warehouse.read("bronze_customers_valid"),
    )


def test_erasure_reports_row_counts_before_and_after(spark, with_a_delete, tmp_path):
    data_dir = stage(tmp_path / "in", **with_a_delete)
    erased_dir = stage(tmp_path / "fresh", **with_modified_records(with_a_delete))
    result = rebuilds.customer_erasure_run(spark, data_dir).toArrow()
    for column, staging_dir in (("rows_before", data_dir), ("rows_after", erased_dir)):
        assert_rows_equal(
            result.select(["table_name", column]),
            collect_sorted_rows(run_sql(staging_dir, SQL["landing_to_gold_run"])),
        )
    anonymous_counts = dict(
        collect_sorted_rows(result.select(["table_name", "anonymous_rows"]))
    )
    for name in SQL_DEFINED_TABLES:
        customer_ids = [
            row.get("customer_id", "")
            for row in run_sql(erased_dir, SQL[name]).to_pylist()
        ]
        assert anonymous_counts[name] == customer_ids.count(None) + customer_ids.count(
            "ERASED"
        )


def test_erasure_removes_all_copies_and_replay_does_not_restore_them(
    spark, with_a_delete, tmp_path, monkeypatch
):
    data_dir = stage(tmp_path / "in", **with_a_delete)
    erased_dir = stage(tmp_path / "fresh", **with_modified_records(with_a_delete))
    warehouse = ScratchWarehouse(spark)
    load(warehouse, data_dir)
    LIVE_JOBS["live_unique_events"](warehouse, StoredRetailData(warehouse))
    run_with_injected_failure(
        monkeypatch,
        Revision,
        "commit",
        lambda: rebuilds.erase_deleted_customers(warehouse),
    )
    assert find_files_containing(warehouse, "forget-me")
    assert rebuilds.erase_deleted_customers(warehouse) > 0
    assert rebuilds.erase_deleted_customers(warehouse) == 0

    new_order = {
        "order_id": "o2",
        "customer_id": "new",
        "timestamp": "2025-06-01",
        "batch_no": 9,
    }
    for staging_dir in (data_dir, erased_dir):
        stage(Path(staging_dir), orders=[new_order])
    load(warehouse, data_dir)
    assert not find_files_containing(warehouse, "forget-me")
    assert_matches_full_rebuild(warehouse, erased_dir)
    assert_rows_equal(
        warehouse.read("live_unique_events"),
        run_sql(erased_dir, SQL["stream_event_dedup"]),
    )
    with pytest.raises(ValueError, match="restated"):
        warehouse.landing.deliver(
            ORDERS, open_retail(spark, data_dir).raw(ORDERS).where("order_id = 'o1'")
        )


def test_persistent_warehouse_retains_and_lists_superseded_files(
    spark, warehouse, with_a_delete, tmp_path, monkeypatch
):
    erased_dir = stage(tmp_path / "fresh", **with_modified_records(with_a_delete))
    load(warehouse, stage(tmp_path / "in", **with_a_delete))
    files_before = find_files_containing(warehouse, "forget-me")
    run_with_injected_failure(
        monkeypatch,
        rebuilds,
        "_announce",
        lambda: rebuilds.erase_deleted_customers(warehouse),
    )
    rebuilds.erase_deleted_customers(warehouse)
    assert_matches_full_rebuild(warehouse, erased_dir)
    assert (
        spark.table("dev.gold_customer_360")
        .where("customer_id = 'forget-me'")
        .isEmpty()
    )
    landing_uris = [
        row[0]
        for feed in FEEDS
        for row in warehouse.landing.superseded_files(feed).collect()
    ]
    superseded_paths = (
        *warehouse.superseded_folders(),
        *(unquote(urlparse(uri).path) for uri in landing_uris),
    )
    assert sorted(find_files_containing(warehouse, "forget-me")) == sorted(files_before)
    assert all(str(path).startswith(superseded_paths) for path in files_before)
    audit = warehouse.landing.audit().where("batch_no = 4").select("feed", "row_count")
    assert_rows_equal(
        audit,
        collect_sorted_rows(
            run_sql(erased_dir, SQL["ingestion_run"]).select(["feed", "raw_rows"])
        ),
    )

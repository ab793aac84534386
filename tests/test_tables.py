"""Tests for versioned tables: upserts, replayed steps, failed writes and environments."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import assert_rows_equal
from tillhouse.operators.keys import PrimaryKeyError
from tillhouse.session import settings
from tillhouse.sources.tables import (
    MIN_UPSERTS_TO_COMPACT,
    TOMBSTONE,
    TableDefinition,
    VersionedTable,
)
from tillhouse.sources.warehouse import ENVIRONMENT_SETTING, Warehouse

PRICES = TableDefinition(
    "prices", "A price per id.", {"id": "string", "price": "bigint"}, keys=["id"]
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "prices"), PRICES)


def prices(spark, *rows):
    return spark.createDataFrame(rows, "id string, price bigint").coalesce(1)


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "string"), ("price", "bigint")]
    assert_rows_equal(table.read(), [])


def test_upserts_update_insert_and_delete_keys(spark, table):
    table.write(0, prices(spark, ("a", 1), ("b", 1), (None, 1)))
    table.write(1, prices(spark, ("a", 2), (None, 2), ("c", 2)))
    table.write(
        2, prices(spark, ("b", 3), ("c", 3)).withColumn(TOMBSTONE, col("id") == "b")
    )
    assert_rows_equal(table.read(), [("a", 2), (None, 2), ("c", 3)])
    assert_rows_equal(table.read_state(before_step=1), [("a", 1), ("b", 1), (None, 1)])


def test_upsert_matches_full_key_when_bucketed_by_partial_key(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), replace(PRICES, keys=["id", "price"], bucket_by=["id"])
    )
    table.write(0, prices(spark, ("a", 1), ("a", 2), ("a", 3), ("b", 2)))
    table.write(
        1,
        prices(spark, ("a", 2), ("a", 3), ("a", 4)).withColumn(
            TOMBSTONE, col("price") == 2
        ),
    )
    assert_rows_equal(table.read(), [("a", 1), ("a", 3), ("a", 4), ("b", 2)])


def test_compacting_appends_into_buckets_preserves_duplicates(spark, tmp_path):
    append_table = VersionedTable(
        spark, str(tmp_path), replace(PRICES, keys=(), bucket_by=["id"])
    )
    for step in range(MIN_UPSERTS_TO_COMPACT + 1):
        assert_rows_equal(
            append_table.write(step, prices(spark, ("a", 1), ("b", step))),
            [("a", 1), ("b", step)],
        )
    assert append_table.versions()[-1].buckets
    assert_rows_equal(
        append_table.read_state(prices(spark, ("a", 0)).select("id")),
        [("a", 1)] * (MIN_UPSERTS_TO_COMPACT + 1),
    )


def test_replayed_step_is_idempotent(spark, tmp_path):
    append_table = VersionedTable(spark, str(tmp_path), replace(PRICES, keys=()))
    for step in (0, 1, 1):
        assert_rows_equal(
            append_table.write(step, prices(spark, ("a", step))), [("a", step)]
        )
    assert_rows_equal(append_table.read(), [("a", 0), ("a", 1)])
    with pytest.raises(ValueError, match="does not belong"):
        append_table.write(0, prices(spark, ("a", 0)))


def test_failed_write_leaves_table_intact_and_can_be_retried(spark, table):
    table.write(0, prices(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.write(
            1, prices(spark, ("a", 2)).withColumn("price", raise_error(lit("lost")))
        )
    assert_rows_equal(table.read(), [("a", 1)])
    table.write(1, prices(spark, ("a", 2)))
    assert_rows_equal(table.read(), [("a", 2)])


def test_primary_key_violation_aborts_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), replace(PRICES, enforce_keys=True))
    with pytest.raises(PrimaryKeyError):
        table.write(0, prices(spark, ("a", 1), ("a", 2)))
    assert not table.exists()


def test_accumulated_upserts_are_compacted(spark, table):
    steps = range(MIN_UPSERTS_TO_COMPACT + 3)
    for step in steps:
        table.write(
            step,
            spark.sql(
                f"VALUES ('hot', {step}), ('{step}', 0) AS t(id, price)"
            ).coalesce(1),
        )
    assert_rows_equal(
        table.read(), [("hot", steps[-1]), *[(str(step), 0) for step in steps]]
    )

    active_dirs = {
        path.rpartition("/")[0].rpartition("/")[2] for path in table.read().inputFiles()
    }
    superseded_dirs = {path.rpartition("/")[2] for path in table.superseded_folders()}
    assert len(active_dirs) < MIN_UPSERTS_TO_COMPACT
    assert superseded_dirs and not superseded_dirs & active_dirs


def test_small_upserts_do_not_rewrite_large_table(spark, table):
    table.write(
        0, spark.range(100_000).selectExpr("CAST(id AS string) AS id", "id AS price")
    )
    steps = range(1, MIN_UPSERTS_TO_COMPACT + 4)
    for step in steps:
        table.write(step, spark.sql(f"SELECT '7' AS id, {-step} AS price"))
    assert sum(version.is_whole for version in table.versions()) == 1
    assert_rows_equal(
        table.read().where("id IN ('7', '8')"), [("7", -steps[-1]), ("8", 8)]
    )


def test_publish_replaces_table_and_sets_description(spark, warehouse):
    columns = list(warehouse.table("gold_web_conversions").definition.columns)
    first_version = warehouse.publish(
        "gold_web_conversions", spark.createDataFrame([("kiosk", 1, 0, 0.0)], columns)
    )
    warehouse.publish(
        "gold_web_conversions", spark.createDataFrame([("mobile", 2, 1, 50.0)], columns)
    )
    assert_rows_equal(spark.table("dev.gold_web_conversions"), [("mobile", 2, 1, 50.0)])
    assert_rows_equal(first_version, [("kiosk", 1, 0, 0.0)])
    assert (
        "device type" in spark.catalog.getTable("dev.gold_web_conversions").description
    )


def test_environment_is_read_from_session_config_and_defaults_to_dev(spark):
    assert Warehouse(spark, "/lake").folder == "/lake/dev"
    with settings(spark, {ENVIRONMENT_SETTING: "prod"}):
        assert Warehouse(spark, "/lake/").folder == "/lake/prod"
        assert Warehouse(spark, "/lake", "qa").folder == "/lake/qa"
    with pytest.raises(ValueError):
        Warehouse(spark, "/lake", "../elsewhere")

"""Jobs that serve downstream consumers across runs: catalog tables, streams and data quality history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, map_from_arrays

from tillhouse.jobs import runs
from tillhouse.operators.joins import union_all
from tillhouse.operators.rules import to_flag_rules, rule_report
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import business_rules
from tillhouse.session import run_concurrently, create_scratch_folder
from tillhouse.sources.feeds import CLICKSTREAM, FEEDS, INVENTORY, Feed
from tillhouse.sources.formats import PARQUET_WRITE_OPTIONS
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse, resolve_warehouse
from tillhouse.streaming import bronze, silver
from tillhouse.streaming.runner import run_available_now

# The date and ID columns of each append-only feed's silver table.
_DATE_AND_ID_COLUMNS = {
    CLICKSTREAM: ("event_date", "event_id"),
    INVENTORY: ("snapshot_date", "snapshot_id"),
}


def record_quality_results(
    warehouse: Warehouse, run_no: int, parameters: Parameters = DEFAULTS
) -> None:
    """Append all rule results for the stored tables to ``quality_history``, unless this run is already recorded."""
    history = warehouse.table("quality_history")
    if run_no >= history.next_step():
        bronze_rules = {
            f"bronze_{feed.name}": to_flag_rules(warehouse.gate(feed)) for feed in FEEDS
        }
        results_df = union_all(
            rule_report(warehouse.read(name), rules).withColumn("table_name", lit(name))
            for name, rules in (bronze_rules | business_rules(parameters.as_of)).items()
        )
        previous_df = history.read().where(col("run_no") == history.next_step() - 1)
        previous_df = previous_df.selectExpr(
            "table_name", "rule", "failed_rows AS failed_before"
        )
        new_cols = {
            "run_no": lit(run_no),
            "failed_change": col("failed_rows") - col("failed_before"),
        }
        history.write(
            run_no,
            results_df.join(previous_df, ["table_name", "rule"], "left").withColumns(
                new_cols
            ),
        )
    warehouse.announce("quality_history")


def quality_history_run(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Run a backfill, then load the last two batches one at a time, recording data quality results for each run."""
    warehouse = resolve_warehouse(spark, root, environment)
    for run_no in runs.run_incremental_loads(
        warehouse, open_retail(spark, data_dir), parameters
    ):
        record_quality_results(warehouse, run_no, parameters)
    return warehouse.read("quality_history")


def warehouse_catalog_run(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    root: str | None = None,
    environment: str | None = None,
    lagging_environment: str = "prod",
) -> DataFrame:
    """Load two environments, one a batch behind, and get each table's row count and description via the catalog."""
    if (
        root is None
        and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    ):
        raise ValueError(
            "give a root: this catalog would keep names that point to scratch tables"
        )
    root = root or create_scratch_folder(spark)
    data = open_retail(spark, data_dir)
    leading = Warehouse(spark, root, environment)
    lagging = Warehouse(spark, root, lagging_environment)
    if leading.folder == lagging.folder:
        raise ValueError("the two environments must differ")
    is_latest = col("batch_no") == runs.get_latest_batch_no(data, *FEEDS)
    for warehouse, batch_filter in (
        (leading, ~is_latest),
        (lagging, ~is_latest),
        (leading, is_latest),
    ):
        runs.land(
            warehouse, {feed: data.raw(feed).where(batch_filter) for feed in FEEDS}
        )
        runs.run(warehouse, parameters)

    def describe_tables(database: str) -> DataFrame:
        names = {name: f"{database}.{name}" for name in runs.PUBLISHED_TABLES}
        descriptions = [
            spark.catalog.getTable(full_name).description
            for full_name in names.values()
        ]
        description = map_from_arrays(lit(list(names)), lit(descriptions))[
            col("table_name")
        ]
        counts_df = runs.count_rows_per_table(
            {name: spark.table(full_name) for name, full_name in names.items()}
        )
        return counts_df.select(
            lit(database).alias("environment"), "*", description.alias("description")
        )

    return union_all(
        describe_tables(warehouse.environment) for warehouse in (leading, lagging)
    )


def consume_new_rows(
    warehouse: Warehouse, table_name: str, consumer_dir: str, run_no: int
) -> DataFrame:
    """Stream new rows from an append-only table to ``consumer_dir``, and return all rows consumed so far."""
    stream_df = warehouse.table(table_name).stream().withColumn("run_no", lit(run_no))
    writer = stream_df.writeStream.format("parquet").options(
        **PARQUET_WRITE_OPTIONS, path=f"{consumer_dir}/received"
    )
    run_available_now(writer, f"{consumer_dir}/progress")
    return warehouse.spark.read.schema(stream_df.schema).parquet(
        f"{consumer_dir}/received"
    )


def stream_silver_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the silver clickstream and inventory tables over three runs, and count rows and IDs per run and date.

    The runs load the backfill, an empty batch, and the latest batch. The consumer stops after each run.
    """
    warehouse = ScratchWarehouse(spark)
    data = open_retail(spark, data_dir)
    sink_dir = create_scratch_folder(spark)
    is_latest = col("batch_no") == runs.get_latest_batch_no(data, *_DATE_AND_ID_COLUMNS)

    def consume_feed(feed: Feed) -> DataFrame:
        name, (date_col, id_col) = silver.FLOWS[feed].table, _DATE_AND_ID_COLUMNS[feed]
        for run_no, batch_filter in enumerate(
            (~is_latest, lit(False), is_latest), start=1
        ):
            warehouse.landing.deliver(feed, data.raw(feed).where(batch_filter))
            bronze.append_new_files(warehouse, feed)
            silver.maintain(warehouse, feed)
            consumed_df = consume_new_rows(
                warehouse, name, f"{sink_dir}/{name}", run_no
            )
        per_day = consumed_df.groupBy(
            lit(name).alias("table_name"), "run_no", col(date_col).alias("row_date")
        )
        return per_day.agg(
            count("*").alias("row_count"), count_distinct(id_col).alias("id_count")
        )

    return union_all(
        run_concurrently(
            spark, [partial(consume_feed, feed) for feed in _DATE_AND_ID_COLUMNS]
        )
    )

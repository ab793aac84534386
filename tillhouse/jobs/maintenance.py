"""Maintenance jobs: event table compaction, quarantine replay and crash recovery simulation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.files import HadoopFileSystem
from tillhouse.jobs.runs import get_latest_batch_no
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.rules import FAILED_RULES
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import conform_events
from tillhouse.session import materialize
from tillhouse.sources.feeds import CLICKSTREAM, ORDER_ITEMS
from tillhouse.sources.sinks import APPEND_NO, DailyLog
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse
from tillhouse.streaming import bronze
from tillhouse.streaming.runner import run_available_now

# About 128 MB of events.
ROWS_PER_FILE = 1_000_000


class CompactionError(RuntimeError):
    """Raised when compacted data differs from the original, or a concurrent compaction is detected."""


def _profile_partitions(df: DataFrame, table: DailyLog) -> DataFrame:
    return df.groupBy(table.day).agg(
        count("*").alias("row_count"),
        F.sum(xxhash64(*table.definition.columns).cast("decimal(28,0)")).alias(
            "checksum"
        ),
        count_distinct("_file").alias("files"),
        F.max(APPEND_NO).alias("last_append"),
    )


def compact(table: DailyLog, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact data appended since the last compaction and return row and file counts per daily partition.

    Each row is rewritten only once, so a repeated call is a no-op. Large partitions are split across multiple files,
    capped at their original file count. The compaction is committed only after every partition's row count and
    checksum match the original. Concurrent appends are safe.
    """
    if not table.exists():
        raise FileNotFoundError(f"{table.definition.name} has not been written yet")
    date_col, prior_compactions, uncompacted_df = (
        table.day,
        table.compactions(),
        table.uncompacted(),
    )
    stats_before_df = stats_after_df = materialize(
        _profile_partitions(uncompacted_df, table)
    )
    target_files_df = stats_before_df.select(
        date_col, least("files", ceil(col("row_count") / rows_per_file)).alias("wanted")
    )
    # Salt by source file and row index: this spreads duplicate rows and is deterministic across task retries.
    salt = pmod(xxhash64("_file", "_row"), col("wanted"))
    repartitioned_df = lookup_join(
        uncompacted_df, target_files_df, [date_col], match_nulls=True
    ).repartition(date_col, salt)

    def validate_compaction(compacted_df: DataFrame) -> None:
        nonlocal stats_after_df
        stats_after_df = materialize(
            _profile_partitions(
                compacted_df.withColumn("_file", col("_metadata.file_path")), table
            )
        )
        comparison_df = (
            union_all([stats_before_df, stats_after_df])
            .groupBy(date_col, "row_count", "checksum")
            .count()
        )
        if mismatch := comparison_df.where(col("count") != 2).first():
            raise CompactionError(
                f"the rows of {date_col} {mismatch[date_col]} changed in the rewrite"
            )
        if table.compactions() != prior_compactions:
            raise CompactionError(
                f"another job compacted {table.definition.name} in the meantime"
            )

    if (
        last_append := stats_before_df.agg(F.max("last_append")).first()[0]
    ) is not None:
        table.add_compaction(repartitioned_df, last_append, validate_compaction)
    files_before_df = stats_before_df.select(
        date_col, col("files").alias("files_before")
    )
    return lookup_join(
        stats_after_df, files_before_df, [date_col], match_nulls=True
    ).select(date_col, "row_count", "files_before", col("files").alias("files_after"))


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an event table with separate files per batch, compact it and report counts per daily partition."""
    warehouse = ScratchWarehouse(spark)
    table = warehouse.table("silver_clickstream")
    stream_df = open_retail(spark, data_dir).stream(CLICKSTREAM)
    writer = table.writer(conform_events(stream_df), append_no=col("batch_no"))
    run_available_now(writer, warehouse.progress_folder("silver_clickstream"))
    report_df = compact(table)
    event_counts_df = (
        table.read()
        .groupBy("event_date")
        .agg(count_distinct("event_id").alias("event_count"))
    )
    return lookup_join(
        report_df, event_counts_df, ["event_date"], match_nulls=True
    ).select("event_date", "row_count", "event_count", "files_before", "files_after")


def repair_lines(quarantined_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Look up product ids by SKU for order lines that were quarantined only for a missing product id.

    ``outcome`` is ``repaired`` if exactly one product matches, ``ambiguous`` if several do, and ``unknown`` otherwise.
    """
    sku_lookup_df = products_df.groupBy("sku").agg(
        count("*").alias("_matches"), F.min("product_id").alias("_match")
    )
    is_unique = col("_matches") == 1
    outcome = (
        when(is_unique, "repaired")
        .when(col("_matches") > 1, "ambiguous")
        .otherwise("unknown")
    )
    return (
        lookup_join(
            quarantined_df.where(col(FAILED_RULES) == "valid_product_ref"),
            sku_lookup_df,
            ["sku"],
        )
        .withColumns({"product_id": when(is_unique, col("_match")), "outcome": outcome})
        .drop("_matches", "_match")
    )


def replay_quarantine(warehouse: Warehouse, products_df: DataFrame) -> DataFrame:
    """Land repaired order lines as a new batch, ingest them and return all repair outcomes.

    The quarantine table is never modified. Each line is recorded in a write-ahead log so that it is replayed only
    once; unrepaired lines are retried on the next run. The audit and the quality monitor count the replay separately.
    Lines keep their original ``batch_no`` for sequencing, so a repair cannot override a later correction.
    """
    replay_log = warehouse.table("replayed_order_items")
    outcomes_df = repair_lines(
        warehouse.read("bronze_order_items_quarantined"), products_df
    )
    dedup_keys = [
        "_source_file",
        "order_item_id",
        "order_id",
        "sku",
        "quantity",
        "unit_price",
    ]

    def land_replay(target_replay_no: int) -> None:
        lines_df = replay_log.read().where(col("replay_no") == target_replay_no)
        warehouse.landing.deliver(ORDER_ITEMS, lines_df, replay=target_replay_no)

    replay_no = replay_log.next_step()
    if replay_no:
        # The previous replay may have failed after logging its lines but before landing them.
        land_replay(replay_no - 1)
    repaired_df = outcomes_df.where(col("outcome") == "repaired").withColumn(
        "replay_no", lit(replay_no)
    )
    replayed_keys_df = replay_log.read().select(*dedup_keys).distinct()
    replay_log.write(
        replay_no,
        lookup_join(
            repaired_df, replayed_keys_df, dedup_keys, "left_anti", match_nulls=True
        ),
    )
    land_replay(replay_no)
    bronze.ingest_feed(warehouse, ORDER_ITEMS)
    return outcomes_df


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay order lines that were quarantined only for a missing product id."""
    warehouse = ScratchWarehouse(spark)
    data = open_retail(spark, data_dir)
    warehouse.landing.deliver(ORDER_ITEMS, data.raw(ORDER_ITEMS))
    bronze.append_new_files(warehouse, ORDER_ITEMS)
    return replay_quarantine(warehouse, data.products()).select(
        *ORDER_ITEMS.columns, "batch_no", "outcome"
    )


def _copy_checkpoint_without_last_commit(
    fs: HadoopFileSystem, checkpoint_dir: str, target_dir: str
) -> None:
    """Copy a streaming checkpoint without its last commit to simulate a crash just before that commit."""
    commits = sorted(
        fs.find(checkpoint_dir, "commits/[0-9]*"),
        key=lambda path: int(path.split("/")[1]),
    )
    for path in (*fs.find(checkpoint_dir, "{metadata,offsets,sources}"), *commits[:-1]):
        fs.copy(f"{checkpoint_dir}/{path}", f"{target_dir}/{path}")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate exactly-once ingestion of event files across idle runs and a simulated crash.

    Run 1 ingests the backlog, run 2 has no new files, run 3 ingests the latest batch, and run 4 reprocesses
    that batch from a checkpoint that lacks its commit. Runs 2 and 4 must add no rows.
    """
    warehouse = ScratchWarehouse(spark)
    data = open_retail(spark, data_dir)
    events_df = data.raw(CLICKSTREAM)
    is_latest_batch = col("batch_no") == get_latest_batch_no(data, CLICKSTREAM)
    checkpoint = warehouse.progress_folder("bronze_clickstream")
    interrupted_checkpoint = f"{checkpoint}_interrupted"
    run_metrics = []

    def run_ingestion(checkpoint_dir: str) -> None:
        before_df = warehouse.read("bronze_clickstream").selectExpr(
            "-1 AS added", "0 AS held"
        )
        bronze.append_new_files(warehouse, CLICKSTREAM, checkpoint_dir)
        after_df = warehouse.read("bronze_clickstream").selectExpr(
            "1 AS added", "1 AS held"
        )
        run_metrics.append(
            before_df.union(after_df).agg(
                lit(len(run_metrics) + 1).alias("run_no"),
                zeroifnull(F.sum("added")).alias("added_rows"),
                zeroifnull(F.sum("held")).alias("total_rows"),
            )
        )

    warehouse.landing.deliver(CLICKSTREAM, events_df.where(~is_latest_batch))
    run_ingestion(checkpoint)
    run_ingestion(checkpoint)
    warehouse.landing.deliver(CLICKSTREAM, events_df.where(is_latest_batch))
    run_ingestion(checkpoint)
    _copy_checkpoint_without_last_commit(
        HadoopFileSystem(spark), checkpoint, interrupted_checkpoint
    )
    run_ingestion(interrupted_checkpoint)
    return union_all(run_metrics)

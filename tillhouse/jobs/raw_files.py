"""Jobs that parse, audit and ingest archived raw files, which may contain malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import union_all
from tillhouse.operators.rules import IS_QUARANTINED
from tillhouse.sources.feeds import CLICKSTREAM, CUSTOMERS, FEEDS, PRODUCTS, Feed
from tillhouse.sources.formats import parse_csv_lines, parse_json_lines
from tillhouse.sources.landing import archive_id, extract_archive_id
from tillhouse.sources.staging import Staging
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse
from tillhouse.streaming import bronze


def parse_archive(archived_lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's archived files into one row per record, with its ``file_path``. No quality gate is applied."""
    lines_df = archived_lines_df.where(col("feed") == feed.name)
    if feed.format == "csv":
        records_df = parse_csv_lines(
            lines_df.where(col("line_no") != 1), "line_text", feed.columns
        )
    else:
        records_df = parse_json_lines(lines_df, "line_text", feed.columns)
    return records_df.select("file_path", *feed.columns)


def read_csv_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw product CSV by column position, handling quoting, invalid numbers and missing or extra fields."""
    return parse_archive(Staging(spark, data_dir).archived_lines(), PRODUCTS)


def read_json_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw clickstream JSON Lines, tolerating truncated lines and unknown or missing fields."""
    return parse_archive(Staging(spark, data_dir).archived_lines(), CLICKSTREAM)


def read_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw customer CDC events into envelopes with an operation, timestamp and nested before and after images."""
    return parse_archive(Staging(spark, data_dir).archived_lines(), CUSTOMERS)


def _restore_warehouse(archived_lines_df: DataFrame) -> Warehouse:
    warehouse = ScratchWarehouse(archived_lines_df.sparkSession)
    warehouse.landing.restore(archived_lines_df)
    return warehouse


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived files to the landing zone and count the records in each directory as of each batch."""
    lines_df = Staging(spark, data_dir).archived_lines()
    return _restore_warehouse(lines_df).landing.audit(deliveries=lines_df)


def ingest_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived files of all six feeds and count valid and quarantined rows per source file."""
    lines_df = Staging(spark, data_dir).archived_lines()
    warehouse = _restore_warehouse(lines_df)
    bronze.ingest(warehouse)

    validation_results_df = union_all(
        warehouse.read(f"bronze_{feed.name}").select(
            lit(feed.name).alias("feed"),
            extract_archive_id("_source_file").alias("archive_id"),
            IS_QUARANTINED,
        )
        for feed in FEEDS
    )
    files_df = (
        lines_df.where(col("feed").isin([feed.name for feed in FEEDS]))
        .select("feed", "file_path")
        .distinct()
    )
    counts_by_file_df = files_df.withColumn("archive_id", archive_id("file_path")).join(
        bronze.count_routes(validation_results_df, "feed", "archive_id"),
        ["feed", "archive_id"],
        "left",
    )
    return counts_by_file_df.drop("archive_id").fillna(0)

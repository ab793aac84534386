"""Readers for the staging folder, which holds unvalidated source-system data as Parquet.

``<feed>_feed.parquet`` holds a feed's rows with the ``batch_no`` of their delivery.
``landing_lines.parquet`` archives files that have not been parsed yet, one row per line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, now
from pyspark.sql.streaming import DataStreamReader

from tillhouse.files import HadoopFileSystem, escape_glob
from tillhouse.session import apply_defaults
from tillhouse.sources.feeds import DELIVERY, Feed, to_ddl

BATCH_BYTES_SETTING = "spark.tillhouse.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 1 << 40

ARCHIVED_LINE_COLUMNS = {
    "file_path": "string",
    "line_no": "bigint",
    "feed": "string",
    "line_text": "string",
    **DELIVERY,
}


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits micro-batch size, so a large backlog is checkpointed incrementally."""
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def with_ingestion_metadata(df: DataFrame) -> DataFrame:
    """Add source file and ingestion time columns. ``df`` must come directly from a file scan."""
    return df.withColumns(
        {"_source_file": col("_metadata.file_path"), "_ingested_at": now()}
    )


class Staging:
    """Reads the tables of one staging folder, each of which may be a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's rows with their ``batch_no``."""
        schema = to_ddl({**feed.columns, **DELIVERY})
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{feed.name}_feed.parquet"
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed as a stream, with ``batch_no`` and ingestion metadata."""
        name = f"{feed.name}_feed.parquet"
        if not HadoopFileSystem(self.spark).exists(f"{self.folder}/{name}"):
            raise FileNotFoundError(f"{self.folder}/{name}")
        # The file stream source only accepts a single file if its path is a glob pattern.
        pattern = f"{escape_glob(self.folder)}/{{{name}}}"
        schema = to_ddl({**feed.columns, **DELIVERY})
        return with_ingestion_metadata(
            stream_reader(self.spark).schema(schema).parquet(pattern)
        )

    def archived_lines(self) -> DataFrame:
        """Read the archived lines of the unparsed files."""
        return self.spark.read.schema(to_ddl(ARCHIVED_LINE_COLUMNS)).parquet(
            f"{self.folder}/landing_lines.parquet"
        )

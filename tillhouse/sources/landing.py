"""The landing zone: one append-only directory of CSV or JSON Lines files per feed.

Each batch is stored under ``<feed>/batch_no=<n>/``. If a source system does not use batch directories, each file is
treated as its own batch, numbered by its modification time in epoch milliseconds. The two numbering schemes are not
comparable, so a feed that mixes them is rejected.
"""

import copy
import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    format_string,
    inline,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.files import HadoopFileSystem, escape_glob
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.formats import (
    CSV_WRITE_OPTIONS,
    CsvDialect,
    prepare_csv_export,
    is_blank,
    parse_json_lines,
)
from tillhouse.sources.staging import stream_reader, with_ingestion_metadata
from tillhouse.sources.tables import empty_table_sql

MAX_RECORDS_PER_FILE = 1_000_000
# Offset for replay numbers, above any batch number assigned by a source system or derived from a modification time.
FIRST_REPLAY_NUMBER = 10**15

_EXPORT_PREFIX = "tillhouse-export-"
# gzip files are not splittable, so MAX_RECORDS_PER_FILE limits the work per read task.
_EXPORT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FIVE",
    "zlib.compress.strategy": "FILTERED",
}
# Sort keys for better compression: gzip's window spans only about 100 lines, and rows with the same key share other IDs.
_EXPORT_ORDER = {
    "customers": "after.customer_id",
    "orders": "customer_id",
    "inventory": "product_id",
    "clickstream": "session_id",
}
_FILE_COUNT_COLUMNS = {
    "batch_no": "bigint",
    "source": "string",
    "records": "bigint",
    "_source_file": "string",
}
# Spark's CSV reader skips lines that match this pattern.
_ONLY_CONTROL_CHARACTERS = r"^[\x00-\x20]*$"


def archive_id(path_col: str) -> Column:
    """Hash an archived file's path into the path-safe ID under which it is restored."""
    return sha2(path_col, 224)


def extract_archive_id(path_col: str) -> Column:
    """Extract the ``archive_id`` from the path of a restored file."""
    return _partition_value(col(path_col), "archive_id")


def _partition_value(path: Column, partition_key: str) -> Column:
    return substring_index(substring_index(path, f"/{partition_key}=", -1), "/", 1)


def _partition_number(path_col: str, partition_key: str) -> Column:
    return _partition_value(col(path_col), partition_key).try_cast("bigint")


def _delivery_number() -> Column:
    modified_at_ms = unix_millis("_metadata.file_modification_time")
    return coalesce(
        _partition_number("_metadata.file_path", "batch_no"), modified_at_ms
    )


def arrival_number(path_col: str, batch_no: Column | str) -> Column:
    """Return the number of the batch a row arrived in. Replayed rows keep their old ``batch_no`` only for ordering."""
    replay = when(
        col(path_col).contains("/replay="), _partition_number(path_col, "replay")
    )
    return coalesce(replay + FIRST_REPLAY_NUMBER, batch_no)


class LandingZone:
    """Writes batches to the landing zone, reads them as streams and audits record counts.

    ``feed_folders`` overrides the default directory per feed, for example with one a source system already writes to.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        csv_dialect: CsvDialect = CsvDialect.LINES,
        feed_folders: Mapping[str, str] | None = None,
    ):
        default_folders = {feed.name: f"{folder}/{feed.name}" for feed in FEEDS}
        if unknown_feeds := set(feed_folders or ()) - set(default_folders):
            raise ValueError(f"no such feed: {', '.join(sorted(unknown_feeds))}")
        self.spark = spark
        self.folder = folder
        self.csv_dialect = csv_dialect
        self._feed_folders = {**default_folders, **(feed_folders or {})}
        self._files = HadoopFileSystem(spark)
        self._restated: Mapping[str, str] = {}

    def with_restated(self, restated_folders: Mapping[str, str]) -> "LandingZone":
        """Return a copy of this zone with the per-feed directories where ``restate`` stores replacement files."""
        zone = copy.copy(self)
        zone._restated = restated_folders
        return zone

    def folder_of(self, feed: Feed) -> str:
        """Return the feed's landing directory."""
        return self._feed_folders[feed.name]

    def deliver(self, feed: Feed, df: DataFrame, replay: int | None = None) -> None:
        """Write ``df`` as gzipped files in the feed's format, partitioned by ``batch_no``.

        The write is idempotent: rows landed by earlier calls are skipped, preserving duplicate counts, so an
        extended or interrupted batch receives only its missing rows. Pass a ``replay`` number to deliberately
        resend rows from earlier batches.
        """
        subfolder = "" if replay is None else f"/replay={replay}"
        df = self._not_restated(feed, df.select(*feed.columns, "batch_no"))
        pending_df = self._not_landed(feed, df, self.folder_of(feed) + subfolder)
        if feed.name in _EXPORT_ORDER:
            pending_df = pending_df.sortWithinPartitions(
                xxhash64(_EXPORT_ORDER[feed.name])
            )
        options = {}
        if feed.format == "csv":
            pending_df = prepare_csv_export(pending_df, feed.columns)
            options = CSV_WRITE_OPTIONS
        writer = pending_df.withColumn("feed", lit(feed.name)).write.partitionBy(
            "feed", "batch_no"
        )
        writer = writer.format(feed.format).options(
            **options, **_EXPORT_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
        )
        self._land(writer, subfolder, f"/{_EXPORT_PREFIX}{uuid.uuid4().hex}")

    def _not_landed(self, feed: Feed, df: DataFrame, folder: str) -> DataFrame:
        """Return the rows that have not landed yet. Only batches with mismatched checksums are compared row by row."""
        paths = self._files.find(folder, f"batch_no=*/{_EXPORT_PREFIX}*")
        landed_batches = {
            int(path.split("/")[0].removeprefix("batch_no=")) for path in paths
        }
        checksums = (
            _compute_checksums(df.where(col("batch_no").isin(landed_batches)))
            if landed_batches
            else {}
        )
        if not checksums:
            return df
        export_glob = f"{escape_glob(folder)}/batch_no={{{','.join(map(str, checksums))}}}/{_EXPORT_PREFIX}*"
        landed_df = self._records(self.spark.read, feed, export_glob).select(df.columns)
        matched = [
            batch
            for batch, checksum in _compute_checksums(landed_df).items()
            if checksums[batch] == checksum
        ]
        df, landed_df = (
            side_df.where(~col("batch_no").isin(matched)) for side_df in (df, landed_df)
        )
        return df if len(matched) == len(checksums) else df.exceptAll(landed_df)

    def restate(
        self, feed: Feed, df: DataFrame, ingested_df: DataFrame, old_zone: "LandingZone"
    ) -> None:
        """Supersede all source files of ``ingested_df``, which was read from ``old_zone``, with the rows in ``df``.

        Later reads skip the superseded files. Their batch checksums are saved so that redelivering a batch neither
        duplicates its rows nor restores deleted data.
        """
        folder = self._restated[feed.name]
        LandingZone(self.spark, folder).deliver(feed, df)
        self._files.make_folder(f"{folder}/{feed.name}")
        superseded_df = ingested_df.select("_source_file").union(
            old_zone.superseded_files(feed)
        )
        superseded_df.distinct().write.parquet(f"{folder}/superseded")
        checksums = _compute_checksums(
            ingested_df.select(*feed.columns, "batch_no")
        ) | old_zone._original_checksums(feed)
        self._files.create(
            f"{folder}/checksums.json", json.dumps(list(checksums.items()))
        )

    def superseded_files(self, feed: Feed) -> DataFrame:
        """Return the ``_source_file`` of each landed file that has been restated and is now excluded from reads."""
        if feed.name not in self._restated:
            return self.spark.sql(empty_table_sql({"_source_file": "string"}))
        return self.spark.read.schema("_source_file string").parquet(
            f"{self._restated[feed.name]}/superseded"
        )

    def _original_checksums(self, feed: Feed) -> dict[int, int]:
        if feed.name not in self._restated:
            return {}
        return dict(
            json.loads(
                self._files.read_text(f"{self._restated[feed.name]}/checksums.json")
            )
        )

    def _not_restated(self, feed: Feed, df: DataFrame) -> DataFrame:
        if not (original_checksums := self._original_checksums(feed)):
            return df
        is_restated = col("batch_no").isin(list(original_checksums))
        if (
            mismatches := _compute_checksums(df.where(is_restated)).items()
            - original_checksums.items()
        ):
            raise ValueError(
                f"{feed.name} delivery {min(mismatches)[0]} has been restated; send new rows in a new one"
            )
        return df.where(~is_restated)

    def _in_force(self, feed: Feed, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        """Read the feed's directory with ``read_fn``, replacing superseded files with their restated versions."""
        df = read_fn(self.folder_of(feed))
        if feed.name not in self._restated:
            return df
        active_df = lookup_join(
            df, self.superseded_files(feed), ["_source_file"], "left_anti"
        )
        return active_df.unionByName(
            read_fn(f"{self._restated[feed.name]}/{feed.name}")
        )

    def restore(self, archive_df: DataFrame) -> None:
        """Restore archived lines to files readable with the ``LINES`` dialect, skipping unknown feeds.

        Large files are split into chunks so that no single task has to write an entire file. Every chunk of a
        CSV file starts with a header.
        """
        chunk_keys = ["feed", "batch_no", "archive_id", "piece"]
        lines_df = archive_df.where(
            col("feed").isin([feed.name for feed in FEEDS])
        ).withColumns(
            {
                "archive_id": archive_id("file_path"),
                "piece": floor(col("line_no") / MAX_RECORDS_PER_FILE),
            }
        )
        default_headers = {
            feed.name: ",".join(feed.columns) for feed in FEEDS if feed.format == "csv"
        }
        is_csv = col("feed").isin(*default_headers)
        is_header = is_csv & (col("line_no") == 1)
        header = coalesce(
            F.max(when(is_header & col("line_text").rlike(r"\w"), col("line_text"))),
            *[
                when(col("feed") == name, default_header)
                for name, default_header in default_headers.items()
            ],
        )
        headers_df = (
            lines_df.where(is_csv).groupBy(*chunk_keys).agg(header.alias("line_text"))
        )
        # A tab-only line counts as a record, but Spark's CSV reader skips it as blank unless it is quoted.
        needs_quoting = (
            is_csv
            & col("line_text").rlike(_ONLY_CONTROL_CHARACTERS)
            & ~is_blank("line_text")
        )
        text = when(needs_quoting, format_string('"%s"', "line_text")).otherwise(
            col("line_text")
        )
        body_df = lines_df.where(~is_header).select(
            *chunk_keys, "line_no", text.alias("line_text")
        )
        chunks_df = (
            union_all([headers_df, body_df])
            .repartition(*chunk_keys)
            .sortWithinPartitions(*chunk_keys, "line_no")
        )
        self._land(
            chunks_df.drop("line_no").write.format("text").partitionBy(*chunk_keys)
        )

    def _land(
        self, writer: DataFrameWriter, prefix: str = "", suffix: str = ""
    ) -> None:
        """Write to a staging directory hidden from readers, then move each complete batch into place.

        ``prefix`` and ``suffix`` are the path segments before and after the batch directory in the destination.
        """
        staging_dir = f"{self.folder}/_incoming/{uuid.uuid4().hex}"
        self._files.make_temporary_folder(staging_dir)
        writer.mode("append").save(staging_dir)
        for path in self._files.find(staging_dir, "feed=*/batch_no=*"):
            feed_name, batch_dir = path.removeprefix("feed=").split("/")
            self._files.move(
                f"{staging_dir}/{path}",
                f"{self._feed_folders[feed_name]}{prefix}/{batch_dir}{suffix}",
            )

    def stream(self, feed: Feed) -> DataFrame:
        """Read the feed as a stream with its declared schema, plus lineage and corrupt record columns."""
        folder = self.folder_of(feed)
        self._files.make_folder(folder)
        self._refuse_mixed_numbering(folder)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = stream_reader(self.spark).option("maxFileAge", "36500d")
        return self._in_force(feed, partial(self._records, reader, feed))

    def _records(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed, path: str
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        is_csv = feed.format == "csv"
        raw_df = (
            self.csv_dialect.scan(reader, path, feed.columns)
            if is_csv
            else reader.text(path, lineSep="\n")
        )
        raw_df = with_ingestion_metadata(raw_df).withColumn(
            "batch_no", _delivery_number()
        )
        if is_csv:
            return self.csv_dialect.parse(
                raw_df, feed.columns, col("_source_file").contains(f"/{_EXPORT_PREFIX}")
            )
        return parse_json_lines(raw_df, "value", feed.columns)

    def _refuse_mixed_numbering(self, folder: str) -> None:
        if all(
            name.startswith(("batch_no=", "replay="))
            for name in self._files.find(folder, "[!_.]*")
        ):
            return
        df = self.spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
        by_scheme = df.where(~col("path").contains("/replay=")).groupBy(
            _partition_number("path", "batch_no").isNull()
        )
        if (
            len(examples := [row[1] for row in by_scheme.agg(F.min("path")).collect()])
            > 1
        ):
            raise ValueError(
                f"put all or none of a feed's files in batch_no folders, unlike {' and '.join(examples)}"
            )

    def audit(self, deliveries: DataFrame | None = None) -> DataFrame:
        """Return cumulative record counts per batch and feed, including malformed lines but not headers or blanks.

        A missing or empty directory counts as 0; other read errors are raised. Every ``batch_no`` in
        ``deliveries`` is reported, even if no records landed for it.
        """
        count_dfs = [
            self._in_force(feed, partial(self._count_records, feed)) for feed in FEEDS
        ]
        if deliveries is not None:
            count_dfs.append(deliveries.select("batch_no").distinct())
        feed_structs = [
            struct(lit(feed.name).alias("feed"), lit(feed.format).alias("format"))
            for feed in FEEDS
        ]
        batch_counts_df = (
            union_all(count_dfs)
            .select("*", inline(array(*feed_structs)))
            .groupBy("batch_no", "feed", "format")
            .agg(
                F.sum(
                    when(col("source") == col("feed"), col("records")).otherwise(0)
                ).alias("added")
            )
        )
        running_total = F.sum("added").over(
            Window.partitionBy("feed").orderBy("batch_no")
        )
        return batch_counts_df.select(
            "batch_no", "feed", "format", running_total.alias("row_count")
        )

    def _count_records(self, feed: Feed, folder: str) -> DataFrame:
        if not self._files.exists(folder):
            return self.spark.sql(empty_table_sql(_FILE_COUNT_COLUMNS))
        lines_df = self.spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        is_csv = feed.format == "csv"
        return (
            lines_df.where(
                ~(
                    col("value").rlike(_ONLY_CONTROL_CHARACTERS)
                    if is_csv
                    else is_blank("value")
                )
            )
            .groupBy(
                arrival_number("_metadata.file_path", _delivery_number()).alias(
                    "batch_no"
                ),
                "_metadata.file_path",
            )
            .agg((count("*") - int(is_csv)).alias("records"))
            .select(
                "batch_no",
                lit(feed.name).alias("source"),
                "records",
                col("file_path").alias("_source_file"),
            )
        )


def _compute_checksums(df: DataFrame) -> dict[int, int]:
    """Compute a checksum per batch. Rows are serialized to JSON first because Spark's hash functions skip nulls."""
    checksum = F.sum(xxhash64(to_json(struct(*df.columns))).cast("decimal(28,0)"))
    return {
        batch_no: int(total)
        for batch_no, total in df.groupBy("batch_no").agg(checksum).collect()
    }

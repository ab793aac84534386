"""Append-only tables backed by Spark's streaming file sink, with exactly-once writes and batch or streaming reads."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, now, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.files import HadoopFileSystem
from tillhouse.operators.joins import union_all
from tillhouse.sources.feeds import Columns, to_ddl
from tillhouse.sources.formats import PARQUET_WRITE_OPTIONS
from tillhouse.sources.staging import stream_reader
from tillhouse.sources.tables import (
    COMMIT_MARKER,
    cast_expressions,
    parquet_path_sql,
    empty_table_sql,
)

# Monotonically increasing partition column that identifies each micro-batch of a log.
APPEND_NO = "append_no"
# Backlogs below this size are cheap to shuffle by day, and would otherwise produce many small files.
LARGE_BACKLOG_BYTES = 16 << 20
# A task writing to many date partitions buffers Parquet pages of this size for every open file.
_DAILY_PAGE_BYTES = 1 << 18


@dataclass(frozen=True, eq=False)
class SinkDefinition:
    """Definition of an append-only streaming table, optionally filtered by ``condition``.

    ``overruled`` maps columns whose stored values are stale to SQL expressions that recompute them on read.
    """

    name: str
    description: str
    columns: Columns
    stored_in: str
    partition_by: Sequence[str] = ()
    condition: str = "true"
    overruled: Mapping[str, str] = field(default_factory=dict)

    @property
    def projection(self) -> list[str]:
        """SQL select expressions for the columns, with overrides applied."""
        return [
            f"{self.overruled.get(name, f'`{name}`')} AS `{name}`"
            for name in self.columns
        ]


class SinkTable:
    """An append-only table written by a single streaming query."""

    def __init__(self, spark: SparkSession, folder: str, definition: SinkDefinition):
        self.spark = spark
        self.folder = folder
        self.definition = definition
        self._stored_columns = definition.columns

    def exists(self) -> bool:
        """Return whether any micro-batch has been committed."""
        return bool(
            HadoopFileSystem(self.spark).find(self.folder, "_spark_metadata/[0-9]*")
        )

    def read(self) -> DataFrame:
        """Read the committed rows as a batch DataFrame."""
        if not self.exists():
            return self.spark.sql(empty_table_sql(self.definition.columns))
        scans = [
            self._scan(*location).selectExpr(*self.definition.projection)
            for location in self._places().items()
        ]
        return union_all(scans).where(self.definition.condition)

    def statement(self) -> str:
        """Return a SQL query over the committed rows, for use in a view definition."""
        columns = ", ".join(cast_expressions(self.definition.columns))
        locations = [
            loc
            for loc in self._places().items()
            if self.exists() and not self._scan(*loc).isEmpty()
        ]
        scans = [
            f"SELECT {columns} FROM {parquet_path_sql(folder)} WHERE {predicate}"
            for folder, predicate in locations
        ]
        rows = " UNION ALL ".join(scans) or empty_table_sql(self.definition.columns)
        projected_sql = f"SELECT {', '.join(self.definition.projection)} FROM ({rows})"
        return f"SELECT * FROM ({projected_sql}) WHERE {self.definition.condition}"

    def stream(self) -> DataFrame:
        """Read the committed rows as a streaming DataFrame."""
        rows = (
            stream_reader(self.spark)
            .schema(to_ddl(self._stored_columns))
            .parquet(self.folder)
        )
        return rows.selectExpr(*self.definition.projection).where(
            self.definition.condition
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends the declared columns of ``stream_df``."""
        writer = stream_df.selectExpr(
            *cast_expressions(self._stored_columns)
        ).writeStream.format("parquet")
        return writer.partitionBy(*self.definition.partition_by).options(
            **PARQUET_WRITE_OPTIONS, path=self.folder
        )

    def backlog_writer(self, stream_df: DataFrame, size: int) -> DataStreamWriter:
        """Return a stream writer for the initial load from a source of ``size`` bytes."""
        return self.writer(stream_df)

    def _places(self) -> dict[str, str]:
        """Map each of the table's data folders to the filter that selects its active partitions."""
        return {self.folder: "true"}

    def _scan(self, folder: str, partition_filter: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self._stored_columns))
            .parquet(folder)
            .where(partition_filter)
        )


class DailyLog(SinkTable):
    """A sink table partitioned by day and ``APPEND_NO``, with support for small-file compaction.

    File sink output cannot be replaced, and downstream streams depend on it. Compaction therefore copies the rows
    appended since the previous compaction to a separate folder, which batch reads then use for those rows.
    """

    def __init__(self, spark: SparkSession, folder: str, definition: SinkDefinition):
        super().__init__(spark, folder, definition)
        self.day = definition.partition_by[0]
        self._stored_columns = {**definition.columns, APPEND_NO: "bigint"}
        self._compacted = f"{folder}_compacted"

    def writer(
        self, stream_df: DataFrame, append_no: Column | None = None
    ) -> DataStreamWriter:
        """Return a stream writer that appends ``stream_df``. ``append_no`` defaults to the micro-batch timestamp.

        Rebalancing prevents late-arriving rows from producing one file per task and day, and splits skewed days.
        """
        append_no = unix_millis(now()) if append_no is None else append_no
        return super().writer(
            stream_df.hint("rebalance", self.day).withColumn(APPEND_NO, append_no)
        )

    def backlog_writer(self, stream_df: DataFrame, size: int) -> DataStreamWriter:
        """Skip the shuffle for a large backlog. Each task then writes one file per day, to be compacted later."""
        if size < LARGE_BACKLOG_BYTES:
            return self.writer(stream_df)
        writer = super().writer(stream_df.withColumn(APPEND_NO, unix_millis(now())))
        return writer.option("parquet.page.size", _DAILY_PAGE_BYTES)

    def uncompacted(self) -> DataFrame:
        """Return rows appended since the last compaction, with ``APPEND_NO``, ``_file`` path and ``_row`` index."""
        metadata_columns = {
            "_file": col("_metadata.file_path"),
            "_row": col("_metadata.row_index"),
        }
        return self._scan(self.folder, self._places()[self.folder]).withColumns(
            metadata_columns
        )

    def add_compaction(
        self,
        rows: DataFrame,
        last_append_no: int,
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Rewrite the ``uncompacted`` rows up to ``last_append_no``, and commit unless ``validate`` raises."""
        folder = (
            f"{self._compacted}/compaction={last_append_no}_{uuid.uuid4().hex[:12]}"
        )
        writer = rows.select(*self.definition.columns).write.options(
            **PARQUET_WRITE_OPTIONS
        )
        writer.parquet(folder, partitionBy=self.day)
        validate(self._scan(folder, "true"))
        HadoopFileSystem(self.spark).create(
            f"{folder}/{COMMIT_MARKER}", self.definition.description
        )

    def compactions(self) -> list[str]:
        """List the committed compactions by name. Each name starts with the last append number it includes."""
        markers = HadoopFileSystem(self.spark).find(
            self._compacted, f"compaction=*/{COMMIT_MARKER}"
        )
        return [marker.split("/")[0].removeprefix("compaction=") for marker in markers]

    def _places(self) -> dict[str, str]:
        if not (names := self.compactions()):
            return super()._places()
        return {
            self.folder: f"{APPEND_NO} > {max(int(name.partition('_')[0]) for name in names)}",
            self._compacted: f"compaction IN ({', '.join(map(repr, names))})",
        }

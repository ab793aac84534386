"""Access to a warehouse environment's landing zone, tables and streaming checkpoints."""

import copy
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import HadoopFileSystem, ManagedFolder
from tillhouse.operators.rules import Rules, flag_expressions
from tillhouse.session import apply_defaults, get_shared_folder
from tillhouse.sources.catalog import TABLES
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.formats import CsvDialect
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.revisions import Revision
from tillhouse.sources.sinks import APPEND_NO, DailyLog, SinkDefinition, SinkTable
from tillhouse.sources.tables import VersionedTable

ENVIRONMENT_SETTING = "spark.tillhouse.environment"
DEFAULT_ENVIRONMENT = "dev"


class Warehouse:
    """A warehouse rooted at ``<root>/<environment>``. All state is kept in storage, not in this object.

    Tables maintained by its jobs are also registered in the Spark catalog as ``<environment>.<table>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str | None = None,
        csv_dialect: CsvDialect = CsvDialect.LINES,
        feed_folders: Mapping[str, str] | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.environment = environment or spark.conf.get(
            ENVIRONMENT_SETTING, DEFAULT_ENVIRONMENT
        )
        if not re.fullmatch(r"[A-Za-z]\w*", self.environment, re.ASCII):
            raise ValueError(
                f"an environment is named like a database, not {self.environment!r}"
            )
        self.folder = f"{str(root).rstrip('/')}/{self.environment}"
        self._landing = LandingZone(
            spark, f"{self.folder}/landing", csv_dialect, feed_folders
        )
        self._files = HadoopFileSystem(spark)
        self._draft: Revision | None = None

    @property
    def landing(self) -> LandingZone:
        """The landing zone."""
        revision = self._revision()
        restated = [feed.name for feed in FEEDS if feed.name in revision.homes]
        return self._landing.with_restated(
            {name: f"{self._home(revision, name)}/landing/{name}" for name in restated}
        )

    def gate(self, feed: Feed) -> Rules:
        """Return the feed's validation rules in this warehouse."""
        return self._revision().gates.get(feed.name, feed.gate)

    def table(self, name: str) -> SinkTable | VersionedTable:
        """Look up a catalog table by name, whether or not it has been written yet."""
        definition = TABLES[name]
        revision = self._revision()
        if not isinstance(definition, SinkDefinition):
            return VersionedTable(
                self.spark, f"{self._home(revision, name)}/tables/{name}", definition
            )
        base_table = definition.stored_in
        if (
            rules := revision.gates.get(base_table.removeprefix("bronze_"))
        ) is not None:
            definition = replace(definition, overruled=flag_expressions(rules))
        table_cls = DailyLog if APPEND_NO in definition.partition_by else SinkTable
        return table_cls(
            self.spark,
            f"{self._home(revision, base_table)}/tables/{base_table}",
            definition,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, or an empty DataFrame if it has not been written yet."""
        return self.table(name).read()

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes a table.

        Without the checkpoint, micro-batch IDs would restart from 0 and the table would skip them as replays.
        """
        folder = f"{self._home(self._revision(), name)}/progress/{name}"
        if not self._files.exists(folder) and self.table(name).exists():
            raise RuntimeError(
                f"{name} has been written to, but its stream's progress is missing from {folder}"
            )
        return folder

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table, refresh its view in the Spark catalog, and return the stored rows."""
        stored_df = self.table(name).replace(df)
        self.announce(name)
        return stored_df

    def announce(self, *names: str) -> None:
        """Create or refresh each table's ``<environment>.<name>`` view, with its description as the comment."""
        if self._draft:
            return
        for database in (self.environment, f"{self.environment}_buckets"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in map(self.table, names):
            sql = (
                table.statement()
                if isinstance(table, SinkTable)
                else table.statement(f"{self.environment}_buckets")
            )
            description = table.definition.description.replace("'", "\\'")
            view = f"{self.environment}.{table.definition.name}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT '{description}' AS {sql}"
            )

    def register_views(self) -> list[str]:
        """Register each existing table's current rows as a temp view of the same name, and return the names."""
        names = [name for name in TABLES if self.table(name).exists()]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    @contextmanager
    def rebuilding(
        self,
        tables: Sequence[str],
        gates: Mapping[str, Rules] | None = None,
        restated: Sequence[Feed] = (),
    ) -> Iterator["Warehouse"]:
        """Yield a draft of this warehouse in which ``tables`` start empty, and commit it if the block succeeds.

        ``gates`` overrides validation rules, and ``restated`` feeds get a new location for their past deliveries.
        """
        draft = copy.copy(self)
        draft._draft = self._revision().following(
            [*tables, *(feed.name for feed in restated)], gates or {}
        )
        yield draft
        draft._draft.commit(self._files, self.folder)

    def superseded_folders(self) -> list[str]:
        """List the folders that are no longer referenced by any table."""
        tables = [
            table
            for table in map(self.table, TABLES)
            if isinstance(table, VersionedTable)
        ]
        stale_folders = [
            folder for table in tables for folder in table.superseded_folders()
        ]
        return [
            *stale_folders,
            *(f"{self.folder}/{path}" for path in self._rebuilt_away()),
        ]

    def discard_superseded(self) -> None:
        """Do nothing: a persistent warehouse leaves deletion to the storage retention policy."""

    def _rebuilt_away(self) -> list[str]:
        """List the relative paths of folders replaced by a rebuild or orphaned by an abandoned draft."""
        revision, stale_paths = self._revision(), []
        for path in self._files.find(self.folder, "{tables,progress}/*"):
            if path.rpartition("/")[2].removesuffix("_compacted") in revision.homes:
                stale_paths.append(path)
        for path in self._files.find(
            self.folder, "revisions/[0-9]*_*/{landing,tables,progress}/*"
        ):
            revision_dir, _, name = path.rsplit("/", 2)
            is_current_or_older = (
                int(revision_dir.removeprefix("revisions/").partition("_")[0])
                <= revision.number
            )
            if (
                is_current_or_older
                and revision.homes.get(name.removesuffix("_compacted")) != revision_dir
            ):
                stale_paths.append(path)
        return stale_paths

    def _revision(self) -> Revision:
        return self._draft or Revision.latest(self._files, self.folder)

    def _home(self, revision: Revision, name: str) -> str:
        return (
            f"{self.folder}/{revision.homes[name]}"
            if name in revision.homes
            else self.folder
        )


class ScratchWarehouse(Warehouse):
    """A temporary warehouse in shared storage for a single job. Its files are deleted when the application exits."""

    def __init__(self, spark: SparkSession, environment: str | None = None):
        self._root = ManagedFolder(spark, get_shared_folder(spark))
        super().__init__(spark, self._root.path, environment)

    def announce(self, *names: str) -> None:
        """Skip catalog registration, because the catalog may outlive scratch tables."""

    def discard_superseded(self) -> None:
        """Delete folders superseded by rebuilds. This is safe because the application wrote them in its own folder."""
        for path in self._rebuilt_away():
            self._root.remove(self.environment, *path.split("/"))

    @contextmanager
    def rebuilding(
        self,
        tables: Sequence[str],
        gates: Mapping[str, Rules] | None = None,
        restated: Sequence[Feed] = (),
    ) -> Iterator[Warehouse]:
        """Rebuild, then delete the restated feeds' original landing files, since no external producer writes here."""
        with super().rebuilding(tables, gates, restated) as draft:
            yield draft
        for feed in restated:
            self._root.remove(self.environment, "landing", feed.name)


def resolve_warehouse(
    spark: SparkSession, root: str | None, environment: str | None
) -> Warehouse:
    """Return a persistent warehouse under ``root``, or a scratch warehouse if no root is given."""
    return (
        Warehouse(spark, root, environment)
        if root
        else ScratchWarehouse(spark, environment)
    )

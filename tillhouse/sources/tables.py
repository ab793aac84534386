"""Versioned Parquet tables with atomic commits.

Each write goes to its own folder, which becomes visible only once it contains a commit marker. Nothing is
overwritten, so readers never see a partial write and a failed job leaves the table unchanged.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.files import HadoopFileSystem, escape_glob
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.keys import require_primary_key
from tillhouse.sources.buckets import (
    get_bucket_count,
    register_bucketed_table,
    read_bucketed,
    bucketed_join_condition,
    write_bucketed,
)
from tillhouse.sources.feeds import Columns, to_ddl
from tillhouse.sources.formats import PARQUET_WRITE_OPTIONS

_log = logging.getLogger(__name__)

# Boolean delete marker: upserting a row with this column set deletes its key from the table.
TOMBSTONE = "_withdrawn"
_IS_NOT_DELETED = f"{TOMBSTONE} IS NOT TRUE"
_UPSERT_COLUMNS = {TOMBSTONE: "boolean", "_serial": "int"}

# Upserts slow down reads, so a table is compacted into a new snapshot once enough of them accumulate. Below the
# upper limit they must also reach a fraction of its row count, or small batches would keep rewriting a huge table.
MIN_UPSERTS_TO_COMPACT = 8
MAX_UNCOMPACTED_UPSERTS = 256
MIN_FRACTION_TO_COMPACT = 0.25

# The marker holds the table's description, so that it stays with the data regardless of the catalog in use.
COMMIT_MARKER = "_COMMITTED"
# Folder names start with the write's serial number, zero-padded so that they sort in write order.
_SERIAL_DIGITS = 8


@dataclass(frozen=True, eq=False)
class TableDefinition:
    """Definition of a table written by batch jobs or micro-batches.

    If ``keys`` is set, writes are upserts on those keys. ``bookkeeping`` columns are internal state for later
    merges and are hidden from readers. Large tables set ``bucket_by`` to their merge lookup columns, so that
    neither merges nor reads shuffle the table. Bucket and key columns are never null.
    """

    name: str
    description: str
    columns: Columns
    keys: Sequence[str] = ()
    enforce_keys: bool = False
    bookkeeping: Columns = field(default_factory=dict)
    bucket_by: Sequence[str] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        """The physical schema, including bookkeeping columns."""
        return {**self.columns, **self.bookkeeping}


def cast_expressions(columns: Columns) -> list[str]:
    """Return SQL expressions that cast the columns to their declared types."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()]


def empty_table_sql(columns: Columns) -> str:
    """Return SQL for an empty table, in a form that lets the optimizer prune the joins and unions that use it."""
    return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{name}`' for name, dtype in columns.items())} LIMIT 0"


def parquet_path_sql(path: str) -> str:
    """Return the SQL table identifier for the Parquet files at ``path``."""
    return f"parquet.`{path.replace('`', '``')}`"


@dataclass(frozen=True, order=True)
class Version:
    """A committed write: either a full snapshot or the delta from one ``step`` (a micro-batch)."""

    serial: int
    step: int
    is_whole: bool
    buckets: int
    folder: str


class VersionedTable:
    """A table that is fully replaced or updated in numbered steps. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, definition: TableDefinition):
        self.spark = spark
        self.folder = folder
        self.definition = definition
        self._files = HadoopFileSystem(spark)

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        versions = []
        for marker in self._files.find(self.folder, f"*/{COMMIT_MARKER}"):
            name = marker.removesuffix(f"/{COMMIT_MARKER}")
            serial, kind, step, buckets, _ = name.split("_")
            versions.append(
                Version(
                    int(serial),
                    int(step),
                    kind == "whole",
                    int(buckets),
                    f"{self.folder}/{name}",
                )
            )
        return sorted(versions)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions())

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from old or failed writes, for the storage retention policy to expire."""
        versions = self.versions()
        # The last step may still be replayed, which reads both its own output and the previous table state.
        retained = _active_versions(
            [version for version in versions if version.step < versions[-1].step]
        )
        folders = [
            f"{self.folder}/{name}"
            for name in self._files.find(self.folder, "[0-9]*_{whole,part}_*")
        ]
        return [
            folder for folder in folders if retained and folder < retained[0].folder
        ]

    def read(self) -> DataFrame:
        """Read the current rows, or an empty DataFrame if the table has never been written."""
        return self.read_state().drop(*self.definition.bookkeeping)

    def read_state(
        self, keys_df: DataFrame | None = None, before_step: int | None = None
    ) -> DataFrame:
        """Read the table with its bookkeeping columns, optionally as it was before ``before_step``.

        ``keys_df`` holds the lookup keys the caller needs. Most other rows are then filtered out before any
        shuffle: with a semi join if the table is bucketed by those columns, otherwise with a Bloom filter.
        """
        active = _active_versions(
            [v for v in self.versions() if before_step is None or v.step < before_step]
        )
        if not active:
            return self.spark.sql(empty_table_sql(self.definition.stored_columns))
        bucket_keys = list(self.definition.bucket_by)

        def prefilter(df: DataFrame) -> DataFrame:
            if (
                keys_df is not None
                and active[0].buckets
                and keys_df.columns == bucket_keys
            ):
                # Match the bucket count: if the keys had more partitions, Spark would shuffle the table instead.
                return df.join(
                    keys_df.distinct().repartition(active[0].buckets, *bucket_keys),
                    bucket_keys,
                    "left_semi",
                )
            return df if keys_df is None else prefilter_by_keys(df, keys_df)

        snapshot_df = prefilter(self._scan(active[0]))
        if len(active) == 1:
            return snapshot_df
        query = self._combination(self.definition.stored_columns, len(active) - 1)
        return self.spark.sql(
            query, whole=snapshot_df, parts=prefilter(self._scan(*active[1:]))
        )

    def statement(self, database: str) -> str:
        """Return SQL for a view of the current rows. A bucketed snapshot is registered in ``database``."""
        if not (active := _active_versions(self.versions())):
            return empty_table_sql(self.definition.columns)
        snapshot_ref = parquet_path_sql(active[0].folder)
        if active[0].buckets:
            snapshot_ref = f"{database}.{self.definition.name}_{active[0].folder.rpartition('_')[2]}"
            register_bucketed_table(self.spark, snapshot_ref, *self._layout(active[0]))
        delta_names = [version.folder.rpartition("/")[2] for version in active[1:]]
        deltas_ref = parquet_path_sql(
            f"{escape_glob(self.folder)}/{{{','.join(delta_names)}}}"
        )
        return self._combination(self.definition.columns, len(delta_names)).format(
            whole=snapshot_ref, parts=deltas_ref
        )

    def _combination(self, columns: Columns, delta_count: int) -> str:
        """Build the merge-on-read SQL template that applies deltas (``{parts}``) to the snapshot (``{whole}``)."""
        select_list = ", ".join(map("`{}`".format, columns))
        keys = self.definition.keys
        base_sql = "{whole} AS whole"
        deltas_sql = "{parts}"
        if keys and delta_count:
            base_sql += " ANTI JOIN {parts} AS part ON " + bucketed_join_condition(
                "whole", "part", keys, self.definition.bucket_by
            )
        if keys and delta_count > 1:
            latest_sql = f"SELECT max_by(struct({select_list}, {TOMBSTONE}), _serial) AS newest FROM {deltas_sql}"
            deltas_sql = (
                f"(SELECT newest.* FROM ({latest_sql} GROUP BY {', '.join(keys)}))"
            )
        sources = (
            [base_sql, f"{deltas_sql} WHERE {_IS_NOT_DELETED}"]
            if delta_count
            else [base_sql]
        )
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM {source}" for source in sources
        )

    def next_step(self) -> int:
        """Return the next step number for a batch write. Streaming writes use their micro-batch ID instead."""
        return max((version.step + 1 for version in self.versions()), default=0)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._scan(self._commit(df, self.next_step(), is_whole=True))

    def write(self, step: int, df: DataFrame) -> DataFrame:
        """Append or upsert ``df`` as one step, unless that step is already committed; see ``merge``."""
        return self._write_once(step, lambda: df)

    def merge(
        self,
        step: int,
        keys_df: DataFrame,
        compute_changes: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append or upsert ``compute_changes(read_state(keys_df))`` as one step, and return the rows written.

        The write is idempotent: a step replayed after a failure reuses its existing commit.
        """
        return self._write_once(step, lambda: compute_changes(self.read_state(keys_df)))

    def _write_once(self, step: int, build_df: Callable[[], DataFrame]) -> DataFrame:
        versions = self.versions()
        if versions and step < versions[-1].step:
            raise ValueError(
                f"{self.definition.name} is at step {versions[-1].step} but was given step {step}: "
                "the job's progress folder does not belong to this table"
            )
        committed = next(
            (version for version in versions if version.step == step), None
        )
        if committed is None:
            committed = self._commit(build_df(), step, is_whole=not versions)
            if self._is_due_for_folding([*versions, committed]):
                self._commit(self.read_state(), step, is_whole=True)
        df = self._scan(committed)
        return (
            df
            if committed.is_whole
            else df.where(_IS_NOT_DELETED).drop(*_UPSERT_COLUMNS)
        )

    def _is_due_for_folding(self, versions: list[Version]) -> bool:
        snapshot, *deltas = _active_versions(versions)
        if (
            not (self.definition.keys or self.definition.bucket_by)
            or len(deltas) < MIN_UPSERTS_TO_COMPACT
        ):
            return False
        # Compare row counts, not bytes: a small write is mostly Parquet footer, and a large one compresses far better.
        meets_row_threshold = (
            self._scan(*deltas).count()
            >= MIN_FRACTION_TO_COMPACT * self._scan(snapshot).count()
        )
        return meets_row_threshold or len(deltas) > MAX_UNCOMPACTED_UPSERTS

    def _commit(self, df: DataFrame, step: int, is_whole: bool) -> Version:
        serial = max((version.serial for version in self.versions()), default=-1) + 1
        buckets = (
            get_bucket_count(self.spark)
            if is_whole and self.definition.bucket_by
            else 0
        )
        name = f"{serial:0{_SERIAL_DIGITS}d}_{'whole' if is_whole else 'part'}_{step}_{buckets}_{uuid.uuid4().hex[:12]}"
        version = Version(serial, step, is_whole, buckets, f"{self.folder}/{name}")

        df = df if TOMBSTONE in df.columns else df.withColumn(TOMBSTONE, lit(False))
        df = (
            df.where(_IS_NOT_DELETED)
            if is_whole
            else df.withColumn("_serial", lit(serial))
        )
        df = df.selectExpr(*cast_expressions(self._columns_of(version)))
        if buckets:
            write_bucketed(df, version.folder, self.definition.bucket_by, buckets)
        else:
            df.write.options(**PARQUET_WRITE_OPTIONS).parquet(version.folder)

        if self.definition.enforce_keys:
            require_primary_key(self._scan(version), self.definition.keys)
        if any(other.serial >= serial for other in self.versions()):
            raise RuntimeError(
                f"another job wrote {self.definition.name} in the meantime"
            )
        self._files.create(
            f"{version.folder}/{COMMIT_MARKER}", self.definition.description
        )
        _log.info(
            "committed step %d of %s in %s", step, self.definition.name, version.folder
        )
        return version

    def _columns_of(self, version: Version) -> Columns:
        return self.definition.stored_columns | (
            {} if version.is_whole else _UPSERT_COLUMNS
        )

    def _layout(self, version: Version) -> tuple[str, Columns, Sequence[str], int]:
        return (
            version.folder,
            self._columns_of(version),
            self.definition.bucket_by,
            version.buckets,
        )

    def _scan(self, first: Version, *others: Version) -> DataFrame:
        if first.buckets:
            return read_bucketed(self.spark, *self._layout(first))
        folders = [version.folder for version in (first, *others)]
        return self.spark.read.schema(to_ddl(self._columns_of(first))).parquet(*folders)


def _active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest snapshot and all subsequent deltas."""
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.is_whole
    ]
    return versions[snapshot_indices[-1] :] if snapshot_indices else []

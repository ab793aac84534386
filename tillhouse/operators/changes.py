"""Apply CDC feeds to current-state tables (SCD type 1) and history tables (SCD type 2).

Changes are ordered by sequence, not arrival time, so the result does not depend on how the feed is batched.
Each ``merge`` returns only the rows to upsert, keeping the write proportional to the size of the change.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ranking import greatest_per_key, least_per_key
from tillhouse.operators.timeline import Timeline
from tillhouse.session import materialize

# Flags the fields omitted by the change that created a version. Late-arriving changes may update those fields.
OMITTED = "_omitted"
# A version's end_at, wrapped in a struct so that it is never null.
END_MARKER = "_ending"


@dataclass(frozen=True)
class CurrentState:
    """SCD type 1: keep each key's greatest row by ``order`` (nulls lowest), or its least row (nulls last)."""

    keys: Sequence[str]
    order: Sequence[str]
    keep_least: bool = False

    @property
    def grain(self) -> list[str]:
        """The columns that identify the target row of a change."""
        return list(self.keys)

    def build(self, changes: DataFrame) -> DataFrame:
        """Build the current-state table from all ``changes``."""
        return self._winners(changes, self.order)

    def merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the changes that insert a new key or supersede a row in ``existing``. Replays are ignored."""
        existing_priority = not self.keep_least
        incoming = changes.select(*existing.columns).withColumn(
            "_tie", lit(not existing_priority)
        )
        candidates = incoming.unionByName(
            existing.withColumn("_tie", lit(existing_priority))
        )
        return (
            self._winners(candidates, [*self.order, "_tie"])
            .where(col("_tie") != existing_priority)
            .drop("_tie")
        )

    def _winners(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        deduplicate = least_per_key if self.keep_least else greatest_per_key
        return deduplicate(rows, self.keys, order)


@dataclass(frozen=True)
class History:
    """SCD type 2: one version per key and ``sequence`` value, valid from ``start_at`` to ``end_at`` (exclusive).

    Duplicates are resolved by the greatest ``precedence``, then the greatest ``fields``. With
    ``inherit_nulls``, a null field means "unchanged". Other columns, such as lineage, are passed through.
    """

    keys: Sequence[str]
    sequence: str
    fields: Sequence[str]
    precedence: Sequence[str] = ()
    inherit_nulls: bool = True

    @property
    def grain(self) -> list[str]:
        """The columns that identify the target version of a change."""
        return [*self.keys, self.sequence]

    def winners(self, changes: DataFrame) -> DataFrame:
        """Deduplicate changes by key and sequence value, without forward-filling nulls."""
        return greatest_per_key(changes, self.grain, [*self.precedence, *self.fields])

    def build(self, changes: DataFrame, deleted: str | None = None) -> DataFrame:
        """Build the full version history from ``changes``.

        Rows where the boolean column ``deleted`` is true close the key's version without opening a new one,
        take precedence over other changes with the same sequence value, and reset the forward fill.
        """
        return self._versions(self._note_omissions(changes), deleted)

    def current(self, changes: DataFrame) -> DataFrame:
        """Return each key's current version and sequence value, using aggregation to avoid sorting by time."""
        sequence = col(self.sequence)
        latest = [
            max_by(
                name,
                when(isnotnull(name), sequence) if self.inherit_nulls else sequence,
            ).alias(name)
            for name in self.fields
        ]
        projected = changes.select(
            *self.keys, self.sequence, *self.precedence, *self.fields
        )
        return (
            self.winners(projected)
            .groupBy(*self.keys)
            .agg(*latest, F.max(sequence).alias(self.sequence))
        )

    def merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the new and updated versions to upsert into ``existing``, by key and start or by key and end.

        Each key's history is rebuilt only from its earliest incoming change onward. The version valid just
        before that point keeps its values and seeds the forward fill; later versions are first converted
        back to their original partial updates.
        """
        earliest = changes.groupBy(*self.keys).agg(
            F.min(self.sequence).alias("_earliest")
        )
        affected = lookup_join(existing, earliest, self.keys, "inner").where(
            "end_at IS NULL OR end_at >= _earliest"
        )
        replayed = col("start_at") >= col("_earliest")
        original_fields = {
            name: when(~(replayed & col(OMITTED)[index]), col(name))
            for index, name in enumerate(self.fields)
        }
        columns = [
            name for name in existing.columns if name not in ("start_at", "end_at")
        ]
        version = struct(*self.fields, "end_at")
        # As the first column, _old also breaks exact ties, so a duplicate change preserves the existing lineage.
        prior = materialize(
            affected.withColumn("_old", version)
            .withColumns(original_fields)
            .select("_old", *columns)
        )
        incoming = self._note_omissions(changes).select(*columns)
        rebuilt = self._versions(union_all([prior, incoming]), deleted=None)
        return rebuilt.where(~col("_old").eqNullSafe(version)).drop("_old")

    def _note_omissions(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn(OMITTED, array(*map(isnull, self.fields)))

    def _versions(self, changes: DataFrame, deleted: str | None) -> DataFrame:
        timeline = Timeline.fit(changes, self.keys, [self.sequence])
        tiebreakers = [*([deleted] if deleted else []), *self.precedence, *self.fields]
        deduplicated = greatest_per_key(
            timeline.gather(changes), self.grain, tiebreakers
        )

        is_delete = col(deleted) if deleted else lit(False)
        lag_aliases = {
            name: f"_earlier_{name}" for name in self.fields if self.inherit_nulls
        }
        scanned = timeline.scan(
            deduplicated,
            previous={
                alias: _forward_fill_value(name, is_delete)
                for name, alias in lag_aliases.items()
            },
            following={"end_at": col(self.sequence)},
        )
        filled = {
            name: coalesce(name, f"{alias}.value")
            for name, alias in lag_aliases.items()
        }
        versions = scanned.where(~is_delete).withColumns(
            {**filled, "start_at": col(self.sequence)}
        )
        return versions.select(
            *[name for name in changes.columns if name != deleted], "start_at", "end_at"
        )


def _forward_fill_value(field: str, is_delete: Column) -> Column:
    """Return the value to forward-fill, wrapped in a struct so that a delete can propagate a null."""
    value = when(~is_delete, col(field)).alias("value")
    return when(is_delete | isnotnull(field), struct(value))


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current row for each key in a history table."""
    return history.where(isnull("end_at"))


def with_end_marker(versions: DataFrame) -> DataFrame:
    """Add ``END_MARKER``, used together with the key to bucket a history table.

    This spreads a hot key's closed versions across all buckets, while the key alone locates its open version.
    """
    return versions.withColumn(END_MARKER, struct("end_at"))


def add_to_totals(
    existing: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments`` by adding its non-key columns. Null keys match."""
    amounts = [name for name in increments.columns if name not in keys]
    deltas = increments.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    joined = lookup_join(
        deltas,
        existing.select(*keys, struct(*amounts).alias("_old")),
        keys,
        match_nulls=True,
    )
    return joined.select(
        *keys,
        *[
            coalesce(col(name) + col("_old")[name], name).alias(name)
            for name in amounts
        ],
    )

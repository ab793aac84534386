"""Ordered window scans that stay parallel when keys are skewed.

A window partitioned by key sorts all rows of a key in one task. A ``Timeline`` instead detects hot keys
by sampling, range-partitions them into slices, scans each slice independently, and carries values across
slice boundaries using one summary row per slice. Sampling only determines the boundaries; results are
exact for any boundaries. Without hot keys, the plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize

SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Slices grow with the input to stay within this many boundaries, which limits the size of both broadcasts.
MAX_SLICE_BOUNDARIES = 4_095
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class _WindowScan:
    """A window function, its per-slice aggregate, and a function that combines their results."""

    along: Callable[[str, WindowSpec], Column]
    summarise: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


_PREVIOUS = _WindowScan(
    along=lambda name, window: expr(f"lag(`{name}`) IGNORE NULLS").over(window),
    summarise=lambda name, position: max_by(name, when(isnotnull(name), position)),
    combine=coalesce,
)
_FOLLOWING = _WindowScan(
    along=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
    summarise=lambda name, position: min_by(name, when(isnotnull(name), position)),
    combine=coalesce,
)
_TOTAL_BEFORE = _WindowScan(
    along=lambda name, window: F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ),
    summarise=lambda name, position: F.sum(name),
    combine=lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
)


@dataclass(frozen=True, eq=False)
class Timeline:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    Create it with ``fit`` unless the number of rows per key is bounded, such as one row per calendar day.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    cut_count: int = 0

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Choose slice boundaries by sampling ``rows``, which may be a cheaper proxy for the rows to scan."""
        spark = rows.sparkSession
        slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        fraction = samples_per_slice / slice_rows

        key_counts = rows.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
        hot_sample_count = (
            key_counts.where(col("count") >= samples_per_slice)
            .agg(F.sum("count"))
            .first()[0]
        )
        if not hot_sample_count:
            return cls(keys, order)

        fraction *= min(
            1.0, 0.9 * MAX_SLICE_BOUNDARIES * samples_per_slice / hot_sample_count
        )
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        sample = (
            rows.select(*keys, *order)
            .sample(fraction, seed=2)
            .withColumn("_rank", rank)
        )
        bounds = (
            sample.where(col("_rank") % samples_per_slice == 0)
            .drop("_rank")
            .limit(MAX_SLICE_BOUNDARIES)
        )
        # Collect as literal rows so that every use of the plan and every task retry sees the same boundaries.
        table = bounds.toArrow()
        bounds_agg = sort_array(collect_list(struct(*order))).alias("_cuts")
        return cls(
            keys,
            order,
            spark.createDataFrame(table, bounds.schema).groupBy(*keys).agg(bounds_agg),
            len(table),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Prepare the fitted rows for an aggregation within keys followed by a scan.

        Without hot keys, one shuffle by key serves both. Otherwise the aggregation uses its own shuffle,
        so that duplicates are combined map-side first.
        """
        return rows.repartition(*self.keys) if self.cuts is None else rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Return the distinct key and order values of the fitted rows, ready to scan."""
        return self.gather(rows.select(*self.keys, *self.order)).distinct()

    def scan(
        self,
        rows: DataFrame,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        total_before: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add per-key window columns, specified as mappings from output column name to input expression.

        ``previous`` and ``following`` return the nearest non-null value strictly before or after the row.
        ``total_before`` returns the running total of all preceding rows, or 0 for the first row.
        """
        requested = (
            (_PREVIOUS, previous),
            (_FOLLOWING, following),
            (_TOTAL_BEFORE, total_before),
        )
        scans = {name: scan for scan, columns in requested for name in columns or {}}
        rows = rows.withColumns(
            {**(previous or {}), **(following or {}), **(total_before or {})}
        )
        if self.cuts is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: scan.combine(scan.along(name, window), lit(None))
                    for name, scan in scans.items()
                }
            )

        slice_keys = [*self.keys, "_slice"]
        # Materialize because both the summaries and the scan read these rows. Nested scans would multiply the work.
        sliced = materialize(self._with_slice(rows))
        summaries = (
            sliced.where("_is_cut")
            .groupBy(*slice_keys)
            .agg(
                *[
                    scan.summarise(name, struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carryover = struct(
            *[
                scan.along(name, summary_window).alias(name)
                for name, scan in scans.items()
            ]
        )
        carryovers = summaries.select(*slice_keys, carryover.alias("_carried"))

        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        scanned = sliced.withColumns(
            {name: scan.along(name, slice_window) for name, scan in scans.items()}
        )
        combined = {
            name: scan.combine(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        result = lookup_join(
            scanned, broadcast(carryovers), slice_keys, match_nulls=True
        ).withColumns(combined)
        return result.drop("_slice", "_is_cut", "_carried")

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its key's boundaries, and flag sliced keys.

        Do not filter on the index: the optimizer would inline each step into the next, growing the plan exponentially.
        """
        rows = lookup_join(
            rows, broadcast(self.cuts), self.keys, match_nulls=True
        ).withColumn("_slice", lit(0))
        for bit in reversed(range(self.cut_count.bit_length())):
            candidate_slice = col("_slice") + (1 << bit)
            reaches_boundary = get("_cuts", candidate_slice - 1) <= struct(*self.order)
            rows = rows.withColumn(
                "_slice",
                when(reaches_boundary, candidate_slice).otherwise(col("_slice")),
            )
        return rows.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")

    def runs(
        self, rows: DataFrame, value_col: str, aggregations: Sequence[Column] = ()
    ) -> DataFrame:
        """Collapse consecutive rows with equal ``value_col`` (null-safe gaps and islands) along one order column.

        Returns the keys, ``value_col``, ``previous_value``, ``run_start``, ``next_start`` and the ``aggregations``.
        """
        (position,) = map(col, self.order)
        value_struct = struct(col(value_col).alias("value"))
        neighbours = self.scan(
            rows, previous={"_before": value_struct}, following={"_next": position}
        )
        is_run_start = isnull("_before") | ~col("_before.value").eqNullSafe(
            col(value_col)
        )
        labelled = self.scan(
            neighbours, previous={"_opened": when(is_run_start, position)}
        )
        run_start = (
            when(is_run_start, position).otherwise(col("_opened")).alias("run_start")
        )
        return labelled.groupBy(*self.keys, run_start, value_col).agg(
            F.max(when(is_run_start, col("_before.value"))).alias("previous_value"),
            max_by("_next", position).alias("next_start"),
            *aggregations,
        )


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add the latest non-null value of each value column in ``changes``, by key and as of each row's time.

    ``changes`` must have one row per key and time; wrap its columns in a struct to take them from the same row.
    If ``inclusive`` is false, changes at exactly the row's time are excluded. Both sides are unioned into one
    timeline, so the cost is linear, whereas a range join would pair every row of a key with every change.
    Exact duplicate rows stay in one task, so deduplicate or aggregate them first.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, time_col)]
    right = changes.dropna(subset=[*keys, time_col]).withColumnsRenamed(
        {name: f"_{name}" for name in value_cols}
    )
    # Salt with a row hash so that slice boundaries can fall between rows with the same key and time.
    left = rows.withColumns(
        {"_side": lit(1 if inclusive else -1), "_spread": F.hash(*rows.columns)}
    )
    combined = materialize(union_all([left, right.withColumn("_side", lit(0))]))
    timeline = Timeline.fit(combined, keys, [time_col, "_side", "_spread"])
    filled = timeline.scan(
        combined, previous={name: col(f"_{name}") for name in value_cols}
    )
    return filled.where(col("_side") != 0).select(*rows.columns, *value_cols)

"""Deduplication and ranking. Rows are reduced map-side before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.operators.timeline import Timeline


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's greatest row by ``order`` (nulls lowest), breaking ties on the remaining columns."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(*rows.columns)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's least row by ``order`` (nulls last), breaking ties on the remaining columns."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    sort_columns = [
        column for name in order for column in (isnull(name).alias(f"_no_{name}"), name)
    ]
    min_rows = rows.groupBy(*keys).agg(
        F.min(struct(*sort_columns, *other_columns)).alias("_best")
    )
    return min_rows.select(*keys, "_best.*").select(*rows.columns)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order``, with a 1-based row number in ``position``."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= n)


def quantile_scores(rows: DataFrame, columns: Sequence[str], levels: int) -> DataFrame:
    """Replace non-null numbers with exact quantile scores: 1 + floor(levels * rows with a lower value / all rows).

    Distinct values are ranked with a ``Timeline`` to avoid a single-partition sort. Only each score's lower
    bound is collected to the driver, and rows are scored against those thresholds without a join.
    """
    row_count = rows.count()
    values = (
        rows.unpivot([], list(columns), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = Timeline.fit(values, ["measure"], ["value"]).scan(
        values, total_before={"lower": col("count")}
    )
    score = 1 + call_function("div", col("lower") * levels, lit(max(row_count, 1)))
    lower_bounds = (
        ranked.groupBy("measure", score.cast("int")).agg(F.min("value")).collect()
    )

    def score_column(name: str) -> Column:
        candidates = [
            when(col(name) >= bound, level)
            for measure, level, bound in lower_bounds
            if measure == name
        ]
        return array_max(array(lit(1), *candidates))

    return rows.withColumns({name: score_column(name) for name in columns})

"""Restatements of previously reported revenue caused by later batches.

To avoid rebuilding the sales fact for every batch, each line or order version is computed once with its validity
interval in batch numbers, from ``since`` (inclusive) to ``until`` (exclusive). Rows are deduplicated by key and batch
before any window function runs, so the number of batches bounds the size of each window partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    struct,
    when,
)

from tillhouse.functions.numbers import exchange_rate
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.pricing import line_total
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import (
    CURRENT_LINES,
    ORDER_HISTORY,
    is_clean_line,
    line_changes,
    order_changes,
)
from tillhouse.session import materialize
from tillhouse.sources.feeds import ORDER_ITEMS, ORDERS

_VALID_AT_BATCH = "since <= batch_no AND coalesce(batch_no < until, true)"
_VALID_BEFORE_BATCH = "since < batch_no AND coalesce(batch_no <= until, true)"


def _build_validity_columns(*keys: str) -> dict[str, Column]:
    return {
        "since": col("batch_no"),
        "until": lead("batch_no").over(Window.partitionBy(*keys).orderBy("batch_no")),
    }


def _build_line_versions(changes: DataFrame) -> DataFrame:
    per_batch = changes.groupBy("order_item_id", "batch_no").agg(
        F.max(struct(*CURRENT_LINES.order)).alias("best")
    )
    running_max = F.max("best").over(
        Window.partitionBy("order_item_id").orderBy("batch_no")
    )
    updates = (
        per_batch.withColumn("so_far", running_max)
        .where("best = so_far")
        .select("order_item_id", "best.*")
    )
    versions = updates.withColumns(_build_validity_columns("order_item_id")).where(
        is_clean_line()
    )
    return versions.select(
        "order_item_id", "order_id", "quantity", "unit_price", "since", "until"
    )


def _build_order_versions(changes: DataFrame, parameters: Parameters) -> DataFrame:
    """Return each order's date and exchange rate per validity interval.

    A later batch can replace a version with one that has no currency, in which case an earlier currency applies again.
    """
    versions = greatest_per_key(
        changes, [*ORDER_HISTORY.grain, "batch_no"], ORDER_HISTORY.fields
    )
    currency_with_ts = when(isnotnull("currency"), struct("timestamp", "currency"))
    versions = versions.withColumns(
        {**_build_validity_columns(*ORDER_HISTORY.grain), "stated": currency_with_ts}
    )
    max_exprs = [F.max(name).alias(name) for name in ("timestamp", "stated")]
    intervals = materialize(
        versions.groupBy("order_id", "since", "until").agg(*max_exprs)
    )

    batches = intervals.select("order_id", col("since").alias("batch_no")).distinct()
    current = (
        batches.join(intervals, "order_id")
        .where(_VALID_AT_BATCH)
        .groupBy("order_id", "batch_no")
        .agg(*max_exprs)
    )
    rate = exchange_rate("stated.currency", parameters.rates, parameters.fallback_rate)
    validity_columns = [
        column.alias(f"order_{name}")
        for name, column in _build_validity_columns("order_id").items()
    ]
    return current.select(
        "order_id",
        utc_date("timestamp").alias("order_date"),
        rate.alias("rate"),
        *validity_columns,
    )


def find_restatements(
    lines: DataFrame, orders: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Count added, removed and changed lines per batch and affected order date, with revenue before and after."""
    joined = lookup_join(
        _build_line_versions(lines),
        _build_order_versions(orders, parameters),
        ["order_id"],
        "inner",
    )
    sales = joined.select(
        "order_item_id",
        "order_date",
        struct("quantity", "unit_price", "rate").alias("terms"),
        (line_total() * col("rate")).alias("total"),
        greatest("since", "order_since").alias("since"),
        least("until", "order_until").alias("until"),
    )
    sales = materialize(sales.where("coalesce(since < until, true)"))

    boundaries = sales.selectExpr(
        "*", "stack(2, since, NULL, terms, until, terms, NULL) AS (batch_no, old, new)"
    )
    changes = boundaries.where(isnotnull("batch_no")).groupBy(
        "order_item_id", "order_date", "batch_no"
    )
    changes = changes.agg(F.max("old").alias("old"), F.max("new").alias("new")).where(
        "NOT old <=> new"
    )
    counts = changes.groupBy("batch_no", "order_date").agg(
        count_if(isnull("old")).alias("added_lines"),
        count_if(isnull("new")).alias("removed_lines"),
        count_if(isnotnull("old") & isnotnull("new")).alias("changed_lines"),
    )

    # Re-sum the valid intervals for each batch: a running total would retain rounding error after a large correction.
    totals = sales.groupBy("order_date", "since", "until").agg(
        F.sum("total").alias("total")
    )
    revenue_conditions = {
        "old_revenue_zar": _VALID_BEFORE_BATCH,
        "new_revenue_zar": _VALID_AT_BATCH,
    }
    sums = [
        expr(f"sum(if({condition}, total, 0D))").alias(name)
        for name, condition in revenue_conditions.items()
    ]
    return counts.join(totals, "order_date").groupBy(counts.columns).agg(*sums)


def revenue_restatements(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Show how each batch's late rows, corrections and amended orders restate previously reported daily revenue."""
    data = open_retail(spark, data_dir)
    return find_restatements(
        line_changes(data.judged(ORDER_ITEMS)),
        order_changes(data.judged(ORDERS)),
        parameters,
    )

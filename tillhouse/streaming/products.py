"""Streaming product metrics: stock-out alerts and running sales totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lit, when, zeroifnull

from tillhouse.operators.changes import add_to_totals
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.pricing import line_total
from tillhouse.plans.retail import RetailData, open_retail
from tillhouse.plans.silver import (
    CURRENT_LINES,
    conform_snapshots,
    is_clean_line,
    line_changes,
)
from tillhouse.plans.stock import latest_snapshots, running_stock
from tillhouse.sources.feeds import INVENTORY, ORDER_ITEMS
from tillhouse.sources.tables import TOMBSTONE
from tillhouse.sources.warehouse import ScratchWarehouse, Warehouse
from tillhouse.streaming.runner import run_foreach_batch


def update_alerts(
    alerts: DataFrame, reports: DataFrame, new_reports: DataFrame, threshold: int
) -> DataFrame:
    """Return the alert upserts and tombstones caused by ``new_reports``, which ``reports`` already includes.

    Each product is re-evaluated from its earliest new batch; earlier batches are aggregated into an opening
    stock level. When batches arrive complete and in order, alerts are append-only. An alert is retracted if
    late data for the same or an earlier batch arrives in a subsequent run and invalidates it.
    """
    earliest_batches = new_reports.groupBy("product_id").agg(
        F.min("batch_no").alias("_since")
    )
    effective_batch_no = when(col("batch_no") >= col("_since"), col("batch_no"))
    levels = running_stock(
        lookup_join(reports, earliest_batches, ["product_id"], "inner").withColumn(
            "batch_no", effective_batch_no
        ),
        "batch_no",
    )

    state = when(col("available") < threshold, "low").otherwise("ok")
    previous_state = lag(state, default="ok").over(
        Window.partitionBy("product_id").orderBy("batch_no")
    )
    states = levels.select(
        "product_id",
        "batch_no",
        state.alias("state"),
        col("available").alias("current_stock"),
        (state == previous_state).alias(TOMBSTONE),
    )
    existing_alerts = alerts.select(
        "product_id", "batch_no", lit(True).alias("_raised")
    )
    states_with_alerts = states.where(isnotnull("batch_no")).join(
        existing_alerts, ["product_id", "batch_no"], "left"
    )
    return states_with_alerts.where(~col(TOMBSTONE) | col("_raised"))


def watch_stock(warehouse: Warehouse, data: RetailData) -> DataFrame:
    """Incrementally update ``live_stock_alerts`` and return its rows.

    Alerts are evaluated only after the stream catches up, so micro-batch boundaries cannot cause false alerts.
    """
    reports_table = warehouse.table("live_stock_reports")
    alerts_table = warehouse.table("live_stock_alerts")
    threshold = data.parameters.stockout_threshold

    def write_batch(snapshots: DataFrame, step: int) -> None:
        reports_table.write(
            step, latest_snapshots(snapshots, "batch_no").withColumn("_step", lit(step))
        )

    snapshots = conform_snapshots(data.stream(INVENTORY)).select(
        *reports_table.definition.columns
    )
    run_foreach_batch(
        snapshots, warehouse.progress_folder(reports_table.definition.name), write_batch
    )

    next_alert_step = alerts_table.next_step()
    next_report_step = reports_table.next_step()
    if next_alert_step < next_report_step:
        new_reports = reports_table.read_state().where(col("_step") >= next_alert_step)
        product_ids = new_reports.select("product_id")
        product_reports = reports_table.read_state(product_ids).drop("_step")
        alerts_table.merge(
            next_report_step - 1,
            product_ids,
            lambda existing: update_alerts(
                existing, product_reports, new_reports, threshold
            ),
        )
    return alerts_table.read()


def _sales_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Return sales deltas for valid order lines; ``sign`` is 1 to add them and -1 to retract them.

    Revenue is stored as a decimal so that retracting an erroneously large price leaves no rounding error.
    Line totals that overflow the decimal type are summed in a separate column.
    """
    signed_total = line_total() * sign
    decimal_total = signed_total.try_cast("decimal(27,12)")
    return lines.where(is_clean_line()).select(
        "product_id",
        lit(sign).alias("line_count"),
        (col("quantity") * sign).alias("units_sold"),
        zeroifnull(decimal_total).alias("_fixed_revenue"),
        when(decimal_total.isNull(), signed_total)
        .otherwise(0.0)
        .alias("_outsized_revenue"),
    )


def update_sales_totals(
    sales: DataFrame, new_lines: DataFrame, replaced_lines: DataFrame
) -> DataFrame:
    """The totals of the products that gained or lost a line; one that is left without lines is withdrawn."""
    totals = add_to_totals(
        sales,
        _sales_deltas(new_lines, 1).unionByName(_sales_deltas(replaced_lines, -1)),
        ["product_id"],
    )
    revenue = col("_fixed_revenue").cast("double") + col("_outsized_revenue")
    return totals.withColumns(
        {"revenue_usd": revenue, TOMBSTONE: col("line_count") == 0}
    )


def track_product_sales(warehouse: Warehouse, data: RetailData) -> DataFrame:
    """Incrementally update ``live_product_sales`` from changed order lines, without re-aggregating the rest."""
    lines_table = warehouse.table("live_order_items")
    sales_table = warehouse.table("live_product_sales")

    def merge_batch(changes: DataFrame, step: int) -> None:
        new_lines = lines_table.merge(
            step,
            changes.select("order_item_id"),
            lambda existing: CURRENT_LINES.merge(existing, changes),
        )
        line_ids = new_lines.select("order_item_id")
        replaced_lines = lines_table.read_state(line_ids, before_step=step).join(
            line_ids, "order_item_id", "left_semi"
        )
        product_ids = new_lines.unionByName(replaced_lines).select("product_id")
        sales_table.merge(
            step,
            product_ids,
            lambda existing: update_sales_totals(existing, new_lines, replaced_lines),
        )

    changes = line_changes(data.stream(ORDER_ITEMS)).select(
        *lines_table.definition.columns
    )
    run_foreach_batch(
        changes, warehouse.progress_folder(sales_table.definition.name), merge_batch
    )
    return sales_table.read()


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Raise and clear stock-out alerts for each source batch in the inventory snapshot stream."""
    return watch_stock(
        ScratchWarehouse(spark), open_retail(spark, data_dir, parameters)
    )


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain units sold and revenue per product from streaming order lines, retracting superseded values."""
    return track_product_sales(ScratchWarehouse(spark), open_retail(spark, data_dir))

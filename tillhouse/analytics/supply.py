"""Inventory analytics: stock history, valuation and days of cover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillhouse.functions.times import utc_midnight
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.plans.stock import (
    STOCK_KEYS,
    latest_snapshots,
    running_stock,
    with_current_stock,
)

RECENT_DAYS = 28


def estimate_days_of_cover(
    stocked_products: DataFrame, sold_lines: DataFrame, as_of: date
) -> DataFrame:
    """Estimate days of cover for ``current_stock`` from sales in the 28 days before ``as_of``; null without sales."""
    ts = col("timestamp")
    recent_sales = sold_lines.where(
        (ts >= utc_midnight(as_of - timedelta(RECENT_DAYS)))
        & (ts < utc_midnight(as_of))
    )
    demand = recent_sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    cover_days = greatest("current_stock", lit(0.0)) * RECENT_DAYS / col("units")
    return stocked_products.join(demand, "product_id", "left").select(
        "product_id",
        "current_stock",
        zeroifnull("units").alias("units_28d"),
        cover_days.alias("cover_days"),
    )


def stock_cover_days(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Estimate how many days each product's stock will last at its recent rate of sale."""
    data = open_retail(spark, data_dir, parameters)
    return estimate_days_of_cover(
        with_current_stock(data.products(), data.snapshots()),
        data.sold_lines(),
        parameters.as_of,
    )


def find_low_stock(snapshots: DataFrame, threshold: int) -> DataFrame:
    """Return one row per period of consecutive daily snapshots below ``threshold`` for a product and warehouse."""
    daily_snapshots = latest_snapshots(
        snapshots.dropna(subset=["snapshot_date", "quantity_available"]),
        "snapshot_date",
    )
    measures = [
        F.max("snapshot_date").alias("last_date"),
        count("*").alias("report_count"),
        F.min("quantity_available").alias("lowest_available"),
    ]
    # Each product and warehouse has at most one row per day, so no partition is large enough to need splitting.
    flagged = daily_snapshots.withColumn(
        "is_low", col("quantity_available") < threshold
    )
    episodes = (
        Timeline(STOCK_KEYS, ["snapshot_date"])
        .runs(flagged, "is_low", measures)
        .where("is_low")
    )
    return episodes.selectExpr(
        *STOCK_KEYS,
        "run_start AS first_date",
        "last_date",
        "report_count",
        "lowest_available",
        "next_start AS recovered_on",
    )


def low_stock_episodes(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Find the periods in which a product stayed below the stock-out threshold in a warehouse."""
    return find_low_stock(
        open_retail(spark, data_dir).snapshots(), parameters.stockout_threshold
    )


def compute_stock_positions(snapshots: DataFrame, threshold: int) -> DataFrame:
    """Compute each product's total stock on every snapshot date in the data, starting at its own first snapshot."""
    dated_snapshots = snapshots.where(isnotnull("snapshot_date"))
    # Index the distinct snapshot dates. The array is bounded by the date range, regardless of the row count.
    dates = dated_snapshots.agg(sort_array(collect_set("snapshot_date")).alias("days"))
    calendar = dates.select(
        posexplode("days").alias("day_no", "stock_date"),
        size("days").alias("day_count"),
    )
    date_index = calendar.toDF("counted_no", "snapshot_date", "day_count")
    stock_levels = running_stock(dated_snapshots, "snapshot_date").join(
        broadcast(date_index), "snapshot_date"
    )

    next_snapshot_index = lead("counted_no").over(
        Window.partitionBy("product_id").orderBy("snapshot_date")
    )
    intervals = stock_levels.withColumn(
        "last_no", coalesce(next_snapshot_index, "day_count") - 1
    )
    forward_filled = intervals.withColumn(
        "day_no", explode(sequence("counted_no", "last_no"))
    )
    reporting_count = when(
        col("day_no") == col("counted_no"), col("reporting_count")
    ).otherwise(0)
    return forward_filled.join(broadcast(calendar.drop("day_count")), "day_no").select(
        "product_id",
        "stock_date",
        "available",
        "warehouse_count",
        (col("warehouse_count") - reporting_count).alias("carried_count"),
        (col("available") < threshold).alias("stockout_risk"),
    )


def daily_stock_position(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Rebuild each product's total stock for every snapshot date, forward-filling missing warehouse snapshots."""
    return compute_stock_positions(
        open_retail(spark, data_dir).snapshots(), parameters.stockout_threshold
    )


def compute_stock_value(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Value the latest stock at list price per warehouse and category; unknown products have no price or category."""
    priced = lookup_join(
        latest_snapshots(snapshots),
        products.select("product_id", "category", "price_usd"),
        ["product_id"],
    )
    return priced.groupBy("warehouse_id", "category").agg(
        count("*").alias("product_count"),
        count_if(isnull("price_usd")).alias("unpriced_count"),
        zeroifnull(F.sum("quantity_available")).alias("units"),
        zeroifnull(F.sum(col("quantity_available") * col("price_usd"))).alias(
            "value_usd"
        ),
        F.min("snapshot_date").alias("oldest_snapshot"),
    )


def warehouse_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the latest stock at list price per warehouse and category."""
    data = open_retail(spark, data_dir)
    return compute_stock_value(data.snapshots(), data.products())

"""Stock levels from inventory snapshots, carrying forward the latest snapshot per product and warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lag, struct, zeroifnull

from tillhouse.operators.ranking import greatest_per_key
from tillhouse.plans.retail import open_retail

STOCK_KEYS = ["product_id", "warehouse_id"]
# The latest snapshot per product and warehouse wins; the other two columns break ties on the same date.
SNAPSHOT_ORDER = ["snapshot_date", "snapshot_id", "quantity_available"]


def latest_snapshots(snapshots: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest snapshot per product, warehouse and any additional ``group_cols``."""
    columns = dict.fromkeys([*STOCK_KEYS, "snapshot_id", *SNAPSHOT_ORDER, *group_cols])
    return greatest_per_key(
        snapshots.select(*columns),
        [*STOCK_KEYS, *group_cols],
        [c for c in SNAPSHOT_ORDER if c not in group_cols],
    )


def with_current_stock(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``current_stock``: available quantity summed over each warehouse's latest snapshot, or 0 if none exist."""
    stock = (
        latest_snapshots(snapshots)
        .groupBy("product_id")
        .agg(F.sum("quantity_available").alias("_stock"))
    )
    joined = products.join(stock, "product_id", "left")
    return joined.withColumn("current_stock", zeroifnull("_stock")).drop("_stock")


def running_stock(snapshots: DataFrame, period_col: str) -> DataFrame:
    """Compute each product's total stock after every period (a date or batch) in which it has a snapshot.

    Returns ``available``, the cumulative ``warehouse_count`` and the period's ``reporting_count``. Snapshots
    are converted to deltas and summed cumulatively, so warehouses that do not report in a period need no
    forward-filled rows. Each window partition has one row per period.
    """
    warehouse_window = Window.partitionBy(*STOCK_KEYS).orderBy(period_col)
    product_window = Window.partitionBy("product_id").orderBy(period_col)
    stock_level = zeroifnull(
        F.max(struct(*SNAPSHOT_ORDER)).over(warehouse_window)["quantity_available"]
    )
    deltas = (
        latest_snapshots(snapshots, period_col)
        .withColumn("level", stock_level)
        .withColumn("level_before", lag("level").over(warehouse_window))
        .groupBy("product_id", period_col)
        .agg(
            F.sum(col("level") - zeroifnull("level_before")).alias("change"),
            count_if(isnull("level_before")).alias("new_warehouses"),
            count("*").alias("reporting_count"),
        )
    )
    return deltas.select(
        "product_id",
        period_col,
        "reporting_count",
        F.sum("change").over(product_window).alias("available"),
        F.sum("new_warehouses").over(product_window).alias("warehouse_count"),
    )


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory snapshot per product and warehouse, regardless of age."""
    return latest_snapshots(open_retail(spark, data_dir).snapshots())

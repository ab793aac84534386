"""Jobs that merge the latest batch into a silver table and report the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tillhouse.jobs.runs import get_latest_batch_no
from tillhouse.operators.joins import semi_join
from tillhouse.plans.retail import RetailData, open_retail
from tillhouse.plans.silver import CUSTOMER_HISTORY, product_changes
from tillhouse.sources.catalog import CUSTOMER_COLUMNS
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS, Feed
from tillhouse.sources.warehouse import ScratchWarehouse
from tillhouse.streaming.silver import merge_changes


def _split_latest_batch(data: RetailData, feed: Feed) -> tuple[DataFrame, DataFrame]:
    is_latest_batch = col("batch_no") == get_latest_batch_no(data, feed)
    return data.judged(feed).where(~is_latest_batch), data.judged(feed).where(
        is_latest_batch
    )


def compare_catalogs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each product in ``new_df`` with its ``action`` (insert, update or unchanged) and previous price."""
    before_df = old_df.select("product_id", struct(*PRODUCTS.columns).alias("old"))
    action = (
        when(isnull("old"), "insert")
        .when(col("old") == struct(*PRODUCTS.columns), "unchanged")
        .otherwise("update")
    )
    return new_df.join(before_df, "product_id", "left").select(
        *PRODUCTS.columns,
        action.alias("action"),
        col("old.price_usd").alias("old_price_usd")
    )


def compare_histories(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the SCD Type 2 customer versions in ``new_df`` that differ from ``old_df``.

    ``action`` is ``insert`` for a new version, ``restate`` if an attribute changed, and ``close`` if only
    ``end_at`` changed.
    """
    attributes = struct(*CUSTOMER_HISTORY.fields)
    before_df = old_df.select(
        "customer_id",
        "start_at",
        attributes.alias("old"),
        col("end_at").alias("old_end"),
    )
    action = (
        when(isnull("old"), "insert")
        .when(col("old") != attributes, "restate")
        .when(~col("old_end").eqNullSafe(col("end_at")), "close")
    )
    joined_df = new_df.join(before_df, ["customer_id", "start_at"], "left")
    return joined_df.select(
        *CUSTOMER_COLUMNS, "start_at", "end_at", action.alias("action")
    ).where(isnotnull("action"))


def product_upsert_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest catalog batch into the products table and report the action for each product in it."""
    warehouse = ScratchWarehouse(spark)
    backlog_df, latest_batch_df = _split_latest_batch(
        open_retail(spark, data_dir), PRODUCTS
    )
    old_df = merge_changes(warehouse, PRODUCTS, backlog_df, step=0)
    merge_changes(warehouse, PRODUCTS, latest_batch_df, step=1)
    upserted_df = semi_join(
        warehouse.read("silver_products"),
        product_changes(latest_batch_df),
        ["product_id"],
    )
    return compare_catalogs(old_df, upserted_df)


def customer_history_merge_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into the customer history table and report inserted, closed and restated versions."""
    warehouse = ScratchWarehouse(spark)
    backlog_df, latest_batch_df = _split_latest_batch(
        open_retail(spark, data_dir), CUSTOMERS
    )
    old_df = merge_changes(warehouse, CUSTOMERS, backlog_df, step=0)
    return compare_histories(
        old_df, merge_changes(warehouse, CUSTOMERS, latest_batch_df, step=1)
    )

"""Approximate metrics from fixed-size sketches, where an exact result would shuffle every distinct value.

Values are fingerprinted before distinct counting, because sketches ignore empty strings and support few data types.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import fingerprint
from tillhouse.operators.joins import union_all
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.sources.feeds import FEEDS

# Sketches of 2 ** 14 entries have a standard error of 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TRAILING_DAYS = 7


def estimate_visitors(events: DataFrame) -> DataFrame:
    """Estimate distinct sessions and customers per day, and per trailing week by merging the daily sketches.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    id_columns = {"sessions": "session_id", "customers": "customer_id"}
    daily_sketches = events.groupBy(col("event_date").alias("day")).agg(
        count("*").alias("event_count"),
        *[
            theta_sketch_agg(fingerprint(column), SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ],
    )
    is_current_day = col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS))

    return (
        daily_sketches.withColumn("age", explode(lit(list(range(TRAILING_DAYS)))))
        .groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            F.max(when(is_current_day, col("event_count"))).alias("event_count"),
            *[
                estimate_distinct(when(is_current_day, col(name))).alias(name)
                for name in id_columns
            ],
            *[
                estimate_distinct(col(name)).alias(f"{name}_{TRAILING_DAYS}d")
                for name in id_columns
            ],
        )
        .where(isnotnull("event_count"))
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and customers per day and over the trailing week."""
    return estimate_visitors(open_retail(spark, data_dir).timed_events())


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of order value in ZAR per sales channel."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "total_zar", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        open_retail(spark, data_dir, parameters)
        .sold_orders()
        .groupBy("sales_channel")
        .agg(
            count("*").alias("order_count"),
            *[
                quantiles[index].alias(f"p{percent}_zar")
                for index, percent in enumerate(percentiles)
            ],
        )
    )


def find_popular_pages(events: DataFrame, min_share: float) -> DataFrame:
    """Return the page paths that account for at least ``min_share`` of the events with a URL.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates, with no false negatives. A second
    pass counts the candidates and groups all other paths into one bucket, so the long tail is never shuffled.
    """
    paths = events.where(isnotnull("page_url")).select(
        substring_index("page_url", "?", 1).alias("path")
    )
    candidates = paths.stat.freqItems(["path"], min_share / 2).first()[0]
    counts = paths.groupBy(
        when(col("path").isin(candidates), col("path")).alias("page_path")
    ).agg(count("*").alias("estimated_events"))
    summary = counts.agg(
        collect_list(struct("*")).alias("pages"),
        F.sum("estimated_events").alias("total"),
    )
    pages = summary.select(inline("pages"), "total").where(isnotnull("page_path"))
    return pages.where(col("estimated_events") / col("total") >= min_share).drop(
        "total"
    )


def approx_popular_pages(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the storefront pages that receive a large share of all traffic, ignoring query strings."""
    return find_popular_pages(open_retail(spark, data_dir).events(), min_share)


def _leaf_columns(schema: StructType, prefix: str = "") -> list[str]:
    names = []
    for field in schema:
        is_struct = isinstance(field.dataType, StructType)
        names += (
            _leaf_columns(field.dataType, f"{prefix}{field.name}.")
            if is_struct
            else [prefix + field.name]
        )
    return names


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column and struct field in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(fingerprint(name), SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
        for name in _leaf_columns(df.schema)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw feeds for quality monitoring: nulls and estimated distinct values."""
    data = open_retail(spark, data_dir)
    return union_all(
        profile_columns(data.raw(feed).drop("batch_no")).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed in FEEDS
    )

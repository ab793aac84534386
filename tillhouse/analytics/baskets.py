"""Market basket analysis. A basket is the set of distinct products in an order's valid line items."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_distinct, size

from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.retail import open_retail
from tillhouse.session import materialize


def _get_basket_items(order_items: DataFrame) -> DataFrame:
    return materialize(
        order_items.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )


def find_frequent_pairs(order_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items = _get_basket_items(order_items)
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()

    pairs = Baskets(basket_items, min_baskets).frequent_pairs()
    pairs = pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"with_{side}"),
            [f"product_{side}"],
        )
    confidence = col("baskets") / col("with_a")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        confidence.alias("confidence_a_b"),
        (col("baskets") / col("with_b")).alias("confidence_b_a"),
        (confidence * basket_count / col("with_b")).alias("lift"),
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return find_frequent_pairs(open_retail(spark, data_dir).lines(), min_baskets)


def find_frequent_itemsets(
    order_items: DataFrame, min_baskets: int, one_in: int
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_baskets`` baskets, with support >= ``1 / one_in``."""
    basket_items = _get_basket_items(order_items)
    basket_count = basket_items.agg(count_distinct("basket")).first()[0]
    itemsets = Baskets(
        basket_items, max(min_baskets, math.ceil(basket_count / one_in))
    ).frequent_sets()
    return itemsets.select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10, one_in: int = 100_000
) -> DataFrame:
    """Find sets of products, of any size, that are often bought together and could be sold as bundles."""
    return find_frequent_itemsets(
        open_retail(spark, data_dir).lines(), min_baskets, one_in
    )

"""Join clean order lines to their current orders and convert the totals to ZAR."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.numbers import exchange_rate
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.sources.catalog import TABLES


def line_total() -> Column:
    """Return quantity times unit price, before currency conversion."""
    return col("quantity") * col("unit_price")


def _order_exchange_rate(parameters: Parameters) -> Column:
    return exchange_rate("currency", parameters.rates, parameters.fallback_rate)


def price_lines(
    lines: DataFrame, orders: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return one row per line with a matching order, adding order columns, ``exchange_rate`` and ``total_zar``."""
    joined = lookup_join(lines, orders, ["order_id"], "inner").withColumn(
        "exchange_rate", _order_exchange_rate(parameters)
    )
    priced = joined.withColumn("total_zar", line_total() * col("exchange_rate"))
    return priced.select(*TABLES["fact_orders"].columns)


def price_orders(
    lines: DataFrame, orders: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return one row per order that has lines, with its ``line_count`` and ``total_zar``.

    Lines are pre-aggregated, so the join is one-to-one and orders can be counted without a distinct.
    """
    totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum(line_total()).alias("total")
    )
    priced = orders.join(totals, "order_id").withColumn(
        "total_zar", col("total") * _order_exchange_rate(parameters)
    )
    return priced.drop("total")

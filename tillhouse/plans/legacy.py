"""Three literal interpretations of the rules that legacy reports may depend on, kept for reconciliation.

The warehouse itself uses none of them: it parenthesizes each validation rule, accepts any finite line total
and counts each order once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from tillhouse.operators.joins import union_all
from tillhouse.operators.rules import passes, passes_without_parentheses
from tillhouse.plans.marts import summarize_customers
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.pricing import line_total
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import is_clean_line
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDER_ITEMS

# Only these feeds have a rule containing OR, so only they are affected by the missing parentheses.
_AFFECTED_FEEDS = (CUSTOMERS, INVENTORY, ORDER_ITEMS)
_LINE_TOLERANCE = 0.01


def _classify_route(condition: Column, pass_label: str) -> Column:
    """Label each row's route. A null condition is "lost": both the filter and its negation drop the row."""
    return when(condition, pass_label).when(~condition, "quarantined").otherwise("lost")


def legacy_quarantine_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by intended route and by the route taken when rules are combined without parentheses."""
    data = open_retail(spark, data_dir)
    routes = union_all(
        data.raw(feed).select(
            lit(feed.name).alias("feed"),
            _classify_route(passes(feed.gate).eqNullSafe(True), "valid").alias(
                "intended_route"
            ),
            _classify_route(passes_without_parentheses(feed.gate), "valid").alias(
                "written_route"
            ),
        )
        for feed in _AFFECTED_FEEDS
    )
    return routes.groupBy(*routes.columns).agg(count("*").alias("row_count"))


def legacy_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route current order lines by the intended check and the legacy one, which accepts only near-zero totals."""
    return (
        open_retail(spark, data_dir)
        .all_lines()
        .select(
            "order_item_id",
            line_total().alias("line_total"),
            _classify_route(F.abs(line_total()) < _LINE_TOLERANCE, "clean").alias(
                "written_route"
            ),
            _classify_route(is_clean_line(), "clean").alias("intended_route"),
        )
    )


def legacy_customer_360(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Build the customer mart with the legacy order count, which counts order lines."""
    data = open_retail(spark, data_dir, parameters)
    return summarize_customers(
        data.customers(), data.sold_orders(), parameters.as_of, count_lines=True
    )

"""Customer analytics: lifetime value ranking, RFM scoring, cohort retention and identity resolution."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    row_number,
    translate,
    trim,
    try_divide,
)

from tillhouse.functions.numbers import round_for_comparison
from tillhouse.functions.times import utc_week
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ranking import quantile_scores
from tillhouse.plans.marts import get_buyers
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import CUSTOMER_HISTORY
from tillhouse.session import materialize


def rank_spenders(customers: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` customers by lifetime value, each with its share of the total across all customers."""
    lifetime_value = col("lifetime_value_zar")
    sort_keys = round_for_comparison(lifetime_value).desc(), "customer_id"
    output_columns = [
        "customer_id",
        "loyalty_tier",
        "country",
        "lifetime_value_zar",
        "order_count",
    ]
    customers = materialize(customers.select(*output_columns))
    share = try_divide(lifetime_value, customers.agg(F.sum(lifetime_value)).scalar())
    # orderBy + limit takes the top N per partition before merging, so the window sees at most ``top_n`` rows.
    top_customers = customers.orderBy(*sort_keys).limit(top_n)
    return top_customers.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("position"),
        "*",
        share.alias("value_share"),
    )


def top_spenders(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    count: int = 100,
) -> DataFrame:
    """Rank the customers with the highest lifetime value (top 100 by default)."""
    return rank_spenders(get_buyers(open_retail(spark, data_dir, parameters)), count)


def rfm_scores(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value; ties get the same score."""
    measures = get_buyers(open_retail(spark, data_dir, parameters)).select(
        "customer_id",
        (-col("days_since_last_order")).alias("recency_score"),
        col("order_count").alias("frequency_score"),
        round_for_comparison("lifetime_value_zar").alias("value_score"),
    )
    return quantile_scores(materialize(measures), measures.columns[1:], levels=5)


def compute_cohort_retention(sold_orders: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue by first-purchase week and week offset.

    Each window partition holds only one row per week.
    """
    weekly_revenue = sold_orders.groupBy(
        "customer_id", utc_week("timestamp").alias("week")
    ).agg(F.sum("total_zar").alias("revenue_zar"))
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohort_activity = (
        weekly_revenue.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue_zar").alias("revenue_zar"),
        )
    )
    # Every customer is active in their cohort's first week, so the maximum active count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_week"))
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return with_cohort_size.select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_customers",
        retention,
        "revenue_zar",
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Compute retention and revenue for weekly cohorts of first-time buyers."""
    return compute_cohort_retention(
        open_retail(spark, data_dir, parameters).sold_orders()
    )


def resolve_identities(customer_versions: DataFrame, events: DataFrame) -> DataFrame:
    """Group customers linked by shared emails or sessions; return each with its group's minimum ID and size."""
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    emails = materialize(
        customer_versions.select("customer_id", normalized_email.alias("email"))
    )
    customers = emails.select("customer_id").distinct()
    sessions = events.select("customer_id", "session_id").dropna().distinct()
    identifiers = union_all(
        [
            emails.where(col("email") != ""),
            lookup_join(sessions, customers, ["customer_id"], "left_semi"),
        ]
    )

    # Link customers that share an identifier to the minimum customer ID: one edge each instead of all pairs.
    match_keys = ["email", "session_id"]
    customer_id_bounds = identifiers.groupBy(*match_keys).agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    shared_identifiers = customer_id_bounds.where(col("a") != col("last"))
    edges = lookup_join(
        identifiers, shared_identifiers, match_keys, "inner", match_nulls=True
    ).select("a", col("customer_id").alias("b"))

    members = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("least"), F.count("*").alias("size")
    )
    return customers.join(
        lookup_join(members, groups, ["component"]), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("least", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or browsing session into households."""
    data = open_retail(spark, data_dir)
    return resolve_identities(
        CUSTOMER_HISTORY.winners(data.customer_changes()), data.events()
    )

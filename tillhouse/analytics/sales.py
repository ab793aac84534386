"""Sales analytics: top sellers, the revenue cube and daily trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, grouping, lit, unix_date, when

from tillhouse.functions.numbers import round_for_comparison
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.plans.marts import product_mart
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail


def rank_sellers(performance: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products with sales in each category, ranked separately by revenue and by units."""
    revenue_desc = when(
        col("measure") == "revenue", round_for_comparison("revenue_usd")
    ).desc()
    units_desc = when(col("measure") == "units", col("units_sold")).desc()
    entries = performance.where(col("units_sold") > 0).withColumn(
        "measure", explode(lit(["revenue", "units"]))
    )
    return top_n_per_key(
        entries,
        ["category", "measure"],
        [revenue_desc, units_desc, "product_id"],
        top_n,
    ).select(
        "category",
        "measure",
        "position",
        "product_id",
        "units_sold",
        "revenue_usd",
        "stockout_risk",
    )


def top_sellers(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    top_n: int = 10,
) -> DataFrame:
    """List each category's ten best sellers by revenue and by units, with their stock-out risk."""
    return rank_sellers(product_mart(open_retail(spark, data_dir, parameters)), top_n)


def _with_subtotals(
    df: DataFrame, keys: list[str], dimension: str, level_bit: int, measures: list[str]
) -> DataFrame:
    """Sum ``measures`` by ``keys`` with and without ``dimension``; subtotals add ``level_bit`` to the grouping level."""
    group_keys = [*keys, "grouping_level"]
    grouped = df.groupingSets(
        [[*group_keys, dimension], group_keys], *group_keys, dimension
    ).agg(
        grouping(dimension).alias("left_out"),
        *[F.sum(name).alias(name) for name in measures]
    )
    return grouped.withColumn(
        "grouping_level", col("grouping_level") + col("left_out") * level_bit
    )


def build_sales_cube(
    sold_lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue, units, orders and customers for every grouping set of country, category and sales channel.

    A plain cube with two distinct counts would expand every line into 24 rows. Since an order has one customer
    and one channel, and a customer has one country, the cube is instead aggregated in three stages: by order, by
    customer and by cube cell. Each stage adds one dimension's subtotals, and distinct counts become plain sums.
    """
    lines = lookup_join(
        sold_lines, products.select("product_id", "category"), ["product_id"]
    ).withColumns(
        {
            "grouping_level": lit(0),
            "revenue_zar": col("total_zar"),
            "units": col("quantity"),
        }
    )
    measures = ["revenue_zar", "units", "order_count", "customer_count"]
    order_totals = _with_subtotals(
        lines, ["order_id", "customer_id", "sales_channel"], "category", 2, measures[:2]
    )
    order_totals = order_totals.withColumn("order_count", lit(1))
    customer_totals = _with_subtotals(
        order_totals, ["customer_id", "category"], "sales_channel", 1, measures[:3]
    )
    customer_totals = customer_totals.withColumn("customer_count", lit(1))
    with_country = lookup_join(
        customer_totals, customers.select("customer_id", "country"), ["customer_id"]
    )
    cube = _with_subtotals(
        with_country, ["category", "sales_channel"], "country", 4, measures
    )
    return cube.select(
        "grouping_level", "country", "category", "sales_channel", *measures
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Aggregate sales by customer country, product category and sales channel, with all subtotals.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for country, 2 for category and 1 for channel.
    """
    data = open_retail(spark, data_dir, parameters)
    return build_sales_cube(data.sold_lines(), data.customers(), data.products())


def compute_revenue_trend(sold_orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per channel and UTC day, with rolling seven-day and cumulative revenue."""
    daily_totals = sold_orders.groupBy(
        "sales_channel", utc_date("timestamp").alias("order_date")
    ).agg(count("*").alias("order_count"), F.sum("total_zar").alias("revenue_zar"))
    channel_window = Window.partitionBy("sales_channel").orderBy(
        unix_date("order_date")
    )
    return daily_totals.select(
        "*",
        F.sum("revenue_zar")
        .over(channel_window.rangeBetween(-6, 0))
        .alias("revenue_7d_zar"),
        F.sum("revenue_zar").over(channel_window).alias("revenue_to_date_zar"),
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Track daily revenue per sales channel with a trailing week and a running total."""
    return compute_revenue_trend(open_retail(spark, data_dir, parameters).sold_orders())

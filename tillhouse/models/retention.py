"""Retention model: predict which buyers will order again within four weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.functions.times import utc_date
from tillhouse.models import classifier
from tillhouse.plans.retail import open_retail
from tillhouse.session import materialize, create_scratch_folder

HORIZON_DAYS = 28
DEFAULT_CUTOFF = date(2025, 4, 28)
FEATURES = ("order_rate", "idle_days")


def describe_buyers(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build features as of ``cutoff`` and the ``ordered_again`` label for each customer with an earlier order.

    Order frequency is normalized by the days of available history, so it is comparable across cutoffs.
    """
    orders_with_age = orders.withColumn("age", datediff(lit(cutoff), "order_date"))
    is_past = col("age") > 0
    history_days = greatest(orders_with_age.agg(F.max("age")).scalar(), lit(1))
    buyers = orders_with_age.groupBy("customer_id").agg(
        count_if(is_past).alias("orders"),
        log(F.min(when(is_past, col("age")))).alias("idle_days"),
        bool_or(~is_past & (col("age") > -HORIZON_DAYS)).alias("ordered_again"),
    )
    order_rate = log1p(col("orders") * HORIZON_DAYS / history_days)
    return buyers.where(col("orders") > 0).withColumn("order_rate", order_rate)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each buyer's probability of ordering in the four weeks from the cutoff, for retention campaigns.

    The model is trained on features as of four weeks earlier, so its labels are fully observed by the cutoff.
    """
    model_folder = model_folder or f"{create_scratch_folder(spark)}/model"
    sold_orders = open_retail(spark, data_dir).sold_orders()
    orders = materialize(
        sold_orders.select("customer_id", utc_date("timestamp").alias("order_date"))
    )
    training_examples = describe_buyers(orders, cutoff - timedelta(HORIZON_DAYS))
    classifier.train(training_examples, FEATURES, "ordered_again", model_folder)
    scored = classifier.score(describe_buyers(orders, cutoff), FEATURES, model_folder)
    return scored.select("customer_id", "ordered_again", "score")

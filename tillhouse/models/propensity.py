"""Purchase propensity model: predict whether a session converts from its first minute of events."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, log1p

from tillhouse.functions.times import utc_midnight
from tillhouse.models import classifier
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import is_event_type
from tillhouse.session import materialize, create_scratch_folder

OBSERVATION_WINDOW = timedelta(seconds=60)
DEFAULT_CUTOFF = date(2025, 5, 5)
FEATURES = (
    "device_type",
    "referrer",
    "signed_in",
    "has_cart",
    "events",
    "views",
    "searches",
)


def build_early_session_features(events: DataFrame) -> DataFrame:
    """Build each session's observation-window features and ``purchased`` label.

    Sessions with a purchase inside the window are excluded.
    """
    sessions = events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("started_at"),
        bool_or(is_event_type("purchase")).alias("purchased"),
    )
    session_events = lookup_join(events, sessions, ["session_id"], "inner")
    early_events = session_events.where(
        col("event_timestamp") <= col("started_at") + lit(OBSERVATION_WINDOW)
    )

    def log_count(condition: Column) -> Column:
        return log1p(count_if(condition))

    features = early_events.groupBy("session_id", "started_at", "purchased").agg(
        F.min("device_type").alias("device_type"),
        F.min("referrer").alias("referrer"),
        bool_or(isnotnull("customer_id")).alias("signed_in"),
        bool_or(is_event_type("add_to_cart")).alias("has_cart"),
        log_count(lit(True)).alias("events"),
        log_count(is_event_type("product_view")).alias("views"),
        log_count(is_event_type("search")).alias("searches"),
        bool_or(is_event_type("purchase")).alias("decided"),
    )
    return features.where(~col("decided")).drop("decided")


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on sessions before the cutoff and score each later session using only its first minute."""
    model_folder = model_folder or f"{create_scratch_folder(spark)}/model"
    sessions = materialize(
        build_early_session_features(
            open_retail(spark, data_dir).timed_events("session_id")
        )
    )
    is_past = col("started_at") < utc_midnight(cutoff)
    classifier.train(sessions.where(is_past), FEATURES, "purchased", model_folder)
    return classifier.score(sessions.where(~is_past), FEATURES, model_folder).select(
        "session_id", "purchased", "score"
    )

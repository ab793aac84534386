"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.plans.marts import get_buyers
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import open_retail
from tillhouse.session import materialize, run_concurrently

RFM_FEATURES = {
    "log_recency": "days_since_last_order",
    "log_frequency": "order_count",
    "log_value": "lifetime_value_zar",
}
# k-means converges to a local optimum, so try several initializations. Random init always picks distinct points.
_INIT_MODES = ("k-means||", "k-means||", "random")


def _standardise_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    moments = df.agg(*[struct(avg(name), stddev_pop(name)) for name in columns]).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, moments)
    ]
    return df.withColumn("point", array(*scaled))


def assign_segments(df: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """Add ``segment``, each row's zero-based k-means cluster, fitted on the standardised ``columns``."""
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("segment", lit(0))
    scaled = _standardise_features(df, columns)
    points = materialize(scaled.groupBy("point").count()).withColumn(
        "features", array_to_vector("point")
    )

    def fit(seed: int) -> KMeansModel:
        settings = {
            "initMode": _INIT_MODES[seed],
            "seed": seed,
            "maxIter": 200,
            "tol": 2e-3,
        }
        return KMeans(
            k=count, weightCol="count", predictionCol="segment", **settings
        ).fit(points)

    models = run_concurrently(
        df.sparkSession,
        [lambda seed=seed: fit(seed) for seed in range(len(_INIT_MODES))],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        scaled.withColumn("features", array_to_vector("point"))
    ).select(*df.columns, "segment")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    parameters: Parameters = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Cluster buyers into ``count`` segments using log-transformed RFM features."""
    log_features = [
        log1p(greatest(source, lit(0))).alias(name)
        for name, source in RFM_FEATURES.items()
    ]
    buyer_features = get_buyers(open_retail(spark, data_dir, parameters)).select(
        "customer_id", *log_features
    )
    return assign_segments(buyer_features, list(RFM_FEATURES), count)

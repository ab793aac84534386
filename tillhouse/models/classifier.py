"""Logistic regression shared by the binary classifiers: train, save, and score with the saved model."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import union_all
from tillhouse.session import materialize

# String features are hashed into this many buckets, so the model's size does not grow with the data.
NUM_HASH_FEATURES = 4_096


def _encode(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(df)


def train(
    examples: DataFrame, features: Sequence[str], label: str, model_folder: str
) -> None:
    """Train a model to predict the boolean ``label`` and save it to ``model_folder``, which must not exist yet.

    Identical examples are first aggregated into one weighted row. A pseudocount of 0.5 is added for each class
    (additive smoothing), which keeps the model defined when a class is missing from the training data.
    """
    weighted = examples.groupBy(
        *features, col(label).cast("double").alias("label")
    ).count()
    smoothing = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "CAST(id AS double) AS label", "0.5D AS count"
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    regression.fit(
        _encode(materialize(union_all([weighted, smoothing])), features)
    ).save(model_folder)


def score(df: DataFrame, features: Sequence[str], model_folder: str) -> DataFrame:
    """Add ``score``, the positive-class probability predicted by the saved model."""
    scored = LogisticRegressionModel.load(model_folder).transform(_encode(df, features))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("score"))

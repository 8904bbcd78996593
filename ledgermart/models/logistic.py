"""Logistic regression that gives usable probabilities even with little or no training data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from ledgermart.storage.scratch import checkpoint

_NUM_HASH_FEATURES = 2**14
_PROBABILITY_EPSILON = 1e-6


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression for the boolean ``label_col``.

    String features are categorical; null and unseen values contribute 0. Identical examples are
    aggregated into one weighted row, so with binned features the optimizer iterates over a small
    table regardless of input size. Coefficients have a standard normal prior.
    """
    counts = train_df.groupBy(
        *feature_cols, expr(f"double({label_col}) AS label")
    ).count()
    # One featureless example per class keeps the fit defined on single-class or empty data.
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1 AS count"
    )
    weighted = checkpoint(counts.unionByName(prior, allowMissingColumns=True))
    total_weight = weighted.agg(F.sum("count")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            weightCol="count",
            regParam=1 / total_weight,
            standardization=False,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted)


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the positive-class probability as ``output_col``, clipped to strictly between 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return model.transform(df).select(*df.columns, clipped.alias(output_col))

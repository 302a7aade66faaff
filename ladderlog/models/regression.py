"""Linear models, fitted by MLlib and returned as plain column expressions."""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough to keep the coefficients finite with collinear features or separable classes.
_REGULARIZATION = 1e-3


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_value(train_df: DataFrame, features: list[Column], label_col: str) -> Column:
    """Fit a linear regression and return its prediction, or 0 if `train_df` is empty."""
    return _fit(LinearRegression(solver="normal"), train_df, features, label_col)


def fit_probability(
    train_df: DataFrame, features: list[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return P(`label_col` is true), or 0.5 if `train_df` is empty."""
    return sigmoid(_fit(LogisticRegression(tol=1e-4), train_df, features, label_col))


def _fit(
    estimator: Estimator, train_df: DataFrame, features: list[Column], label_col: str
) -> Column:
    if train_df.isEmpty():
        return F.lit(0.0)
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    assembled_df = train_df.select(
        feature_vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = estimator.setRegParam(_REGULARIZATION).fit(assembled_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))

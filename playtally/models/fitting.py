"""Model fitting helpers. Features, targets and predictions are SQL expression strings."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def assemble_features(features: Sequence[str]) -> Column:
    """Build the ``features`` vector column expected by Spark ML."""
    values = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(expr(f"array({values})")).alias("features")


def _build_training_data(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    return df.select(assemble_features(features), expr(f"double({target}) AS label"))


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> str:
    """Build the SQL expression for a linear predictor.

    Weights are rounded to seven significant digits, as the rest depend on task completion order.
    """
    terms = (
        f"{weight:.7g}D * double({feature})"
        for feature, weight in zip(features, weights)
    )
    return " + ".join([f"{intercept:.7g}D", *terms])


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> str:
    """Fit a ridge regression with no intercept and return SQL that predicts ``target``."""
    regression = LinearRegression(solver="normal", regParam=1e-3, fitIntercept=False)
    model = regression.fit(_build_training_data(df, features, target))
    return _weighted_sum(features, model.coefficients, 0.0)


def fit_probability(df: DataFrame, features: Sequence[str], target: str) -> str:
    """Fit a logistic regression and return SQL for the probability that ``target`` is true.

    Falls back to the Laplace-smoothed positive rate if ``df`` is empty or has only one class.
    """
    total, positives = df.selectExpr("count(*)", f"count_if({target})").first()
    if positives in (0, total):
        return f"{(positives + 1) / (total + 2)}D"
    regression = LogisticRegression(regParam=0.005, maxIter=25, tol=1e-4)
    model = regression.fit(_build_training_data(df, features, target))
    return f"1 / (1 + exp(-({_weighted_sum(features, model.coefficients, model.intercept)})))"

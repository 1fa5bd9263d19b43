"""Linear models fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, zeroifnull

# Just enough L2 regularization to keep the fit well defined with constant or collinear features.
RIDGE = 1e-3


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
) -> Column:
    examples = examples.select(*features, label.cast("double").alias("label"))
    if examples.isEmpty():
        return lit(0.0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Return the least-squares prediction of ``label``, or 0 if there are no examples."""
    return _fit_linear_predictor(
        LinearRegression(regParam=RIDGE), examples, features, label
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Return the predicted probability that ``label`` is true, or 0.5 if there are no examples."""
    estimator = LogisticRegression(family="binomial", regParam=RIDGE, tol=1e-4)
    return 1 / (1 + exp(-_fit_linear_predictor(estimator, examples, features, label)))


def clip(value: Column, limit: float) -> Column:
    """Clip a feature to ``[-limit, limit]`` so that data entry errors cannot dominate it.

    Nulls become 0.
    """
    return greatest(least(zeroifnull(value), lit(limit)), lit(-limit))

"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit, log, zeroifnull

from shoptrail.runtime import stage_with_metrics

# Minimal regularization to keep coefficients finite when a feature perfectly separates the classes.
_REGULARIZATION = 1e-4


def fit_logistic_regression(
    training_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a model of the probability of a boolean ``label`` from non-null numeric ``features``.

    The returned expression can score any DataFrame on which the features can be computed. If either class
    is missing from the training data, it falls back to the smoothed base rate.
    """
    numeric_features = {
        name: feature.cast("double") for name, feature in features.items()
    }
    labeled = training_df.withColumns(
        {"label": label.cast("double"), **numeric_features}
    ).select("label", *numeric_features)
    examples, counts = stage_with_metrics(
        labeled, all=count("*"), positive=count_if(col("label") == 1)
    )
    if counts["positive"] in (0, counts["all"]):
        return lit((counts["positive"] + 1) / (counts["all"] + 2))

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    terms = (
        value * weight
        for value, weight in zip(numeric_features.values(), weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def smoothed_log_rate(
    successes: Column, trials: Column, prior_rate: float, prior_trials: float
) -> Column:
    """Return the log of the success rate smoothed toward ``prior_rate``. Null counts are treated as 0."""
    return log(
        (zeroifnull(successes) + prior_rate * prior_trials)
        / (zeroifnull(trials) + prior_trials)
    )

"""Small regression models and point-in-time features."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    lag,
    least,
    lit,
    nullifzero,
    row_number,
    struct,
)

from pennantry.functions.points import sum_points
from pennantry.operators.skew import join_group_values

# The form features and their prior coefficients.
FORM_PRIOR = {"edge": 0.0, "shrunk_edge": 1.0, "recent_edge": 0.0}
SHRINKAGE_PERIODS = 1.5
# An edge beyond this many scale units indicates bad data; clip it so it can't distort the fit.
MAX_EDGE = 10.0

# Aggregate function for each measure from ``prepare_score_measures``.
SCORE_AGGREGATES = {"points": sum_points, "magnitude": sum_points, "scores": F.sum}


def fit_linear(
    training_data: DataFrame, label: Column, prior: Mapping[str, float]
) -> Column:
    """Fit least squares on the features named in ``prior`` and return the prediction."""
    return _fit_glm(training_data, label, prior, "gaussian")


def fit_logistic(
    training_data: DataFrame, label: Column, prior: Mapping[str, float]
) -> Column:
    """Fit a logistic regression on labels between 0 and 1 and return the predicted probability."""
    prior_probabilities = {
        name: 1 / (1 + math.exp(-weight)) for name, weight in prior.items()
    }
    return 1 / (
        1 + exp(-_fit_glm(training_data, label, prior_probabilities, "binomial"))
    )


def prepare_score_measures(facts: DataFrame) -> DataFrame:
    """Drop facts with null points and add the measures that ``SCORE_AGGREGATES`` expects."""
    return facts.where(col("points").isNotNull()).withColumns(
        {"magnitude": F.abs("points"), "scores": lit(1)}
    )


def build_form_features(
    totals: DataFrame, group_keys: Sequence[str], member_col: str, period_col: str
) -> DataFrame:
    """Build point-in-time features per group member and period, alongside the actual score.

    ``totals`` holds ``SCORE_AGGREGATES`` per group, member and period. ``level`` and ``scale`` are
    the mean and mean absolute value of the group's earlier scores. The features are the member's
    historical edge over that level, normalized by the scale, so one model serves all scoring
    systems. Each member's first period is excluded.
    """

    def preceding_sum(column: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(period_col)
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def preceding_mean(column: str, *keys: str) -> Column:
        return preceding_sum(column, *keys).cast("double") / preceding_sum(
            "scores", *keys
        )

    def normalize(mean: Column) -> Column:
        return (mean - col("level")) / col("scale")

    scale = coalesce(nullifzero(preceding_mean("magnitude", *group_keys)), lit(1.0))
    baselines = (
        totals.groupBy(*group_keys, period_col)
        .agg(
            *(agg_func(name).alias(name) for name, agg_func in SCORE_AGGREGATES.items())
        )
        .select(
            *group_keys,
            period_col,
            preceding_mean("points", *group_keys).alias("level"),
            scale.alias("scale"),
        )
    )
    member_window = Window.partitionBy(*group_keys, member_col).orderBy(period_col)
    actual = col("points").cast("double") / col("scores")
    member_history = totals.select(
        *group_keys,
        member_col,
        period_col,
        actual.alias("actual"),
        preceding_sum("scores", *group_keys, member_col).alias("history_rows"),
        preceding_mean("points", *group_keys, member_col).alias("history_mean"),
        lag(actual).over(member_window).alias("recent_mean"),
        (row_number().over(member_window) - 1).alias("periods"),
    )
    edge = normalize(col("history_mean"))
    periods = col("periods")
    return join_group_values(
        member_history.where(periods > 0), baselines, [*group_keys, period_col]
    ).withColumns(
        {
            "edge": edge,
            "shrunk_edge": edge * periods / (periods + SHRINKAGE_PERIODS),
            "recent_edge": normalize(col("recent_mean")),
            "actual_edge": clip_edge(normalize(col("actual"))),
        }
    )


def clip_edge(edge: Column) -> Column:
    return greatest(lit(-MAX_EDGE), least(lit(MAX_EDGE), edge))


def edge_to_points(edge: Column) -> Column:
    """Convert a normalized edge from ``build_form_features`` back to points."""
    return col("level") + col("scale") * edge


def _fit_glm(
    training_data: DataFrame, label: Column, prior: Mapping[str, float], family: str
) -> Column:
    """Fit a generalized linear model without an intercept and return its linear predictor.

    Each feature gets a one-hot pseudo-observation labeled with its ``prior``. These determine the
    fit when there is no data or features are identical, and are negligible in any real training set.
    """
    features = list(prior)
    pseudo_observations = [
        struct(
            *(lit(float(name == feature)).alias(name) for name in features),
            lit(prior_label).alias("label"),
        )
        for feature, prior_label in prior.items()
    ]
    augmented_data = training_data.select(*features, label.alias("label")).union(
        training_data.sparkSession.range(0, 1, numPartitions=1).select(
            inline(array(pseudo_observations))
        )
    )
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        augmented_data
    )
    model = GeneralizedLinearRegression(family=family, fitIntercept=False).fit(vectors)
    return sum(
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )

"""Fit a single logistic regression model with Spark ML.

The objective is the mean logistic loss plus ``penalty * sum(a * |b| + (1 - a) / 2 * b**2)``, where
``a`` is the L1 ratio and ``b`` is a coefficient times its feature's sample standard deviation.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.model import (
    ELASTIC_NET_PARAM,
    MAX_ITERATIONS,
    REG_PARAM,
    THRESHOLD,
    ResponseModel,
)
from turnout.operators.examples import sum_label_counts
from turnout.schemas import FEATURE_COLUMNS
from turnout.sources.models import model_from_pipeline

_TOLERANCE = 1e-10


@dataclass(frozen=True)
class FitResult:
    """The result of a fit. ``model`` is None unless both classes are present."""

    n_examples: int
    n_yes: int
    model: ResponseModel | None = None
    objective: float | None = None
    pipeline: PipelineModel | None = None


def fit_model(
    counts: DataFrame, penalty: float = REG_PARAM, l1_ratio: float = ELASTIC_NET_PARAM
) -> FitResult:
    """Fit the model to the output of ``count_labels_by_location``.

    ``counts`` is read more than once and should be materialized. Each location becomes one weighted
    row per label, so the cost of an iteration scales with the number of locations, not replies.
    """
    squared_weights = F.sum(F.pow("n_pos", 2) + F.pow("n_neg", 2))
    n_pos, n_neg, sum_of_squares = (
        counts.agg(*sum_label_counts(), squared_weights).fillna(0).first()
    )
    n_examples = n_pos + n_neg
    if not (n_pos and n_neg):
        return FitResult(n_examples, n_pos)

    # Spark ML does not treat weights as frequency weights, so it overestimates the variance by
    # this factor. Rescale the penalty to compensate.
    variance_ratio = (n_examples - 1) / (n_examples - sum_of_squares / n_examples)
    l1 = penalty * l1_ratio / math.sqrt(variance_ratio)
    l2 = penalty * (1 - l1_ratio) / variance_ratio
    regression = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2) if penalty else 0.0,
        threshold=THRESHOLD,
        tol=_TOLERANCE,
        weightCol="weight",
    )
    weighted_df = counts.selectExpr(
        *FEATURE_COLUMNS, "stack(2, 1D, n_pos, 0D, n_neg) AS (label, weight)"
    )
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    pipeline = Pipeline(stages=[assembler, regression]).fit(
        weighted_df.filter("weight > 0")
    )
    objective = pipeline.stages[-1].summary.objectiveHistory[-1]
    return FitResult(
        n_examples, n_pos, model_from_pipeline(pipeline), objective, pipeline
    )

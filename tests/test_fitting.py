"""Both fitting methods minimize the objective on synthetic examples that are hard to fit."""

import pytest
from pyspark.sql import functions as F

from tests.checks import as_points, assert_optimal_model, objective
from turnout.operators.examples import count_labels_by_location
from turnout.operators.fitting import fit_model
from turnout.operators.group_fitting import fit_groups
from turnout.session import create_literal_df, materialize

NON_SEPARABLE_POINTS = [
    (i % 21 - 10.1, i % 4 * 30.3, float(i % 21 + i % 5 > 12)) for i in range(105)
]
HARD_CASES = {
    "one place": [(46.13, -0.07, label) for label in [1.0] * 7 + [0.0] * 3],
    "one meridian": [(lat, 130.1, label) for lat, _, label in NON_SEPARABLE_POINTS],
    "on a line": [(lat, 2 * lat + 1, label) for lat, _, label in NON_SEPARABLE_POINTS],
    "two examples": [(1.0, 5.0, 0.0), (2.0, 3.0, 1.0)],
    "separable": [(lat, lon, float(lat > 0)) for lat, lon, _ in NON_SEPARABLE_POINTS],
    "one street": [
        (52.5 + lat / 1e6, 13.4 + lon / 1e7, label)
        for lat, lon, label in NON_SEPARABLE_POINTS
    ],
    "far outlier": [*NON_SEPARABLE_POINTS, (9999.0, -9999.0, 1.0)],
    "one busy place": NON_SEPARABLE_POINTS + [(3.0, 3.0, 1.0)] * 5000,
}


@pytest.fixture(params=HARD_CASES)
def examples(request) -> list[tuple]:
    return HARD_CASES[request.param]


@pytest.fixture
def counts(spark, examples):
    examples_df = create_literal_df(
        spark, examples, "group_lat double, group_lon double, label double"
    )
    return materialize(count_labels_by_location(examples_df))


def test_fit_model_minimizes_objective(examples, counts):
    fit = fit_model(counts)
    points = as_points(examples)
    model = (fit.model.coef_lat, fit.model.coef_lon, fit.model.intercept)
    assert_optimal_model(points, model)
    assert fit.objective == pytest.approx(objective(points, model), abs=1e-8)


def test_fit_groups_minimizes_objective(examples, counts):
    [row] = fit_groups(counts.withColumn("key", F.lit(1)), ["key"]).collect()
    assert_optimal_model(
        as_points(examples), (row.coef_lat, row.coef_lon, row.intercept)
    )

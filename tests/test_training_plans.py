"""Tests for training plans, validating fitted models by objective value and pairwise AUC."""

import math
import statistics

import numpy as np
import pytest

from tests import checks
from tests.checks import (
    as_points,
    assert_optimal_model,
    assert_same_rows,
    pairwise_auc,
    query_rows,
)
from turnout.plans import live_scoring, training
from turnout.plans.common_sql import EXAMPLES_CTE, REPLY_DAY, STORE_CTE
from turnout.schemas import MESSAGE_SCHEMA


def get_coefficients(row) -> tuple:
    return row.coef_lat, row.coef_lon, row.intercept


def query_examples(data_dir: str, condition: str) -> np.ndarray:
    query = f"WITH {EXAMPLES_CTE} SELECT group_lat, group_lon, label FROM examples"
    return as_points(query_rows(data_dir, f"{query} WHERE {condition}"))


def expected_auc(points: np.ndarray, coefficients: tuple):
    return (
        None
        if coefficients[0] is None
        else pytest.approx(pairwise_auc(points, *coefficients), abs=1e-12)
    )


def assert_scored_by_own_model(row) -> None:
    margin = row.intercept + row.coef_lat * row.group_lat + row.coef_lon * row.group_lon
    assert row.probability == pytest.approx(checks.probability(margin), abs=1e-12)
    assert row.prediction == float(row.probability > 0.1)


def test_training_from_documents(spark, data_dir):
    result_df = training.train_response_model(spark, data_dir)
    rows = result_df.collect()
    examples_query = f"""
        WITH {STORE_CTE}
        SELECT doc_id, group_city, group_lat, group_lon, (response != 'no')::DOUBLE FROM store
        WHERE located AND group_city IS NOT NULL AND response IS NOT NULL"""
    assert_same_rows([row[:5] for row in rows], query_rows(data_dir, examples_query))
    if not rows:
        return

    [(*coefficients, auc)] = {(*get_coefficients(row), row.auc) for row in rows}
    train = as_points(row[2:] for row in rows if row.is_train)
    test = as_points(row[2:] for row in rows if not row.is_train)
    assert abs(len(train) / len(rows) - 0.8) <= 2.5 / math.sqrt(len(rows))
    assert_optimal_model(train, tuple(coefficients))
    assert auc == expected_auc(test, coefficients)
    for row in rows:
        if checks.has_both_labels(train):
            assert_scored_by_own_model(row)
        else:
            assert (row.probability, row.prediction) == (None, None)


def test_fit_full_archive(spark, data_dir):
    [row] = training.fit_full_archive(spark, data_dir).collect()
    points = query_examples(data_dir, "true")
    assert (row.n_examples, row.n_yes) == (len(points), points[:, 2].sum())
    assert_optimal_model(points, get_coefficients(row))
    if checks.has_both_labels(points):
        assert row.objective == pytest.approx(
            checks.objective(points, get_coefficients(row)), abs=1e-12
        )
    else:
        assert row.objective is None


def test_fit_per_country(spark, data_dir):
    rows_by_country = {
        row.group_country: row
        for row in training.fit_per_country(spark, data_dir).collect()
    }
    trainable_countries_query = f"""
        WITH {EXAMPLES_CTE} SELECT group_country FROM examples WHERE group_country IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT label) = 2"""
    assert set(rows_by_country) == {
        country for (country,) in query_rows(data_dir, trainable_countries_query)
    }
    for country, row in rows_by_country.items():
        points = query_examples(data_dir, f"group_country = '{country}'")
        assert (row.n_examples, row.n_yes) == (len(points), points[:, 2].sum())
        assert_optimal_model(points, get_coefficients(row))
        assert row.log_loss == pytest.approx(
            checks.mean_loss(points, *get_coefficients(row)), abs=1e-12
        )


def test_cross_validation(spark, data_dir):
    rows = training.cross_validate_penalty(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (e, f) for e in (-5, -3, -1) for f in range(3)
    ]
    for row in rows:
        train = query_examples(data_dir, f"(rsvp_id % 3 + 3) % 3 != {row.fold}")
        test = query_examples(data_dir, f"(rsvp_id % 3 + 3) % 3 = {row.fold}")
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert_optimal_model(
            train, get_coefficients(row), penalty=10.0**row.penalty_exp
        )
        assert row.auc == expected_auc(test, get_coefficients(row))

    def mean_auc(exponent: int) -> float:
        fold_aucs = [
            row.auc
            for row in rows
            if row.penalty_exp == exponent and row.auc is not None
        ]
        return statistics.mean(fold_aucs or [0])

    best_exponent = max((-5, -3, -1), key=mean_auc)
    assert [row.is_best for row in rows] == [
        row.penalty_exp == best_exponent for row in rows
    ]


def test_weekly_backtest(spark, data_dir):
    rows_by_week = {
        r.week_start: r
        for r in training.weekly_retrain_backtest(spark, data_dir).collect()
    }
    week_expr = f"date_trunc('week', {REPLY_DAY})::DATE"
    weeks_query = f"WITH {EXAMPLES_CTE} SELECT DISTINCT {week_expr} AS monday FROM examples WHERE monday NOT NULL"
    for (week_start,) in query_rows(data_dir, weeks_query):
        train = query_examples(data_dir, f"{week_expr} < DATE '{week_start}'")
        if checks.has_both_labels(train):
            row = rows_by_week.pop(week_start)
            test = query_examples(data_dir, f"{week_expr} = DATE '{week_start}'")
            assert (row.n_train, row.n_test) == (len(train), len(test))
            assert_optimal_model(train, get_coefficients(row))
            assert row.auc == expected_auc(test, get_coefficients(row))
    assert not rows_by_week


def test_model_promotion(spark, data_dir):
    [row] = training.retrain_and_promote(spark, data_dir).collect()
    bucket_expr = "(rsvp_id::HUGEINT * 7919 % 100 + 100) % 100"
    train, test = (
        query_examples(data_dir, f"{bucket_expr} {op} 80") for op in ("<", ">=")
    )
    models_query = "SELECT model_id, coef_lat, coef_lon, intercept FROM saved_models"
    current_id, *current_coefficients = max(query_rows(data_dir, models_query))

    assert (row.n_train, row.n_test) == (len(train), len(test))
    assert_optimal_model(train, get_coefficients(row))
    assert row.new_auc == expected_auc(test, get_coefficients(row))
    assert row.current_auc == expected_auc(test, current_coefficients)
    assert row.promoted == (row.new_auc is not None and row.new_auc > row.current_auc)
    assert row.serving_model_id == current_id + row.promoted


def test_feed_to_scores_pipeline(spark, data_dir):
    rows = live_scoring.feed_to_scores(spark, data_dir).collect()
    examples, scorable_rows = [], []
    for frame_id, payload in query_rows(
        data_dir, "SELECT frame_id, payload FROM feed_frames"
    ):
        message = checks.parse_message(payload, MESSAGE_SCHEMA) or {}
        group = message.get("group") or {}
        response = message.get("response")
        location = group.get("group_lat"), group.get("group_lon")
        if None not in (*location, response, group.get("group_city")):
            examples.append((*location, response != "no"))
        if None not in (*location, *message.values()):
            scorable_rows.append((frame_id, *location, response))
    points = as_points(examples)
    if not checks.has_both_labels(points):
        assert rows == []
        return

    assert_same_rows([row[:4] for row in rows], scorable_rows)
    [coefficients] = {get_coefficients(row) for row in rows}
    min_loss = checks.compute_min_objective(points, penalty=0)
    assert checks.mean_loss(points, *coefficients) <= min_loss + 5 / len(points)
    for row in rows:
        assert_scored_by_own_model(row)

"""Test approximate and non-deterministic plans against exact results and error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.checks import assert_same_rows, query_rows
from turnout.plans import (
    evaluation,
    ingestion,
    inspection,
    online_learning,
    preparation,
)
from turnout.plans.common_sql import EXAMPLES_CTE, LOG_CTE, POINTS_CTE, SCORE_COLUMNS
from turnout.plans.evaluation_sql import AREA_UNDER_ROC


def assert_near_rank(
    sorted_values: list, value, quantile: float, error: float, slack=0
) -> None:
    """Assert that `value` occurs (within `slack`) at `quantile`, up to relative rank `error`."""
    min_rank = bisect_left(sorted_values, value - slack) + 1
    max_rank = bisect_right(sorted_values, value + slack)
    rank_tolerance = error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_arrival_delay_quantiles_are_within_rank_error(spark, data_dir):
    query = f"""
        WITH {LOG_CTE} SELECT log_partition, list_sort(list(epoch_us(logged_at) // 1000 - m_time))
        FROM log WHERE m_time >= 0 GROUP BY log_partition"""
    delays = dict(query_rows(data_dir, query))
    rows = inspection.arrival_delay_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(p, len(d)) for p, d in delays.items()]
    )
    for row in rows:
        for value, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_near_rank(delays[row.log_partition], value, quantile, error=0.001)


def test_score_quantiles_are_within_rank_error(spark, data_dir):
    query = f"""
        WITH {EXAMPLES_CTE} SELECT model_id, label::INTEGER, list_sort(list(probability))
        FROM (SELECT *, {SCORE_COLUMNS} FROM examples, saved_models) GROUP BY model_id, label"""
    scores = {
        (model_id, label): values
        for model_id, label, values in query_rows(data_dir, query)
    }
    rows = evaluation.score_quantiles(spark, data_dir).collect()
    expected = [
        (*key, p, len(s))
        for key, s in scores.items()
        for p in (1, 10, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert_near_rank(
            scores[row[:2]], row.score, row.pct / 100, error=0.001, slack=1e-12
        )


def test_approx_auc_bounds_contain_exact_auc(spark, data_dir):
    exact_metrics = {row[0]: row[3:] for row in query_rows(data_dir, AREA_UNDER_ROC)}
    for row in evaluation.model_auc_approx(spark, data_dir).collect():
        n_pos, n_neg, auc = exact_metrics.pop(row.model_id)
        assert row.n_examples == n_pos + n_neg
        if auc is None:
            assert (row.auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert row.auc_low - 1e-12 <= auc <= row.auc_high + 1e-12
            assert 0 <= row.auc_low <= row.auc_high <= min(1, row.auc_low + 0.01)
            assert row.auc == pytest.approx((row.auc_low + row.auc_high) / 2, abs=1e-12)
    assert not exact_metrics


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT group_country, count(*), count(DISTINCT rsvp_id), count(DISTINCT member_id),
            count(DISTINCT (group_lat, group_lon)) FILTER (isfinite(group_lat + group_lon))
        FROM (SELECT rsvp_id, group_info.*, member_info.* FROM rsvp_archive) GROUP BY ALL"""
    exact_counts = {country: counts for country, *counts in query_rows(data_dir, query)}
    result_df = preparation.archive_distinct_counts(spark, data_dir)
    for country, n_rows, *estimates in result_df.collect():
        expected_n_rows, *expected_counts = exact_counts.pop(country)
        assert n_rows == expected_n_rows
        assert estimates == pytest.approx(expected_counts, rel=0.03)
    assert not exact_counts


def test_random_split_keeps_all_examples_and_approximates_train_fraction(
    spark, data_dir
):
    rows = preparation.random_split(spark, data_dir).collect()
    expected = query_rows(
        data_dir, f"WITH {EXAMPLES_CTE} SELECT archive_id, label FROM examples"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    negative_rows = [row for row in rows if row.label == 0]
    low_id_rows = sorted(rows)[: len(rows) // 4]
    for subset in filter(None, (rows, negative_rows, low_id_rows)):
        train_fraction = sum(row.is_train for row in subset) / len(subset)
        assert abs(train_fraction - 0.8) <= 2 / math.sqrt(len(subset))


def test_each_version_is_archived_once(spark, data_dir):
    query = f"""
        WITH {LOG_CTE} SELECT rsvp_id, m_time, response, log_partition, log_offset FROM log
        WHERE rsvp_id IS NOT NULL AND m_time IS NOT NULL"""
    log_records = set(query_rows(data_dir, query))
    rows = ingestion.dedup_stream(spark, data_dir).collect()
    assert set(map(tuple, rows)) <= log_records
    assert_same_rows([row[:3] for row in rows], {record[:3] for record in log_records})


def test_labelled_point_text_round_trips_exactly(spark, data_dir):
    query = f"""
        WITH {POINTS_CTE} SELECT log_partition, log_offset, label, group_lat, group_lon FROM points"""
    rows = online_learning.labeled_point_text(spark, data_dir).collect()
    assert sorted((*row[:2], *row[3:]) for row in rows) == sorted(
        query_rows(data_dir, query)
    )
    for row in rows:
        lat, lon = (
            row.point_text.removeprefix(f"({row.label},[").removesuffix("])").split(",")
        )
        assert (float(lat), float(lon)) == (row.group_lat, row.group_lon)
        assert " " not in row.point_text

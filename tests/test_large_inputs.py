"""Tests for the operators' large-input code paths, triggered here with low size thresholds."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import checks
from tests.checks import (
    as_points,
    assert_optimal_model,
    assert_same_rows,
    pairwise_auc,
    get_query_plan,
)
from tests.made_up import DAY_MS, START, START_MS
from turnout.operators import group_fitting, ranking, sketches
from turnout.operators.examples import count_labels_by_location
from turnout.operators.group_fitting import fit_groups
from turnout.operators.joins import broadcast_if_small, cross_join_small
from turnout.operators.scoring import join_model_as_of
from turnout.schemas import MODEL_REGISTRY_SCHEMA
from turnout.session import create_literal_df

EXAMPLES_SCHEMA = "group_lat double, group_lon double, label double, country string"


def make_examples(country: str, count: int) -> list[tuple]:
    """Generate labelled examples, a third of which share the same location."""
    rng, examples = random.Random(country), []
    for i in range(count):
        lat, lon = (
            (rng.uniform(-60, 60), rng.uniform(-170, 170)) if i % 3 else (12.0, 34.0)
        )
        examples.append(
            (lat, lon, float(rng.random() < checks.probability(lat / 30)), country)
        )
    return examples


EXAMPLES_BY_COUNTRY = {
    "large": make_examples("large", 300),
    "small": make_examples("small", 30),
}


@pytest.fixture
def counts(spark):
    rows = [
        example for examples in EXAMPLES_BY_COUNTRY.values() for example in examples
    ]
    return count_labels_by_location(
        create_literal_df(spark, rows, EXAMPLES_SCHEMA), "country"
    )


@pytest.fixture
def margins(counts):
    return counts.withColumn("margin", F.col("group_lat"))


def test_area_under_roc_over_many_ranges(margins):
    auc_df = ranking.compute_area_under_roc(margins, ["country"], rows_per_range=10)
    expected = [
        (name, pairwise_auc(as_points(rows), 1, 0, 0))
        for name, rows in EXAMPLES_BY_COUNTRY.items()
    ]
    assert_same_rows(auc_df.select("country", "auc"), expected)


@pytest.mark.parametrize("metric", [ranking.roc_points, ranking.area_under_pr])
def test_curve_metrics_are_independent_of_range_partitioning(margins, metric):
    single_range_rows = metric(margins, ["country"]).collect()
    assert_same_rows(metric(margins, ["country"], rows_per_range=10), single_range_rows)


def test_auc_pair_counts_do_not_overflow_64_bits(spark):
    rows = [(1, 0.0, 10**12, 3 * 10**12), (1, 1.0, 3 * 10**12, 10**12)]
    counts_df = create_literal_df(
        spark, rows, "model_id int, margin double, n_pos bigint, n_neg bigint"
    )
    assert ranking.compute_area_under_roc(
        counts_df, ["model_id"]
    ).first().auc == pytest.approx(0.75)


def test_auc_estimate_is_exact_when_margins_fall_in_one_bin(margins):
    for row in ranking.estimate_area_under_roc(
        margins, ["country"], centre=F.lit(1e9)
    ).collect():
        exact_auc = pairwise_auc(as_points(EXAMPLES_BY_COUNTRY[row.country]), 1, 0, 0)
        assert (row.auc_low, row.auc_high) == pytest.approx((exact_auc, exact_auc))


def test_group_exceeding_task_row_limit_uses_distributed_fit(counts):
    penalties = [1e-5, 0.1]
    fitted = fit_groups(counts, ["country"], penalties, max_task_rows=100).collect()
    assert sorted(row[:2] for row in fitted) == [
        (c, p) for c in EXAMPLES_BY_COUNTRY for p in penalties
    ]
    for row in fitted:
        points = as_points(EXAMPLES_BY_COUNTRY[row.country])
        model = (row.coef_lat, row.coef_lon, row.intercept)
        assert_optimal_model(points, model, row.penalty)
        assert (row.n_examples, row.n_yes) == (len(points), points[:, 2].sum())
        assert row.log_loss == pytest.approx(
            checks.mean_loss(points, *model), abs=1e-12
        )


def test_distributed_fit_handles_constant_features_and_skips_single_class_groups(spark):
    constant_lon = [
        (lat, 0.1, label, "line") for lat, _, label, _ in EXAMPLES_BY_COUNTRY["small"]
    ]
    all_positive = [
        (lat, lon, 1.0, "positive") for lat, lon, _, _ in EXAMPLES_BY_COUNTRY["small"]
    ]
    examples_df = create_literal_df(spark, constant_lon + all_positive, EXAMPLES_SCHEMA)
    [row] = fit_groups(
        count_labels_by_location(examples_df, "country"), ["country"], max_task_rows=1
    ).collect()
    assert (row.country, row.coef_lon) == ("line", 0)
    assert_optimal_model(
        as_points(constant_lon), (row.coef_lat, row.coef_lon, row.intercept)
    )


def test_expanding_window_fit_does_not_materialize_duplicate_rows(spark, monkeypatch):
    monkeypatch.delattr(group_fitting, "materialize")
    weeks = [make_examples(f"week {week:03d}", 12) for week in range(110)]
    counts_df = count_labels_by_location(
        create_literal_df(spark, sum(weeks, []), EXAMPLES_SCHEMA), "country"
    )
    fitted = sorted(group_fitting.fit_expanding_window(counts_df, "country").collect())
    assert [row.n_examples for row in fitted] == list(range(12, 12 * 110, 12))
    for n_weeks in (5, 109):
        row, points = fitted[n_weeks - 1], as_points(sum(weeks[:n_weeks], []))
        assert_optimal_model(points, (row.coef_lat, row.coef_lon, row.intercept))


def test_sketches_stay_accurate_when_merged_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_N_FIRST_MERGES", 3)
    n_rows = 1_000_000
    percentiles = [1, 50, 99]
    value = F.col("id")
    [row] = sketches.aggregate_sketches(
        spark.range(n_rows, numPartitions=12).withColumn("key", F.lit("hot")),
        ["key"],
        distinct=sketches.approx_distinct_count(value % 300_000),
        integers=sketches.approx_integer_percentiles(value, percentiles),
        doubles=sketches.approx_percentiles(value.cast("double"), percentiles),
    ).collect()
    assert (row.n_rows, row.distinct) == (n_rows, pytest.approx(300_000, rel=0.03))
    for actual in (row.integers, row.doubles):
        assert actual == pytest.approx([10_000, 500_000, 990_000], abs=0.0005 * n_rows)


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    keys_df = spark.range(1000)
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_query_plan(
        keys_df.join(broadcast_if_small(lookup_df), "id")
    )
    shuffle_join_df = keys_df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    assert "Broadcast" not in get_query_plan(shuffle_join_df)
    assert shuffle_join_df.count() == 10


@pytest.mark.parametrize("n_choices", [0, 3, 8])
def test_cross_join_small_returns_cartesian_product(spark, n_choices):
    choices_df = spark.range(n_choices).toDF("choice")
    pairs_df = cross_join_small(spark.range(4), choices_df, max_inline_rows=3)
    assert_same_rows(
        pairs_df, [(row, choice) for row in range(4) for choice in range(n_choices)]
    )


def test_as_of_join_selects_active_model_from_large_registry(spark):
    rng = random.Random(0)
    saved_ms = [
        rng.randrange(40) * DAY_MS // 2 + rng.choice([0, 1, 10**7]) for _ in range(150)
    ]
    saved_ms += [60 * DAY_MS]
    registry = [
        (model_id, START + timedelta(milliseconds=ms), 0.0, 0.0, 0.0, 0.5)
        for model_id, ms in enumerate(saved_ms)
    ]
    reply_times = {ms + shift for ms in saved_ms for shift in (-1, 0, 1, 30 * DAY_MS)}
    replies_df = create_literal_df(
        spark, [(START_MS + ms,) for ms in reply_times], "m_time bigint"
    )
    joined_df = join_model_as_of(
        replies_df, create_literal_df(spark, registry, MODEL_REGISTRY_SCHEMA)
    )

    expected = [
        (START_MS + reply_ms, max(candidates)[1])
        for reply_ms in reply_times
        if (
            candidates := [
                (ms, model_id) for model_id, ms in enumerate(saved_ms) if ms <= reply_ms
            ]
        )
    ]
    assert_same_rows(joined_df.select("m_time", "model_id"), expected)

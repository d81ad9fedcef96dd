"""Physical plan checks: column pruning, predicate pushdown, single-pass parsing and partial aggregation."""

import re

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_same_rows, get_query_plan
from turnout.model import ResponseModel
from turnout.operators import messages, offsets, previews, reconcile, scoring, versions
from turnout.operators.examples import (
    extract_archive_examples,
    count_labels_by_location,
)
from turnout.operators.shapes import count_document_shapes
from turnout.plans import evaluation, ingestion, inspection
from turnout.sources.dataset import read_table
from turnout.streaming.legs import SegmentBoundary, RunSegment


@pytest.fixture
def table(spark, datasets):
    return lambda name: read_table(spark, datasets["recorded"], name)


def get_plan_before_first_shuffle(plan: str) -> str:
    """Return the operator details before the first Exchange; Spark lists them from the scan upwards."""
    return re.split(r"\(\d+\) Exchange", plan.partition("\n(1) ")[2])[0]


def test_example_extraction_prunes_nested_columns_and_pushes_down_filters(table):
    plan = get_query_plan(
        count_labels_by_location(extract_archive_examples(table("rsvp_archive")))
    )
    leaf_fields = "group_city:string,group_lat:double,group_lon:double"
    assert (
        f"ReadSchema: struct<group_info:struct<{leaf_fields}>,response:string>" in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(group_info.group_lat\)", plan)


def test_scoring_avoids_shuffles_and_python_udfs_and_parses_in_one_operator(table):
    inputs_df = scoring.extract_scoring_inputs(table("rsvp_log")).filter("scorable")
    plan = get_query_plan(scoring.score(inputs_df, ResponseModel(1.0, 1.0, 0.0)))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert (
        sum("from_json" in operator for operator in re.split(r"\n\(\d+\) ", plan)) == 1
    )
    assert "venue_name" not in plan


@pytest.mark.parametrize(
    ("name", "reduce"),
    [
        (
            "rsvp_archive",
            lambda df: count_labels_by_location(extract_archive_examples(df)),
        ),
        (
            "rsvp_log",
            lambda df: versions.newest_versions(versions.extract_log_versions(df)),
        ),
        ("rsvp_log", lambda df: versions.deduplicate_records(df, ["msg_key"])),
        ("rsvp_documents", reconcile.distinct_documents),
        ("rsvp_documents", lambda df: count_document_shapes(df, F.col("body"))),
    ],
)
def test_partial_aggregation_runs_before_shuffle(table, name, reduce):
    assert "partial_" in get_plan_before_first_shuffle(
        get_query_plan(reduce(table(name)))
    )


def test_resumed_reader_pushes_down_offset_filters(table):
    offsets_df = offsets.get_committed_offsets(
        table("offset_commits").filter("consumer = 'archiver'")
    )
    inline_df, joined_df = (
        offsets.filter_unread_records(table("rsvp_log"), offsets_df, n)
        for n in (100, 1)
    )
    for unread_df in (inline_df, joined_df):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(log_offset,",
            get_query_plan(unread_df),
        )
    assert "Join" not in get_query_plan(inline_df)
    assert_same_rows(inline_df, joined_df.collect())


def test_run_segment_pushes_down_both_time_bounds(table):
    plan = get_query_plan(
        RunSegment(2, SegmentBoundary(1, 5), SegmentBoundary(9, 5)).select(
            table("rsvp_log")
        )
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(logged_at.*GreaterThanOrEqual\(logged_at", plan
    )


def test_previews_apply_window_group_limit_before_shuffle(table):
    points_df = messages.extract_labelled_points(table("rsvp_log"))
    batches_df = points_df.withColumn("batch_ms", F.unix_seconds("logged_at"))
    assert "WindowGroupLimit" in get_plan_before_first_shuffle(
        get_query_plan(previews.preview_batches(batches_df))
    )


def test_reconciliation_shuffles_digests_instead_of_payloads(table):
    plan = get_query_plan(
        reconcile.reconcile_store(table("rsvp_log"), table("rsvp_documents"))
    )
    [shuffled_columns] = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "digest" in shuffled_columns
    assert not re.search("msg_value|body", shuffled_columns)


@pytest.mark.parametrize(
    "plan",
    [
        evaluation.model_auc,
        evaluation.model_confusion,
        evaluation.deployed_model_daily_quality,
        evaluation.threshold_sweep,
        ingestion.consumer_lag,
        inspection.declared_schema_audit,
    ],
)
def test_plans_avoid_cartesian_and_nested_loop_joins(spark, datasets, plan):
    assert not re.search(
        "Cartesian|NestedLoop", get_query_plan(plan(spark, datasets["recorded"]))
    )

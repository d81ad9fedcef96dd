"""Tests for online learning: gradient updates, and identical weights after pauses or failures."""

import itertools
import math
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint

from tests import checks
from tests.checks import (
    as_points,
    assert_same_rows,
    failing_once,
    delete_last_commit,
    losing_executors,
    query_rows,
    wait_until,
)
from tests.made_up import (
    INFINITE_LATITUDE_REPLY,
    START_MS,
    write_stream_file,
    make_log_rows,
    make_reply,
    make_typical_replies,
)
from turnout.model import ResponseModel
from turnout.operators.messages import extract_labelled_points
from turnout.plans import online_learning
from turnout.plans.common_sql import POINTS_CTE
from turnout.sources.logs import FileLog
from turnout.sources.models import save_model
from turnout.streaming import online
from turnout.streaming.online import OnlineLearningJob
from turnout.streaming.progress import OffsetLog
from turnout.streaming.services import running

# Four batches of 50 points each.
RECORDS = make_log_rows(make_typical_replies(200))


def load_points_by_batch(data_dir: str) -> dict[int, np.ndarray]:
    query = f"""
        WITH {POINTS_CTE} SELECT batch_ms, list([group_lat, group_lon, label]) FROM points
        GROUP BY batch_ms ORDER BY batch_ms"""
    return {
        batch_ms: as_points(points) for batch_ms, points in query_rows(data_dir, query)
    }


def iter_verified_batches(rows: list, data_dir: str):
    """Verify each gradient step and yield (steps, points, initial weights, final weights) per batch."""
    batches = load_points_by_batch(data_dir)
    assert {row.batch_ms for row in rows} == set(batches)
    weights = np.zeros(2)
    for batch_ms, group in itertools.groupby(
        sorted(rows), key=lambda row: row.batch_ms
    ):
        steps = list(group)
        points = batches[batch_ms]
        initial_weights = weights
        for step, row in enumerate(steps, start=1):
            errors = (
                checks.probability(checks.compute_margins(points, *weights, 0))
                - points[:, 2]
            )
            update = 0.1 / math.sqrt(step) * (errors @ points[:, :2]) / len(points)
            assert row.step == step
            assert (row.w_lat, row.w_lon) == pytest.approx(weights - update, abs=1e-11)
            weights = np.array([row.w_lat, row.w_lon])
            converged = math.hypot(*update) < 0.001 * max(math.hypot(*weights), 1)
            assert (step == len(steps)) == (step == 50 or (step > 1 and converged))
        yield steps, points, initial_weights, weights


def test_train_then_predict_uses_updated_weights(run_plan, data_dir):
    rows = run_plan(online_learning.online_train_predict, data_dir).collect()
    for steps, points, _, final_weights in iter_verified_batches(rows, data_dir):
        predicted_pos_labels = points[
            checks.compute_margins(points, *final_weights, 0) > 0, 2
        ]
        expected = (
            len(points),
            points[:, 2].sum(),
            predicted_pos_labels.sum(),
            (1 - predicted_pos_labels).sum(),
        )
        assert {row[4:] for row in steps} == {expected}


def test_predict_then_train_uses_previous_weights(run_plan, data_dir):
    rows = run_plan(online_learning.online_predict_then_train, data_dir).collect()
    total_points = total_errors = 0
    for steps, points, initial_weights, _ in iter_verified_batches(rows, data_dir):
        n_errors = (
            (checks.compute_margins(points, *initial_weights, 0) > 0) != points[:, 2]
        ).sum()
        total_points = total_points + len(points)
        total_errors = total_errors + n_errors
        assert {row[4:] for row in steps} == {
            (len(points), n_errors, total_errors / total_points)
        }


def learner(spark, root: Path, **overrides) -> OnlineLearningJob:
    names = ("log", "predictions", "weights", "quarantine", "progress")
    paths = {name: str(root / name) for name in names}
    defaults = {"start_at": "earliest", "drain": True, "scaled": True, "max_steps": 4}
    return OnlineLearningJob(spark, **paths | defaults | overrides)


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory) -> OnlineLearningJob:
    job = learner(spark, tmp_path_factory.mktemp("unbroken"))
    write_stream_file(job.log, RECORDS)
    job.run()
    return job


def assert_same_outcome(
    job: OnlineLearningJob, baseline_job: OnlineLearningJob
) -> None:
    assert_same_rows(job.steps.read(), baseline_job.steps.read().collect())
    assert_same_rows(job.read_predictions(), baseline_job.read_predictions().collect())
    assert_same_rows(OffsetLog(job).read(), OffsetLog(baseline_job).read().collect())


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_weights_match_mllib(spark, tmp_path, unbroken):
    job = learner(spark, tmp_path, log=unbroken.log, max_steps=50)
    job.run()
    points = (
        extract_labelled_points(FileLog(spark, unbroken.log).read())
        .orderBy("log_offset")
        .collect()
    )
    last_steps = sorted(job.steps.read().filter("step = n_steps").collect())
    weights = [0.0, 0.0]
    for batch, step in zip(itertools.batched(points, 50), last_steps, strict=True):
        examples = [
            LabeledPoint(p.label, [p.group_lat / 90, p.group_lon / 180]) for p in batch
        ]
        weights = LogisticRegressionWithSGD.train(
            spark.sparkContext.parallelize(examples, 1),
            50,
            0.1,
            1.0,
            weights,
            regParam=0.0,
        ).weights
        assert [step.w_lat, step.w_lon] == pytest.approx(list(weights), abs=1e-12)


def test_prediction_output_is_partitioned_by_batch(unbroken):
    batch_dirs = sorted(Path(unbroken.predictions).glob("*/batch_ms=*"))
    assert [d.name for d in batch_dirs] == [
        f"batch_ms={START_MS + 5000 * i}" for i in range(4)
    ]
    lines = "".join(
        file.read_text() for file in batch_dirs[0].glob("part-*")
    ).splitlines()
    assert len(lines) == 50
    assert set(lines) == {"(0.0,0.0)", "(0.0,1.0)", "(1.0,0.0)", "(1.0,1.0)"}


def test_unscaled_weights_are_independent_of_file_layout_batch_limit_and_partitioning(
    spark, tmp_path
):
    by_partition = [
        [(partition, *row[1:]) for row in RECORDS[partition:100:3]]
        for partition in range(3)
    ]
    single_file_job = learner(
        spark, tmp_path / "whole", scaled=False, max_steps=50, min_tasks=1
    )
    multi_file_job = learner(
        spark, tmp_path / "split", scaled=False, max_steps=50, min_tasks=5
    )
    write_stream_file(single_file_job.log, sum(by_partition, []))
    for records in by_partition:
        write_stream_file(multi_file_job.log, records)
    single_file_job.run()
    replace(multi_file_job, batch_limit=1).run()
    assert len(list(Path(multi_file_job.progress).glob("staged/commit=*"))) == 3
    histories = [
        sorted(row[:4] for row in job.steps.read().collect())
        for job in (single_file_job, multi_file_job)
    ]
    assert histories[0] == histories[1]
    assert_same_outcome(multi_file_job, single_file_job)


def test_results_are_independent_of_micro_batch_boundaries(spark, tmp_path, unbroken):
    job = learner(spark, tmp_path, batch_limit=1)
    for chunk in (RECORDS[:20], RECORDS[20:130], RECORDS[130:]):
        write_stream_file(job.log, chunk)
    job.run()
    assert_same_outcome(job, unbroken)


def test_live_job_processes_backlog_without_new_input(
    spark, tmp_path, unbroken, monkeypatch
):
    monkeypatch.setattr(online, "_BATCHES_PER_COMMIT", 3)
    job = learner(spark, tmp_path, drain=False, batch_limit=1)
    write_stream_file(job.log, RECORDS[::2])
    write_stream_file(job.log, RECORDS[1::2])
    with running([job]) as jobs:
        wait_until(lambda: OffsetLog(job).read().count() == 4, jobs)
    assert len(list(Path(job.weights).glob("commit=*"))) == 2
    assert_same_outcome(job, unbroken)


def test_live_batch_is_written_only_after_its_interval_ends(spark, tmp_path):
    job = learner(spark, tmp_path, drain=False, interval_seconds=1)
    record_time = time.time() + 4
    write_stream_file(
        job.log,
        make_log_rows(
            [make_reply(), make_reply()], [record_time - START_MS / 1000, 10**9]
        ),
    )
    with running([job]) as jobs:
        wait_until(lambda: not OffsetLog(job).read().isEmpty(), jobs)
    [batch_dir] = Path(job.predictions).glob("commit=*/batch_ms=*")
    assert batch_dir.stat().st_mtime >= math.ceil(record_time)
    assert OffsetLog(job).read().select("until_offset").collect() == [(1,)]


@pytest.mark.parametrize(
    ("place", "n_spared"),
    [
        *(
            (place, 0)
            for place in ("/staged/", "/weights/", "/predictions/", "/offset_ranges/")
        ),
        *(("/learner/", n_spared) for n_spared in range(3)),
    ],
)
def test_batches_are_trained_exactly_once_after_any_write_failure(
    spark, tmp_path, unbroken, place, n_spared
):
    job = learner(spark, tmp_path)
    write_stream_file(job.log, RECORDS[:70])
    replace(job, leave_open=True).run()
    write_stream_file(job.log, RECORDS[70:160])
    with failing_once(place, n_spared), pytest.raises(
        (StreamingQueryException, OSError)
    ):
        replace(job, leave_open=True).run()
    n_committed = sum(row.n_records for row in OffsetLog(job).read().collect())
    assert n_committed <= job.read_predictions().count()
    write_stream_file(job.log, RECORDS[160:])
    job.run()
    assert_same_outcome(job, unbroken)


def test_recovers_from_final_batch_failure_and_replay(spark, tmp_path, unbroken):
    job = learner(spark, tmp_path)
    write_stream_file(job.log, RECORDS[:100])
    replace(job, leave_open=True).run()
    with failing_once("/predictions/"), pytest.raises(OSError):
        job.run()
    delete_last_commit(job.progress)
    write_stream_file(job.log, RECORDS[100:])
    job.run()
    assert_same_outcome(job, unbroken)


def test_resumes_after_pausing_mid_file_and_mid_batch(spark, tmp_path, unbroken):
    job = learner(spark, tmp_path, log=unbroken.log)
    for seconds, n_trained in ((7, 1), (15, 3)):
        replace(job, until_micros=(START_MS + 1000 * seconds) * 1000).run()
        assert job.steps.read().filter("step = 1").count() == n_trained
    job.run()
    assert_same_outcome(job, unbroken)


def test_executor_loss_does_not_change_results(spark, tmp_path, unbroken):
    job = learner(spark, tmp_path, log=unbroken.log, batch_limit=1)
    with losing_executors(spark):
        job.run()
    assert_same_outcome(job, unbroken)


def test_late_point_is_assigned_to_next_batch(spark, tmp_path):
    job = learner(spark, tmp_path)
    write_stream_file(job.log, make_log_rows([make_reply(), make_reply()], [1, 6]))
    job.run()
    write_stream_file(
        job.log, make_log_rows([make_reply(), make_reply()], [2, 11], partition=1)
    )
    job.run()
    batch_sizes_df = job.steps.read().filter("step = 1").select("batch_ms", "n_points")
    assert_same_rows(
        batch_sizes_df, [(START_MS, 1), (START_MS + 5000, 1), (START_MS + 10_000, 2)]
    )


def test_restart_resumes_from_checkpointed_weights_instead_of_warm_start_model(
    spark, tmp_path
):
    model_path = str(tmp_path / "model")
    save_model(spark, ResponseModel(0.02, -0.001, 0.3), model_path)
    baseline_job, restarted_job = (
        learner(spark, tmp_path / name, start_model=model_path) for name in "ab"
    )
    write_stream_file(baseline_job.log, RECORDS[:100])
    baseline_job.run()
    write_stream_file(restarted_job.log, RECORDS[:50])
    restarted_job.run()
    save_model(spark, ResponseModel(-5.0, 5.0, -5.0), model_path, overwrite=True)
    write_stream_file(restarted_job.log, RECORDS[50:100])
    restarted_job.run()
    assert_same_outcome(restarted_job, baseline_job)


def test_invalid_records_are_quarantined(spark, tmp_path, capsys):
    job = learner(spark, tmp_path, scaled=False)
    write_stream_file(
        job.log,
        make_log_rows(["ping", make_reply(lat=None), make_reply(1.5, 2.5, "waitlist")]),
    )
    job.run()
    reasons_df = job.quarantined.read().select("log_offset", "reason")
    assert_same_rows(reasons_df, [(0, "not_json"), (1, "no_coordinates")])
    assert job.read_predictions().collect() == [(START_MS, 0.0, 0.0)]
    assert f"Batch at {START_MS} ms\n  (0.0,[1.5,2.5])\n" in capsys.readouterr().out


def test_infinite_point_is_scored_but_excluded_from_training(spark, tmp_path, unbroken):
    job = learner(spark, tmp_path)
    write_stream_file(
        job.log,
        RECORDS + make_log_rows([INFINITE_LATITUDE_REPLY] * 2, [1, 60], partition=1),
    )
    job.run()
    steps = sorted(row[:4] for row in job.steps.read().collect())
    assert steps[:-2] == sorted(row[:4] for row in unbroken.steps.read().collect())
    assert steps[-1][2:] == steps[-3][2:]
    assert job.read_predictions().count() == len(RECORDS) + 2

"""Tests for the scoring jobs and incremental table updates from the log, including restarts."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.checks import assert_same_rows, failing_once, delete_last_commit, probability
from tests.made_up import (
    START_MS,
    make_archive_row,
    write_stream_file,
    make_log_rows,
    make_reply,
)
from turnout.model import ResponseModel
from turnout.sources.models import save_model
from turnout.streaming.base import LogJob
from turnout.streaming.preview import PreviewJob
from turnout.streaming.scoring import (
    RefreshingScoringJob,
    ScoringJob,
    ShadowScoringJob,
    read_scores,
)
from turnout.streaming.tables import CityScoresJob, CurrentRepliesJob, ScoreMonitorJob

NORTH_POSITIVE_MODEL = ResponseModel(0.5, 0.0, 0.0, threshold=0.5)
SOUTH_POSITIVE_MODEL = ResponseModel(-0.5, 0.0, 0.0, threshold=0.5)


@pytest.fixture
def settings(folder) -> dict:
    paths = {name: folder(name) for name in ("log", "progress")}
    return paths | {"start_at": "earliest", "drain": True}


@pytest.fixture
def model(spark, folder) -> str:
    save_model(spark, NORTH_POSITIVE_MODEL, folder("model"))
    return folder("model")


@pytest.fixture
def scorer(spark, folder, model, settings) -> ScoringJob:
    return ScoringJob(spark, model=model, scores=folder("scores"), **settings)


def run_with_crash_and_replay(
    job: LogJob, early_rows: list[tuple], late_rows: list[tuple]
) -> None:
    write_stream_file(job.log, early_rows)
    job.run()
    delete_last_commit(job.progress)
    write_stream_file(job.log, late_rows)
    with failing_once("/table/"), pytest.raises(StreamingQueryException):
        job.run()
    job.run()


def test_score_output_includes_features_raw_scores_and_class_probabilities(
    scorer, capsys
):
    write_stream_file(scorer.log, make_log_rows([make_reply(2.0, 3.0, "no")]))
    scorer.run()
    [line] = "".join(
        file.read_text() for file in Path(scorer.scores).glob("*.json")
    ).splitlines()
    score = json.loads(line)
    assert (score["features"], score["raw_scores"]) == ([2.0, 3.0], [-1.0, 1.0])
    assert score["class_probabilities"] == pytest.approx(probability([-1.0, 1.0]))
    assert (score["group_city"], score["response"], score["prediction"]) == (
        "Aton",
        "no",
        1.0,
    )

    _, parsed, features, predictions = capsys.readouterr().out.split("root\n")
    assert (
        "venue_name" in parsed
        and "group_lat" in features
        and "raw_scores" in predictions
    )


def test_scoring_resumes_and_only_committed_files_are_read(spark, scorer):
    write_stream_file(scorer.log, make_log_rows([make_reply(), "ping"]))
    scorer.run()
    delete_last_commit(scorer.progress)
    Path(scorer.scores, "part-of-a-failed-task.json").write_text('{"log_offset": 99}\n')
    write_stream_file(scorer.log, make_log_rows([make_reply()], first_offset=2))
    scorer.run()
    assert_same_rows(
        read_scores(spark, scorer.scores).select("log_offset"), [(0,), (2,)]
    )


def test_scoring_uses_console_sink_without_output_path(scorer):
    write_stream_file(scorer.log, make_log_rows([make_reply(), make_reply(), "ping"]))
    job = replace(scorer, scores=None)
    query = job.start()
    job.wait(query)
    assert "Console" in query.lastProgress.sink.description
    assert query.lastProgress.sink.numOutputRows == 2


def test_strict_scoring_fails_only_on_complete_message_without_coordinates(
    spark, scorer
):
    job = replace(scorer, strict=True)
    write_stream_file(
        job.log,
        make_log_rows([make_reply(), "ping", make_reply(lat=None, without=["venue"])]),
    )
    job.run()
    assert read_scores(spark, job.scores).count() == 1
    write_stream_file(
        job.log, make_log_rows([make_reply(lat=None)], partition=2, first_offset=7)
    )
    with pytest.raises(
        StreamingQueryException, match="no coordinates at offset 7 of partition 2"
    ):
        job.run()


def test_running_job_reloads_updated_model(spark, folder, model, settings):
    live_settings = settings | {"drain": False, "poll_seconds": 0.1}
    job = RefreshingScoringJob(
        spark, model=model, scores=folder("scores"), **live_settings
    )
    write_stream_file(job.log, make_log_rows([make_reply()]))
    query = job.start()
    try:
        query.processAllAvailable()
        save_model(spark, SOUTH_POSITIVE_MODEL, model, overwrite=True)
        write_stream_file(job.log, make_log_rows([make_reply()], first_offset=1))
        query.processAllAvailable()
    finally:
        query.stop()
    scores_df = job.table.read().select("log_offset", "model_id", "prediction")
    assert_same_rows(scores_df, [(0, 1, 1.0), (1, 2, 0.0)])


def test_shadow_scoring_writes_disagreements_exactly_once(
    spark, folder, model, settings
):
    save_model(spark, SOUTH_POSITIVE_MODEL, model, overwrite=True)
    job = ShadowScoringJob(
        spark, models=model, disagreements=folder("differing"), **settings
    )
    write_stream_file(
        job.log, make_log_rows([make_reply(lat=4.0), make_reply(lat=0.0)])
    )
    job.run()
    delete_last_commit(job.progress)
    write_stream_file(job.log, make_log_rows([make_reply(lat=-4.0)], first_offset=2))
    job.run()
    assert_same_rows(
        job.read().select("log_offset", "new_prediction"), [(0, 0.0), (2, 1.0)]
    )


def test_late_record_updates_its_original_window(spark, folder, model, settings):
    job = ScoreMonitorJob(spark, model=model, table=folder("table"), **settings)
    early_rows = make_log_rows([make_reply(lat=2.0), "ping"], [0, 900])
    run_with_crash_and_replay(
        job, early_rows, make_log_rows([make_reply(lat=-2.0)], [2], partition=1)
    )
    expected = [(START_MS, 2, 2, 1, 1, 0.5), (START_MS + 900_000, 1, 0, 0, 0, None)]
    assert_same_rows(job.read(), expected)


def test_city_totals_count_each_record_once(spark, folder, model, settings):
    job = CityScoresJob(spark, model=model, table=folder("table"), **settings)
    late_rows = make_log_rows(
        [make_reply(-2.0, response="no"), make_reply(0.0, city=None)], partition=1
    )
    run_with_crash_and_replay(job, make_log_rows([make_reply(2.0)]), late_rows)
    assert_same_rows(
        job.read(), [("xa", "Aton", 2, 1, 1, 1.0), ("xa", None, 1, 0, 1, 0.5)]
    )


def test_upsert_ignores_late_arriving_older_versions(spark, folder, settings):
    archive_rows = [
        make_archive_row(i, 1.0, 1.0, "archived", rsvp_id=i) for i in (1, 2, 3)
    ]
    typed_archive = write_stream_file(folder("typed"), archive_rows, "rsvp_archive")
    job = CurrentRepliesJob(
        spark, typed_archive=typed_archive, table=folder("table"), **settings
    )
    early_replies = [make_reply(rsvp_id=1, response="newest", m_time=START_MS + 2)]
    late_replies = [
        make_reply(rsvp_id=1, response="older", m_time=START_MS + 1),
        make_reply(rsvp_id=2, response="tied"),
        make_reply(rsvp_id=3, response="older", m_time=START_MS - 1),
        make_reply(rsvp_id=4, response="inserted"),
    ]
    run_with_crash_and_replay(
        job, make_log_rows(early_replies), make_log_rows(late_replies, partition=1)
    )
    expected = [(1, "newest"), (2, "tied"), (3, "archived"), (4, "inserted")]
    assert_same_rows(job.read().select("rsvp_id", "response"), expected)


def test_preview_is_independent_of_arrival_order(spark, folder, settings, capsys):
    job = PreviewJob(spark, table=folder("table"), **settings)
    early_rows = make_log_rows([make_reply()] * 9, partition=1)
    late_rows = make_log_rows([make_reply(1.5, 2.5, "no")] * 2)
    run_with_crash_and_replay(job, early_rows, late_rows)
    expected = [(0, 0, True), (0, 1, True), *((1, offset, True) for offset in range(8))]
    preview_df = (
        job.read().orderBy("row_no").select("log_partition", "log_offset", "has_more")
    )
    assert preview_df.collect() == expected
    assert f"Batch at {START_MS} ms\n  (0.0,[1.5,2.5])\n" in capsys.readouterr().out


def test_preview_prints_every_batch_of_large_backlog(spark, folder, settings, capsys):
    job = PreviewJob(spark, table=folder("table"), **settings)
    write_stream_file(
        job.log, make_log_rows([make_reply()] * 1500, [i / 2 for i in range(1500)])
    )
    job.run()
    output = capsys.readouterr().out
    assert (output.count("Batch at"), output.count("(1.0,[10.0,20.0])")) == (150, 1500)

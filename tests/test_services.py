"""Tests for services that run multiple jobs from a single entry point."""

from dataclasses import replace
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel

from tests.checks import (
    assert_same_rows,
    failing_once,
    probability,
    query_rows,
    wait_until,
)
from tests.made_up import (
    INFINITE_LATITUDE_REPLY,
    timestamp_at,
    write_stream_file,
    make_log_rows,
    make_reply,
    make_typical_replies,
)
from turnout.model import ResponseModel
from turnout.plans import live_scoring
from turnout.plans.live_scoring_sql import STREAM_SCORES
from turnout.sources.models import (
    model_from_pipeline,
    load_model,
    load_latest_models,
    save_model,
)
from turnout.streaming import continuous
from turnout.streaming.continuous import ContinuousService
from turnout.streaming.services import AllConsumersService, FeedToScoresService, running

ALWAYS_NEGATIVE_MODEL = ResponseModel(0.0, 0.0, -9.0, model_id=5)


@pytest.fixture
def settings(spark, folder) -> dict:
    save_model(spark, ALWAYS_NEGATIVE_MODEL, folder("model"))
    paths = {name: folder(name) for name in ("log", "model", "output", "progress")}
    return paths | {"start_at": "earliest", "drain": True}


def test_consumer_restarts_independently(spark, settings):
    service = AllConsumersService(spark, **settings)
    write_stream_file(
        service.log,
        make_log_rows(["ping", "{}", make_reply(without=["venue"]), make_reply()]),
    )
    service.run()
    write_stream_file(service.log, make_log_rows([make_reply()], [9], first_offset=4))
    service.scorer().run()
    assert service.account().collect() == [(0, 5, 3, 2, 0, 2)]
    service.run()
    assert service.account().collect() == [(0, 5, 4, 2, 0, 3)]


def test_consumer_failure_stops_other_consumers(spark, settings):
    service = AllConsumersService(spark, **settings | {"drain": False})
    write_stream_file(service.log, make_log_rows([make_reply()]))
    with failing_once("/archive/"), pytest.raises(
        StreamingQueryException, match="crash staged"
    ):
        service.run()
    assert spark.streams.active == []
    replace(service, drain=True).run()
    assert service.account().collect() == [(0, 1, 1, 1, 0, 1)]


def test_feed_to_scores_rerun_scores_only_new_frames(spark, folder):
    paths = {name: folder(name) for name in ("feed", "output", "progress")}
    service = FeedToScoresService(spark, overwrite=True, **paths)
    frames = [
        (i, 1, timestamp_at(i), text) for i, text in enumerate(make_typical_replies(50))
    ]
    for batch, model_id in ((frames[:40], 1), (frames[40:], 2)):
        write_stream_file(service.feed, batch, "feed_frames")
        scored_df = service.run().select("log_offset", "model_id")
        assert_same_rows(scored_df, [(frame[0], model_id) for frame in batch])


def test_all_consumers_process_infinite_coordinates(spark, settings):
    service = AllConsumersService(spark, **settings)
    write_stream_file(
        service.log, make_log_rows([INFINITE_LATITUDE_REPLY, make_reply()])
    )
    service.run()
    assert service.account().select("n_archived", "n_online", "n_scored").first() == (
        2,
        2,
        2,
    )


def test_scoring_continues_during_retraining_then_uses_new_model(
    spark, folder, settings, monkeypatch
):
    fit_started = Event()
    resume_fit = Event()
    original_fit = continuous.fit_and_evaluate

    def blocking_fit(counts):
        fit_started.set()
        assert resume_fit.wait(120)
        return original_fit(counts)

    monkeypatch.setattr(continuous, "fit_and_evaluate", blocking_fit)
    documents_path = write_stream_file(
        folder("documents"), list(enumerate(make_typical_replies(60))), "rsvp_documents"
    )
    live_settings = settings | {
        "drain": False,
        "poll_seconds": 0.1,
        "retrain_seconds": 600,
    }
    service = ContinuousService(spark, documents=documents_path, **live_settings)
    scores_table = service.scorer().table

    write_stream_file(service.log, [])
    with running([service]) as jobs:
        wait_until(fit_started.is_set, jobs)
        write_stream_file(service.log, make_log_rows(make_typical_replies(5)))
        wait_until(lambda: scores_table.read().count() == 5, jobs)
        resume_fit.set()
        wait_until(lambda: load_model(spark, service.models).model_id == 6, jobs)
        write_stream_file(
            service.log, make_log_rows(make_typical_replies(5), partition=1)
        )
        wait_until(lambda: scores_table.read().count() == 10, jobs)

    assert_same_rows(
        scores_table.read().select("log_partition", "model_id"), [(0, 5), (1, 6)] * 5
    )
    assert_scores_match_model_id(spark, scores_table.read().collect(), service.models)
    retrained_model = model_from_pipeline(
        PipelineModel.load(f"{service.models}/v000000002")
    )
    assert replace(retrained_model, model_id=6) == load_model(spark, service.models)


def assert_scores_match_model_id(spark, rows: list, models_dir: str) -> None:
    models_by_id = {
        model.model_id: model for model in load_latest_models(spark, models_dir, 99)
    }
    for row in rows:
        model = models_by_id[row.model_id]
        margin = (
            model.intercept
            + model.coef_lat * row.group_lat
            + model.coef_lon * row.group_lon
        )
        assert row.probability == pytest.approx(probability(margin), abs=1e-12)


def test_retraining_includes_newly_archived_records_and_replaces_model(
    spark, folder, settings
):
    initial_documents = list(
        enumerate(make_reply(lat=-30.0, response="no") for _ in range(20))
    )
    documents_path = write_stream_file(
        folder("documents"), initial_documents, "rsvp_documents"
    )
    service = ContinuousService(spark, documents=documents_path, **settings)
    write_stream_file(service.log, make_log_rows([make_reply(lat=30.0)] * 20))
    service.run()
    service.run()
    retrained_model = load_model(spark, service.models)
    assert retrained_model.model_id == 6
    assert retrained_model.coef_lat > 0

    write_stream_file(
        service.log,
        make_log_rows([make_reply(lat=30.0), make_reply(lat=-30.0)], partition=1),
    )
    service.scorer().run()
    prediction_counts_df = (
        service.scorer().table.read().groupBy("model_id", "prediction").count()
    )
    assert_same_rows(prediction_counts_df, [(5, 0.0, 20), (6, 1.0, 1), (6, 0.0, 1)])


def test_continuous_scoring_scores_each_record_once_with_nondecreasing_model_ids(
    spark, data_dir
):
    scores_df = live_scoring.continuous_retrain_and_score(spark, data_dir)
    rows = scores_df.collect()
    query = f"""
        SELECT log_partition, log_offset, probability FROM ({STREAM_SCORES})
        JOIN rsvp_log USING (log_partition, log_offset) ORDER BY logged_at"""
    saved_model_scores = {
        (partition, offset): value
        for partition, offset, value in query_rows(data_dir, query)
    }
    assert_same_rows([row[:2] for row in rows], saved_model_scores)

    [(saved_model_id,)] = query_rows(data_dir, "SELECT max(model_id) FROM saved_models")
    model_id_by_position = {row[:2]: row.model_id for row in rows}
    chronological_model_ids = [
        model_id_by_position[position] for position in saved_model_scores
    ]
    assert chronological_model_ids == sorted(chronological_model_ids)
    assert chronological_model_ids[:1] in ([], [saved_model_id])
    if len({row.response == "no" for row in rows}) == 2:
        assert chronological_model_ids[-1] > saved_model_id
    if rows:
        models_dir = scores_df.inputFiles()[0].partition("/scores/")[0] + "/models"
        assert_scores_match_model_id(spark, rows, models_dir)

"""Test the outputs and rerun behaviour of the repair, export and training jobs."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.checks import assert_same_rows, failing_once
from tests.made_up import (
    LARGEST,
    SMALLEST,
    make_archive_row,
    timestamp_at,
    write_stream_file,
    make_log_rows,
    make_reply,
    make_typical_replies,
)
from turnout.jobs.exports import (
    DocumentsToTableJob,
    ExportModelsJob,
    ExportPointsJob,
    ScoreArchiveJob,
    SplitJob,
)
from turnout.jobs.repair import BackfillJob, CompactJob, RepublishJob
from turnout.jobs.training import FitArchiveJob, PromoteJob, TrainJob
from turnout.model import ResponseModel
from turnout.operators.examples import (
    extract_archive_examples,
    extract_message_examples,
)
from turnout.operators.reconcile import assign_unique_ids
from turnout.schemas import FEATURE_COLUMNS, MESSAGE_SCHEMA
from turnout.session import create_literal_df
from turnout.sources.logs import FileLog
from turnout.sources.models import load_model, load_latest_models, save_model
from turnout.sources.stores import FileStore


@pytest.fixture
def typed_archive(folder) -> str:
    """Write an archive of replies that are mostly positive in the north and negative in the south."""
    rows = [
        make_archive_row(
            i, i % 21 - 10.0, i % 4, "yes" if i % 21 + i % 5 > 12 else "no", rsvp_id=i
        )
        for i in range(200)
    ]
    return write_stream_file(folder("typed"), rows, "rsvp_archive")


@pytest.mark.parametrize("additions", ["additions", "log"])
def test_republish_is_idempotent(spark, folder, additions):
    frames = [
        (i, 1, timestamp_at(i), text)
        for i, text in enumerate(["arrived", "lost", "lost", ""])
    ]
    job = RepublishJob(
        spark,
        feed=write_stream_file(folder("feed"), frames, "feed_frames"),
        log=write_stream_file(
            folder("log"), make_log_rows(["arrived", None], partition=3)
        ),
        additions=folder(additions),
    )
    job.run()
    job.run()
    republished_df = FileLog(spark, job.additions).read().filter("log_partition != 3")
    expected = [(4, 1, b"lost"), (4, 2, b"lost"), (4, 3, b"")]
    assert_same_rows(
        republished_df.select("log_partition", "log_offset", "msg_value"), expected
    )


@pytest.mark.parametrize(
    ("additions", "stored_id"), [("additions", -1), ("store", SMALLEST)]
)
def test_backfill_assigns_unique_ids_and_is_idempotent(
    spark, folder, additions, stored_id
):
    stored_reply, missing_reply, other_missing_reply, unread_reply = (
        make_reply(rsvp_id=i) for i in range(4)
    )
    job = BackfillJob(
        spark,
        log=write_stream_file(
            folder("log"),
            make_log_rows(
                [
                    stored_reply,
                    missing_reply,
                    missing_reply,
                    "ping",
                    other_missing_reply,
                    unread_reply,
                ]
            ),
        ),
        commits=write_stream_file(
            folder("commits"),
            [(1, "archiver", 0, 5, timestamp_at(1), None)],
            "offset_commits",
        ),
        documents=write_stream_file(
            folder("store"), [(stored_id, stored_reply)], "rsvp_documents"
        ),
        additions=folder(additions),
    )
    job.run()
    job.run()
    paths = {job.documents, job.additions}
    documents = [
        row for path in paths for row in FileStore(spark, path).read().collect()
    ]
    assert sorted(row.body for row in documents) == sorted(
        [stored_reply, missing_reply, other_missing_reply]
    )
    assert len(dict(documents)) == 3
    assert dict(documents)[stored_id] == stored_reply


def test_assign_unique_ids_retries_on_collision(spark):
    new_df = spark.range(3).selectExpr(
        "id AS doc_id", "0L AS log_partition", "id AS log_offset"
    )
    boundary_ids_df = create_literal_df(
        spark, [(SMALLEST,), (LARGEST,), (LARGEST,)], "doc_id bigint"
    )
    first_assignment_df = assign_unique_ids(new_df, boundary_ids_df)
    existing_ids_df = boundary_ids_df.union(
        first_assignment_df.filter("log_offset > 0").select("doc_id")
    )
    ids = {row.doc_id for row in assign_unique_ids(new_df, existing_ids_df).collect()}
    assert len(ids - {row.doc_id for row in existing_ids_df.collect()}) == 3


def test_failed_compaction_keeps_previous_version_active(spark, folder):
    job = CompactJob(spark, documents=folder("store"), compacted=folder("compacted"))
    write_stream_file(job.documents, [(2, "a"), (1, "a")], "rsvp_documents")
    job.run()
    write_stream_file(job.documents, [(3, "A")], "rsvp_documents")
    with failing_once("/compacted/"), pytest.raises(OSError):
        job.run()
    assert FileStore(spark, job.compacted).read().collect() == [(1, "a")]

    assert_same_rows(job.run(), [(1, "a", 2), (3, "A", 1)])
    assert_same_rows(
        replace(job, documents=job.compacted).run(), [(1, "a", 1), (3, "A", 1)]
    )


def test_typed_table_has_full_schema_and_is_partitioned_by_day(spark, folder):
    documents = [(1, make_reply()), (2, make_reply(m_time=0)), (3, "not json")]
    store_path = write_stream_file(folder("store"), documents, "rsvp_documents")
    job = DocumentsToTableJob(spark, documents=store_path, table=folder("table"))
    job.run()
    table_df = job.run()
    assert table_df.count() == 3
    assert table_df.drop("doc_id", "reply_day").schema == MESSAGE_SCHEMA
    partition_values = {
        path.name.partition("=")[2]
        for path in Path(job.table).glob("v000000002/reply_day=*")
    }
    assert partition_values == {
        "2024-03-04",
        "1970-01-01",
        "__HIVE_DEFAULT_PARTITION__",
    }


def test_typed_table_is_readable_as_plain_parquet_and_usable_for_training(
    spark, folder
):
    store_path = write_stream_file(
        folder("store"), list(enumerate(make_typical_replies(80))), "rsvp_documents"
    )
    job = DocumentsToTableJob(spark, documents=store_path, table=folder("table"))
    job.run()
    job.run()
    assert spark.read.parquet(job.table).count() == 80
    assert spark.read.parquet(job.table, recursiveFileLookup=True).count() == 80

    fit_job = FitArchiveJob(spark, typed_archive=job.table, model=folder("model"))
    document_examples_df = extract_message_examples(
        FileStore(spark, store_path).read(), F.col("body")
    )
    expected = document_examples_df.select(
        "doc_id", *FEATURE_COLUMNS, "label"
    ).collect()
    actual_df = extract_archive_examples(fit_job.archive()).select(
        "archive_id", *FEATURE_COLUMNS, "label"
    )
    assert_same_rows(actual_df, expected)
    assert fit_job.run().first().n_examples == 80
    with pytest.raises(ValueError, match="no table of typed replies"):
        replace(fit_job, typed_archive=store_path, overwrite=True).run()


def test_exports_labelled_points_as_plain_text(spark, folder):
    log_path = write_stream_file(
        folder("log"),
        make_log_rows([make_reply(1.5, -2), "ping", make_reply(1e-7, 0.1, None)]),
    )
    ExportPointsJob(spark, log=log_path, lines=folder("lines")).run()
    text = "".join(file.read_text() for file in Path(folder("lines")).glob("*/part-*"))
    assert text == "(1.0,[1.5,-2.0])\n(0.0,[1.0E-7,0.1])\n"


def test_random_split_is_deterministic_per_seed(spark, folder, typed_archive):
    job = SplitJob(
        spark, typed_archive=typed_archive, sets=folder("sets"), method="random"
    )
    first_split, same_seed_split, other_seed_split = (
        sorted(replace(job, seed=seed).run().collect()) for seed in (0, 0, 1)
    )
    assert first_split == same_seed_split != other_seed_split
    assert len(first_split) == len(other_seed_split) == 200


def test_rescoring_archive_overwrites_scores(spark, folder, typed_archive):
    paths = {name: folder(name) for name in ("model", "scores")}
    job = ScoreArchiveJob(spark, typed_archive=typed_archive, **paths)
    for intercept in (1.0, 2.0):
        save_model(spark, ResponseModel(0.0, 0.0, intercept), job.model, overwrite=True)
        assert job.run().groupBy("margin").count().collect() == [(intercept, 200)]


def test_reexporting_models_requires_overwrite(spark, folder):
    registry_path = write_stream_file(
        folder("registry"), [(4, timestamp_at(0), 0.1, 0.2, 0.3, 0.4)], "saved_models"
    )
    job = ExportModelsJob(spark, registry=registry_path, models=folder("models"))
    job.run()
    with pytest.raises(FileExistsError):
        job.run()
    replace(job, overwrite=True).run()
    assert load_model(spark, folder("models/model-4")) == ResponseModel(
        0.1, 0.2, 0.3, 0.4, 4
    )


def test_trained_model_predictions_and_auc_match_spark_ml(
    spark, folder, caplog, capsys
):
    caplog.set_level(logging.INFO, "turnout")
    texts = [*make_typical_replies(200), make_reply(lat="10.0", tags=[{"id": 1}])]
    store_path = write_stream_file(
        folder("store"), list(enumerate(texts)), "rsvp_documents"
    )
    job = TrainJob(spark, documents=store_path, model=folder("model"))
    result_df = job.run()

    pipeline = PipelineModel.load(f"{job.model}/v000000001")
    predictions_df = pipeline.transform(
        result_df.select("doc_id", *FEATURE_COLUMNS, "label", "is_train")
    )
    spark_ml_predictions = [
        (r.doc_id, r.probability[1], r.prediction) for r in predictions_df.collect()
    ]
    assert_same_rows(
        result_df.select("doc_id", "probability", "prediction"), spark_ml_predictions
    )
    spark_ml_auc = BinaryClassificationEvaluator(numBins=0).evaluate(
        predictions_df.filter("NOT is_train")
    )
    assert result_df.first().auc == pytest.approx(spark_ml_auc, abs=1e-12)
    loaded_model = load_model(spark, f"{job.model}/v000000001")
    assert load_model(spark, job.model) == replace(loaded_model, model_id=1)

    assert "tags: array" in caplog.text
    assert (["tags", None, "id"], "integer", 1) in job.fields.read().collect()
    assert "metric: areaUnderROC, larger is better: True, value: 0." in caplog.text
    table_rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(table_rows) == (1 + 10) + (1 + 20) + (1 + 20)
    with pytest.raises(FileExistsError):
        job.run()


def test_production_model_is_saved_with_threshold(spark, folder, typed_archive):
    [row] = (
        FitArchiveJob(spark, typed_archive=typed_archive, model=folder("model"))
        .run()
        .collect()
    )
    expected = ResponseModel(row.coef_lat, row.coef_lon, row.intercept, 0.1, model_id=1)
    assert load_model(spark, folder("model")) == expected


def test_promotion_registers_better_model_once_and_keeps_previous_models(
    spark, folder, typed_archive
):
    registry_path = write_stream_file(
        folder("registry"), [(4, timestamp_at(0), -1.0, 0.0, 0.0, 0.5)], "saved_models"
    )
    job = PromoteJob(
        spark,
        typed_archive=typed_archive,
        registry=registry_path,
        working_registry=folder("working"),
    )
    first_run = job.run().first()
    second_run = job.run().first()
    assert (first_run.promoted, first_run.serving_model_id) == (True, 5)
    assert (second_run.promoted, second_run.serving_model_id) == (False, 5)
    promoted_model = ResponseModel(
        first_run.coef_lat, first_run.coef_lon, first_run.intercept, 0.1, model_id=5
    )
    [previous_model] = load_latest_models(spark, registry_path, 9)
    assert load_latest_models(spark, job.working_registry, 9) == [
        promoted_model,
        previous_model,
    ]

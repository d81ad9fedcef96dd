"""Plans that score the log as a stream, standalone or alongside other jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.quality import compare_by_label_rule
from turnout.plans.runs import RunContext
from turnout.schemas import FEATURE_COLUMNS, PARAMETER_COLUMNS, POSITION_COLUMNS
from turnout.sources.models import load_latest_models, save_model
from turnout.streaming.continuous import ContinuousService
from turnout.streaming.scoring import ScoringJob, ShadowScoringJob, read_scores
from turnout.streaming.services import AllConsumersService, FeedToScoresService
from turnout.streaming.tables import CityScoresJob, ScoreMonitorJob

_SWAP_AFTER_SECONDS = 30
_RETRAIN_AFTER_SECONDS = (20, 40)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete log message with the current model and return the JSON output."""
    return _run_scoring_job(spark, data_dir, as_declared=False)


def score_stream_as_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log using the originally declared schema, which drops most messages."""
    return _run_scoring_job(spark, data_dir, as_declared=True)


def evaluate_stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stream's output scores against the actual responses under both label rules."""
    return compare_by_label_rule(score_stream(spark, data_dir))


def score_stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rollout: score 30 seconds with the previous model, then restart with the latest.

    Returns the combined output, in which each record is scored once and tagged with its model ID.
    """
    run = RunContext(spark, data_dir, "model-swap")
    job = ScoringJob(
        spark, model=run.folder("model"), scores=run.folder("scores"), **run.whole_log()
    )
    latest_models = load_latest_models(spark, run.table("saved_models"), 2)
    for model, until_micros in zip(
        (latest_models[-1], latest_models[0]), run.pauses(_SWAP_AFTER_SECONDS)
    ):
        save_model(spark, model, job.model, overwrite=True)
        replace(job, until_micros=until_micros).run()
    return read_scores(spark, job.scores).select(
        *POSITION_COLUMNS, "model_id", "probability", "prediction"
    )


def shadow_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records where the current and previous models' predictions differ."""
    run = RunContext(spark, data_dir, "shadow")
    job = ShadowScoringJob(
        spark,
        models=run.table("saved_models"),
        disagreements=run.folder("disagreements"),
        **run.whole_log(),
    )
    job.run()
    return job.read()


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input and scored records, and positive and correct predictions, per 3-second window."""
    run = RunContext(spark, data_dir, "monitor")
    job = ScoreMonitorJob(
        spark,
        model=run.table("saved_models"),
        table=run.folder("table"),
        **run.whole_log(),
    )
    job.run()
    return job.read()


def stream_city_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted, actual and expected positive RSVP counts by city."""
    run = RunContext(spark, data_dir, "city-scores")
    job = CityScoresJob(
        spark,
        model=run.table("saved_models"),
        table=run.folder("table"),
        **run.whole_log(),
    )
    job.run()
    return job.read()


def feed_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return each feed frame's score with the fitted parameters."""
    run = RunContext(spark, data_dir, "feed-to-scores")
    service = FeedToScoresService(
        spark,
        feed=run.table("feed_frames"),
        output=run.folder("output"),
        progress=run.folder("progress"),
        batch_limit=run.batch_limit,
    )
    # The publisher uses frame IDs as offsets.
    frame_id = F.col("log_offset").alias("frame_id")
    return service.run().select(
        frame_id,
        *FEATURE_COLUMNS,
        "response",
        *PARAMETER_COLUMNS,
        "probability",
        "prediction",
    )


def shared_log_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, score and train on the same log concurrently, and count each job's output rows."""
    run = RunContext(spark, data_dir, "all-consumers")
    service = AllConsumersService(
        spark,
        model=run.table("saved_models"),
        output=run.folder("output"),
        **run.whole_log(),
    )
    service.run()
    return service.account()


def continuous_retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and score the log in 20-second intervals, retraining the model during each one.

    Returns one row per scored record, with the ID of the model deployed at the time. Each training
    run uses the stored documents and all records archived so far.
    """
    run = RunContext(spark, data_dir, "continuous")
    service = ContinuousService(
        spark,
        model=run.table("saved_models"),
        documents=run.table("rsvp_documents"),
        output=run.folder("output"),
        **run.whole_log(),
    )
    for until_micros in run.pauses(*_RETRAIN_AFTER_SECONDS):
        replace(service, until_micros=until_micros).run()
    scores = service.scorer().table.read()
    return scores.select(
        *POSITION_COLUMNS,
        "model_id",
        *FEATURE_COLUMNS,
        "response",
        "probability",
        "prediction",
    )


def _run_scoring_job(
    spark: SparkSession, data_dir: str, as_declared: bool
) -> DataFrame:
    run = RunContext(spark, data_dir, "score")
    job = ScoringJob(
        spark,
        model=run.table("saved_models"),
        scores=run.folder("scores"),
        as_declared=as_declared,
        **run.whole_log(),
    )
    job.run()
    return read_scores(spark, job.scores).select(
        *POSITION_COLUMNS,
        "group_city",
        *FEATURE_COLUMNS,
        "response",
        "margin",
        "probability",
        "prediction",
    )

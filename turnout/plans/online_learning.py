"""Plans that train online on the log in 5-second batches and inspect the labelled points."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.jobs.exports import ExportPointsJob
from turnout.plans.runs import RunContext
from turnout.schemas import POSITION_COLUMNS
from turnout.streaming.online import OnlineLearningJob
from turnout.streaming.preview import PreviewJob

_RESTART_AFTER_SECONDS = 30
# The model is already fitted on unscaled degrees, so use a small step size and no early stopping.
_WARM_START_RULE = {"step_size": 0.0001, "tolerance": 0.0}


def online_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each batch before scoring it, and return the weights after every step.

    True and false positive counts are computed from the written predictions.
    """
    job = _learner(spark, RunContext(spark, data_dir, "online"))
    job.run()
    positive_counts = (
        job.read_predictions()
        .groupBy("batch_ms")
        .agg(
            F.expr("count_if(prediction = 1 AND label = 1) AS true_pos"),
            F.expr("count_if(prediction = 1 AND label = 0) AS false_pos"),
        )
    )
    steps = job.steps.read().select(
        "batch_ms", "step", "w_lat", "w_lon", "n_points", "n_yes"
    )
    return steps.join(positive_counts, "batch_ms")


def online_predict_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch before training on it, to measure the error on unseen data."""
    job = _learner(
        spark, RunContext(spark, data_dir, "online-predict-first"), predict_first=True
    )
    job.run()
    running_error = (F.col("total_wrong") / F.col("total_points")).alias(
        "running_error"
    )
    return job.steps.read().select(
        "batch_ms", "step", "w_lat", "w_lon", "n_points", "n_wrong", running_error
    )


def online_scaled_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on scaled coordinates, restarting the job after 30 seconds of log time.

    Returns the weights after each batch, which match those of an uninterrupted run.
    """
    run = RunContext(spark, data_dir, "online-restart")
    job = _learner(spark, run, scaled=True)
    for until_micros in run.pauses(_RESTART_AFTER_SECONDS):
        replace(job, until_micros=until_micros).run()
    return _read_final_steps(job).select(
        "batch_ms", "n_points", "n_steps", "w_lat", "w_lon"
    )


def online_record_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on scaled coordinates and return the label and prediction written for each record."""
    job = _learner(
        spark,
        RunContext(spark, data_dir, "online-records"),
        scaled=True,
        positions=True,
    )
    job.run()
    return job.read_predictions().select(
        *POSITION_COLUMNS, "batch_ms", "label", "prediction"
    )


def online_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the current model and compare per-batch loss with the frozen baseline."""
    run = RunContext(spark, data_dir, "online-warm-start")
    job = _learner(
        spark, run, start_model=run.table("saved_models"), **_WARM_START_RULE
    )
    job.run()
    return _read_final_steps(job).select(
        "batch_ms", "n_points", "w_lat", "w_lon", "adapted_loss", "frozen_loss"
    )


def preview_stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the first ten labelled points of each batch."""
    run = RunContext(spark, data_dir, "preview")
    job = PreviewJob(spark, table=run.folder("table"), **run.whole_log())
    job.run()
    return job.read()


def labeled_point_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log's labelled points as text and return each line with its parsed values."""
    run = RunContext(spark, data_dir, "export-points")
    job = ExportPointsJob(
        spark, log=run.table("rsvp_log"), lines=run.folder("lines"), positions=True
    )
    return job.run()


def _learner(spark: SparkSession, run: RunContext, **settings) -> OnlineLearningJob:
    return OnlineLearningJob(
        spark,
        predictions=run.folder("predictions"),
        weights=run.folder("weights"),
        quarantine=run.folder("quarantine"),
        **run.whole_log(),
        **settings,
    )


def _read_final_steps(job: OnlineLearningJob) -> DataFrame:
    return job.steps.read().filter(F.col("step") == F.col("n_steps"))

"""Model training and model selection plans."""

from pyspark.sql import DataFrame, SparkSession

from turnout.jobs.training import FitArchiveJob, FitPerCountryJob, PromoteJob, TrainJob
from turnout.operators import validation
from turnout.operators.examples import extract_archive_examples
from turnout.plans.runs import RunContext
from turnout.sources.dataset import read_table


def train_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a model from the document store; return every scored example."""
    ctx = RunContext(spark, data_dir, "train")
    return TrainJob(
        spark, documents=ctx.table("rsvp_documents"), model=ctx.folder("model")
    ).run()


def fit_full_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the production model on the full typed archive; return its parameters."""
    ctx = RunContext(spark, data_dir, "fit")
    job = FitArchiveJob(
        spark, typed_archive=ctx.table("rsvp_archive"), model=ctx.folder("model")
    )
    return job.run()


def fit_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per country, since a single global linear model underfits."""
    ctx = RunContext(spark, data_dir, "fit-per-country")
    job = FitPerCountryJob(
        spark, typed_archive=ctx.table("rsvp_archive"), models=ctx.folder("models")
    )
    return job.run()


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, compare with the current model on a holdout set, and register the better one."""
    ctx = RunContext(spark, data_dir, "promote")
    job = PromoteJob(
        spark,
        typed_archive=ctx.table("rsvp_archive"),
        registry=ctx.table("saved_models"),
        working_registry=ctx.folder("registry"),
    )
    return job.run()


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one of three regularization strengths by three-fold cross-validation."""
    return validation.cross_validate(
        extract_archive_examples(read_table(spark, data_dir, "rsvp_archive"))
    )


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining every Monday, evaluating each model on the following week."""
    return validation.backtest_weekly(
        extract_archive_examples(read_table(spark, data_dir, "rsvp_archive"))
    )

"""Services that orchestrate multiple jobs from a single entry point.

Each job has its own subfolder under ``output`` and ``progress``, so it can also be restarted
independently.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.jobs.training import TrainJob
from turnout.operators.scoring import with_model
from turnout.session import create_literal_df
from turnout.settings import Job, output, setting
from turnout.sources.files import Location
from turnout.sources.logs import open_log
from turnout.sources.models import load_model
from turnout.sources.stores import FileStore
from turnout.streaming.archive import ArchiveJob
from turnout.streaming.base import LogSettings, StreamJob
from turnout.streaming.online import OnlineLearningJob
from turnout.streaming.publish import PublishJob
from turnout.streaming.scoring import SCORES_SCHEMA, ScoringJob, read_scores


@contextmanager
def running(
    jobs: Sequence[StreamJob], stop: Event | None = None
) -> Iterator[set[Future]]:
    """Run jobs concurrently until ``stop`` is set. Exiting the context also sets it.

    Yields one future per job, which completes with that job's result or exception.
    """
    stop = stop or Event()
    with ThreadPoolExecutor(len(jobs)) as pool:
        try:
            yield {pool.submit(job.run, stop) for job in jobs}
        finally:
            stop.set()


@dataclass
class Service(Job):
    """A job that runs other jobs."""

    output: str = output("folder with one sub-folder for each output")
    progress: str = setting("folder with one sub-folder for each job's progress")


@dataclass
class LogService(LogSettings, Service):
    """A service whose jobs all consume the same log."""

    poll_seconds: float | None = setting(
        "time between looks for input, if not each job's", None
    )
    drain: bool = setting("process what has arrived so far, then stop", False)

    def consumer_settings(self, job_name: str) -> dict:
        return {
            "log": self.log,
            "start_at": self.start_at,
            "batch_limit": self.batch_limit,
            "until_micros": self.until_micros,
            "poll_seconds": self.poll_seconds,
            "drain": self.drain,
            "progress": f"{self.progress}/{job_name}",
        }

    def archiver(self) -> ArchiveJob:
        return ArchiveJob(
            self.spark,
            archive=f"{self.output}/archive",
            quarantine=f"{self.output}/archive_quarantine",
            **self.consumer_settings("archiver"),
        )


@dataclass
class AllConsumersService(LogService):
    """Run the archive, scoring and online learning jobs concurrently on the same log."""

    model: str = setting(
        "a model folder, a Spark ML pipeline folder or a Parquet registry"
    )

    def scorer(self) -> ScoringJob:
        return ScoringJob(
            self.spark,
            model=self.model,
            scores=f"{self.output}/scores",
            **self.consumer_settings("scorer"),
        )

    def learner(self) -> OnlineLearningJob:
        return OnlineLearningJob(
            self.spark,
            predictions=f"{self.output}/online_predictions",
            weights=f"{self.output}/online_weights",
            quarantine=f"{self.output}/online_quarantine",
            positions=True,
            **self.consumer_settings("learner"),
        )

    def run(self, stop: Event | None = None) -> None:
        """Run until all jobs finish. If one fails, stop the others and re-raise its exception."""
        with running([self.learner(), self.archiver(), self.scorer()], stop) as futures:
            for future in wait(futures, return_when=FIRST_EXCEPTION).done:
                future.result()

    def account(self) -> DataFrame:
        """Return the input record count and each job's output counts per log partition."""
        scores_df = read_scores(self.spark, self.scorer().scores)
        dfs_by_metric = {
            "n_records": open_log(self.spark, self.log).read(),
            "n_archived": FileStore(
                self.spark, self.archiver().archive
            ).archived.read(),
            "n_scored": scores_df,
            "n_scored_yes": scores_df.filter(F.col("prediction") == 1),
            "n_online": self.learner().read_predictions(),
        }
        tagged_dfs = (
            df.select("log_partition", F.lit(metric).alias("counts_as"))
            for metric, df in dfs_by_metric.items()
        )
        counts = (
            F.count_if(F.col("counts_as") == metric).alias(metric)
            for metric in dfs_by_metric
        )
        return (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy("log_partition")
            .agg(*counts)
        )


@dataclass
class FeedToScoresService(Service):
    """Publish a feed, archive it, train and save a model, and score the log with that model."""

    feed: str = setting("Parquet file or folder of the collector's frames")
    batch_limit: int | None = setting("most bytes of files per batch", None)
    seed: int = setting("chooses the random split", 0)
    overwrite: bool = setting("replace the model of an earlier run", False)

    def run(self) -> DataFrame:
        """Run the pipeline and return the current model's scores along with its parameters.

        Each job processes all available upstream output. Unless both label classes are present,
        no model is trained and nothing is scored.
        """
        log, archive, quarantine, model, scores = (
            f"{self.output}/{name}"
            for name in ("log", "archive", "quarantine", "model", "scores")
        )
        for folder in (log, archive):
            Location(self.spark, folder).make_folder()

        def stream_settings(job_name: str) -> dict:
            progress = f"{self.progress}/{job_name}"
            return {
                "progress": progress,
                "drain": True,
                "batch_limit": self.batch_limit,
            }

        log_settings = {"log": log, "start_at": "earliest"}
        PublishJob(
            self.spark, feed=self.feed, log=log, **stream_settings("publisher")
        ).run()
        ArchiveJob(
            self.spark,
            archive=archive,
            quarantine=quarantine,
            **log_settings,
            **stream_settings("archiver"),
        ).run()
        TrainJob(
            self.spark,
            documents=archive,
            model=model,
            seed=self.seed,
            overwrite=self.overwrite,
            infer_schema=False,
            preview=False,
        ).run()
        if not Location(self.spark, model).exists():
            return with_model(create_literal_df(self.spark, [], SCORES_SCHEMA), None)
        ScoringJob(
            self.spark,
            model=model,
            scores=scores,
            **log_settings,
            **stream_settings("scorer"),
        ).run()
        current_model = load_model(self.spark, model)
        scores_df = read_scores(self.spark, scores).filter(
            F.col("model_id") == current_model.model_id
        )
        return with_model(scores_df, current_model)

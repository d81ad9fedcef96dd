"""Archive and score the live log while retraining the model on the growing archive.

The trainer and the scorer share only a model directory. Saving a model publishes a new version
there, and the scorer looks up the current version for every batch, so neither blocks the other.

Retraining does not rescan the archive. The trainer maintains label counts per location, which are
sufficient to fit the model, and updates them with the documents archived since the last fit.
"""

import logging
from concurrent.futures import FIRST_EXCEPTION, wait
from dataclasses import dataclass, replace
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout.functions.splits import is_train_by_random_split
from turnout.jobs.training import fit_and_evaluate
from turnout.operators.examples import (
    count_labels_by_location,
    extract_message_examples,
    sum_label_counts,
)
from turnout.schemas import DOCUMENTS_SCHEMA, FEATURE_COLUMNS
from turnout.session import materialize
from turnout.settings import output, setting
from turnout.sources.files import Location, VersionedDirectory, stream_parquet
from turnout.sources.models import load_model, save_model
from turnout.sources.outputs import MergeTable
from turnout.sources.stores import open_store
from turnout.streaming.base import StreamJob, foreach_batch_with_commit_id
from turnout.streaming.scoring import RefreshingScoringJob
from turnout.streaming.services import LogService, running

logger = logging.getLogger(__name__)

_COUNTS_SCHEMA = (
    "is_train boolean, group_lat double, group_lon double, n_pos bigint, n_neg bigint"
)


@dataclass
class _CountExamplesJob(StreamJob):
    """Incrementally count the archive's labels by location and train/test split."""

    archive: str = setting("the archive's folder")
    documents: str | None = setting("a document store that is counted first")
    counts: str = output("folder of the table")
    seed: int = setting("chooses the random split")

    @property
    def table(self) -> MergeTable:
        def aggregate_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy("is_train", *FEATURE_COLUMNS).agg(*sum_label_counts())

        return MergeTable(self.spark, self.counts, _COUNTS_SCHEMA, aggregate_counts)

    def writer(self) -> DataStreamWriter:
        if self.documents is not None and not self.table.exists():
            store = open_store(self.spark, self.documents)
            self._count(store.for_parsing(store.read()), "documents")
        return foreach_batch_with_commit_id(
            stream_parquet(self.spark, self.archive, DOCUMENTS_SCHEMA), self._count
        )

    def _count(self, documents: DataFrame, commit_id: str) -> None:
        is_train = is_train_by_random_split(F.col("doc_id"), self.seed).alias(
            "is_train"
        )
        examples = extract_message_examples(documents, F.col("body"))
        self.table.merge(count_labels_by_location(examples, is_train), commit_id)


@dataclass
class ContinuousService(LogService):
    """Archive and score the log, retrain from the archive, and hot-swap each new model."""

    model: str = setting("the model to score with until the first fit ends")
    documents: str | None = setting("an older document store to train on as well", None)
    retrain_seconds: float = setting("pause between fits", 60.0)
    seed: int = setting("chooses the random split", 0)

    @property
    def models(self) -> str:
        """The directory containing every published model version."""
        return f"{self.output}/models"

    def scorer(self) -> RefreshingScoringJob:
        return RefreshingScoringJob(
            self.spark,
            model=self.models,
            scores=f"{self.output}/scores",
            **self.consumer_settings("scorer"),
        )

    def run(self, stop: Event | None = None) -> None:
        """Run the archiver and scorer, retraining at startup and then periodically.

        A run that drains the entire log retrains once more before exiting.
        """
        stop = stop or Event()
        if VersionedDirectory(self.spark, self.models).current() is None:
            save_model(self.spark, load_model(self.spark, self.model), self.models)
        Location(self.spark, self.archiver().archive).make_folder()
        with running([self.archiver(), self.scorer()], stop) as pending:
            while pending:
                self.retrain()
                done, pending = wait(pending, self.retrain_seconds, FIRST_EXCEPTION)
                for future in done:
                    future.result()
            if self.until_micros is None and not stop.is_set():
                self.retrain()

    def retrain(self) -> None:
        """Fit and publish a model if there are new examples."""
        count_job = _CountExamplesJob(
            self.spark,
            archive=self.archiver().archive,
            documents=self.documents,
            counts=f"{self.output}/example_counts",
            seed=self.seed,
            progress=f"{self.progress}/trainer",
            drain=True,
        )
        has_new_documents = self.documents is not None and not count_job.table.exists()
        query = count_job.start()
        count_job.wait(query)
        if not (
            has_new_documents
            or any(batch.numInputRows for batch in query.recentProgress)
        ):
            return
        fit, _ = fit_and_evaluate(materialize(count_job.table.read()))
        if fit.model is not None:
            model_id = load_model(self.spark, self.models).model_id + 1
            model = replace(fit.model, model_id=model_id)
            save_model(
                self.spark, model, self.models, overwrite=True, pipeline=fit.pipeline
            )
            logger.info("now serving %s, fitted to %d examples", model, fit.n_examples)

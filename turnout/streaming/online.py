"""Online learning from the message log, one batch at a time.

A *batch* here is the set of points logged within one interval, independent of Spark's trigger
boundaries. The job alternates between two phases:

1. Stream all available log records, in micro-batches of any size, into a narrow staging table
   partitioned by batch.
2. Close the complete batches: all of them when draining, otherwise those whose interval has
   elapsed, whether or not more records follow. Then train on them in order.

The weights are therefore independent of file layout, batch limits, stops and restarts. A late point
whose batch is already closed goes into the next open batch. A closed batch's input is immutable,
and its weights, predictions and offsets are written in that order, each exactly once.
"""

import itertools
import math
import time
from collections import defaultdict
from dataclasses import asdict, dataclass, field, replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout.functions.labels import format_prediction, parse_prediction
from turnout.functions.times import window_start_ms
from turnout.operators import descent, lines
from turnout.operators.descent import (
    STEPS_SCHEMA,
    Learner,
    GradientStep,
    GradientDescent,
    Weights,
)
from turnout.operators.messages import with_labelled_point
from turnout.operators.previews import BATCH_POINT_COLUMNS, BATCH_POINTS_SCHEMA
from turnout.schemas import DEGREE_LIMITS
from turnout.session import cached, create_literal_df
from turnout.settings import output, setting
from turnout.sources.files import Location, VersionedDirectory
from turnout.sources.models import load_model
from turnout.sources.outputs import AppendTable
from turnout.streaming.bad_records import BadRecordHandlingJob
from turnout.streaming.base import foreach_batch_with_commit_id
from turnout.streaming.preview import print_previews
from turnout.streaming.progress import OffsetLog

# Batches that are ready at the same time are written in one commit, up to this limit.
_BATCHES_PER_COMMIT = 100
_STAGED_BYTES_PER_TASK = 8 * 2**20
_STAGED_RECORDS_SCHEMA = f"{BATCH_POINTS_SCHEMA}, logged_at timestamp, is_point boolean"


@dataclass
class OnlineLearningJob(BadRecordHandlingJob):
    """Train a model batch by batch, and write each batch's labels and predictions."""

    predictions: str = output(
        "folder for the (label,prediction) lines, one sub-folder per batch"
    )
    weights: str = output("folder for the table of weights after each step")
    positions: bool = setting(
        "put partition and offset before each line, with tabs", False
    )
    predict_first: bool = setting(
        "predict each batch before training on it, not after", False
    )
    scaled: bool = setting(
        "scale coordinates to -1..1, where the steps do not overshoot", False
    )
    start_model: str | None = setting(
        "saved model to start from instead of zero weights", None
    )
    step_size: float = setting(
        "size of a batch's first step", GradientDescent.step_size
    )
    max_steps: int = setting("most steps per batch", GradientDescent.max_steps)
    tolerance: float = setting(
        "relative move that ends a batch early", GradientDescent.tolerance
    )
    grace_seconds: float = setting(
        "how long after its interval a live batch stays open", 0.5
    )
    leave_open: bool = setting(
        "after draining, wait for the rest of the newest batch", False
    )
    min_tasks: int = setting("fewest tasks per step; a large batch gets more", 2)

    def run(self, stop: Event | None = None) -> None:
        stop = stop or Event()
        training_spark = descent.create_short_job_session(self.spark)
        self._check_progress_is_apart()
        _CheckpointedTrainer(self).train_closed_batches(training_spark, stop)
        while not stop.is_set():
            polled_at = time.time()
            BadRecordHandlingJob.run(replace(self, drain=True), stop)
            if stop.is_set():
                return
            trainer = _CheckpointedTrainer(self)
            trainer.close(self._complete(trainer.open_batches(), polled_at))
            trainer.train_closed_batches(training_spark, stop)
            if self.drain:
                return
            stop.wait(self._next_look(polled_at) - time.time())

    def writer(self) -> DataStreamWriter:
        """Build the query that stages records. Training happens separately, in ``run``."""
        trainer = _CheckpointedTrainer(self)

        def stage_batch(batch_df: DataFrame, commit_id: str) -> None:
            with cached(batch_df):
                self.usable(batch_df, commit_id)
                trainer.stage(batch_df, commit_id)

        return foreach_batch_with_commit_id(self._checked_points(), stage_batch)

    @property
    def steps(self) -> AppendTable:
        return AppendTable(self.spark, self.weights, STEPS_SCHEMA)

    @property
    def prediction_lines(self) -> AppendTable:
        schema = "value string, batch_ms bigint"
        return AppendTable(self.spark, self.predictions, schema, "text", ["batch_ms"])

    def read_predictions(self) -> DataFrame:
        """Parse the output lines into ``label`` and ``prediction``, with batch and log position."""
        lines_df = lines.decode_lines(self.prediction_lines.read(), self.positions)
        parsed_df = lines_df.withColumn("value", parse_prediction(F.col("value")))
        return parsed_df.select("*", "value.*").drop("value")

    def start_weights(self) -> Weights:
        if self.start_model is None:
            return Weights()
        model = load_model(self.spark, self.start_model)
        lat_scale, lon_scale = self._units.values()
        return Weights(
            model.coef_lat * lat_scale, model.coef_lon * lon_scale, model.intercept
        )

    @property
    def _units(self) -> dict[str, int]:
        return {
            name: limit if self.scaled else 1 for name, limit in DEGREE_LIMITS.items()
        }

    def _complete(self, batch_starts: list[int], polled_at: float) -> list[int]:
        """Return the open batches that can be closed after reading the log as of ``polled_at``."""
        if self.until_micros is not None:
            cutoff_ms = self.until_micros // 1000
        elif self.drain:
            return batch_starts[:-1] if self.leave_open else batch_starts
        else:
            cutoff_ms = (polled_at - self.grace_seconds) * 1000
        return [
            start for start in batch_starts if start + self.interval_ms <= cutoff_ms
        ]

    def _next_look(self, polled_at: float) -> float:
        if self.poll_seconds is not None:
            return polled_at + self.poll_seconds
        n_complete = (polled_at - self.grace_seconds) // self.interval_seconds
        return (n_complete + 1) * self.interval_seconds + self.grace_seconds

    def _checked_points(self) -> DataFrame:
        return with_labelled_point(self.records().drop("msg_key")).withColumns(
            {
                "is_point": F.col("reason").isNull(),
                "msg_value": F.when(F.col("reason").isNotNull(), F.col("msg_value")),
                "batch_ms": window_start_ms(F.col("logged_at"), self.interval_ms),
                **{name: F.col(name) / scale for name, scale in self._units.items()},
            }
        )


@dataclass
class _TrainingState:
    """Checkpointed training state.

    ``staged`` maps the commit ID of each micro-batch with pending records to its last ``batch_ms``.
    """

    start_weights: Weights
    weights: Weights
    total_points: int = 0
    total_wrong: int = 0
    first_untrained_ms: int = -(2**63)
    first_open_ms: int = -(2**63)
    staged: dict[str, int] = field(default_factory=dict)


class _CheckpointedTrainer:
    """Trainer that persists the learner state and pending records in the progress directory."""

    def __init__(self, job: OnlineLearningJob):
        self._job = job
        self._staged_path = f"{job.progress}/staged"
        self._staged = AppendTable(
            job.spark,
            self._staged_path,
            _STAGED_RECORDS_SCHEMA,
            partition_by=["batch_ms"],
        )
        self._states = VersionedDirectory(job.spark, f"{job.progress}/learner")
        self._state_no = self._states.current_number()
        if self._state_no:
            self._state = _TrainingState(**self._states[self._state_no].read_json())
        else:
            initial_weights = job.start_weights()
            self._state = _TrainingState(initial_weights, initial_weights)

    def stage(self, records: DataFrame, commit_id: str) -> None:
        open_batch_ms = F.greatest("batch_ms", F.lit(self._state.first_open_ms))
        staged_df = records.withColumn("batch_ms", open_batch_ms).select(
            *BATCH_POINT_COLUMNS, "logged_at", "is_point"
        )
        self._staged.append(staged_df.hint("rebalance", "batch_ms"), commit_id)
        if folders := self._folders_of(commit_id):
            self._save(staged=self._state.staged | {commit_id: max(folders)})

    def open_batches(self) -> list[int]:
        return [
            start for start in self._untrained() if start >= self._state.first_open_ms
        ]

    def close(self, batch_starts: list[int]) -> None:
        if batch_starts:
            self._save(first_open_ms=batch_starts[-1] + self._job.interval_ms)

    def train_closed_batches(self, training_spark: SparkSession, stop: Event) -> None:
        closed = (
            item
            for item in self._untrained().items()
            if item[0] < self._state.first_open_ms
        )
        for batches in itertools.batched(closed, _BATCHES_PER_COMMIT):
            if not stop.is_set():
                self._commit(training_spark, dict(batches))

    def _folders_of(self, commit_id: str) -> dict[int, Location]:
        folder = self._staged.location(commit_id)
        return {
            int(name.partition("=")[2]): folder / name
            for name in folder.names("batch_ms=*")
        }

    def _untrained(self) -> dict[int, list[Location]]:
        """Return the partition directories of each pending batch, ordered by start time."""
        folders = defaultdict(list)
        for commit_id in self._state.staged:
            for start, folder in self._folders_of(commit_id).items():
                if start >= self._state.first_untrained_ms:
                    folders[start].append(folder)
        return {start: folders[start] for start in sorted(folders)}

    def _read(self, spark: SparkSession, folders: list[Location]) -> DataFrame:
        reader = spark.read.schema(_STAGED_RECORDS_SCHEMA).option(
            "basePath", self._staged_path
        )
        return reader.parquet(*(folder.path for folder in folders))

    @property
    def _learner(self) -> Learner:
        job, state = self._job, self._state
        return Learner(
            GradientDescent(job.step_size, job.max_steps, job.tolerance),
            job.predict_first,
            Weights(*state.start_weights),
            Weights(*state.weights),
            state.total_points,
            state.total_wrong,
        )

    def _commit(
        self, training_spark: SparkSession, batches: dict[int, list[Location]]
    ) -> None:
        job = self._job
        learner = self._learner
        commit_id = f"from-{min(batches)}"
        records = self._read(job.spark, list(itertools.chain(*batches.values())))
        if last_steps := self._train_once(training_spark, batches, commit_id):
            points = records.filter("is_point")
            print_previews(points)
            job.prediction_lines.append(self._predict(points, last_steps), commit_id)
            learner = learner.after(last_steps[-1])
        OffsetLog(job).record(records, commit_id)
        end_ms = max(batches) + 1
        self._save(
            weights=learner.weights,
            total_points=learner.total_points,
            total_wrong=learner.total_wrong,
            first_untrained_ms=end_ms,
            staged={
                name: last_ms
                for name, last_ms in self._state.staged.items()
                if last_ms >= end_ms
            },
        )

    def _train_once(
        self,
        training_spark: SparkSession,
        batches: dict[int, list[Location]],
        commit_id: str,
    ) -> list[GradientStep]:
        """Train and save the steps unless already committed. Return each batch's last step."""
        job, learner, steps = self._job, self._learner, []
        if job.steps.has(commit_id):
            steps = sorted(
                GradientStep(*row) for row in job.steps.read(commit_id).collect()
            )
        else:
            for start, folders in batches.items():
                n_bytes = sum(folder.usage()[0] for folder in folders)
                n_tasks = max(
                    job.min_tasks, math.ceil(n_bytes / _STAGED_BYTES_PER_TASK)
                )
                points = self._read(training_spark, folders).filter("is_point")
                with descent.counted(points, n_tasks) as batch:
                    if batch.n_points:
                        steps += learner.steps_on(start, batch)
                        learner = learner.after(steps[-1])
            job.steps.append(
                create_literal_df(job.spark, steps, STEPS_SCHEMA).coalesce(1), commit_id
            )
        return [step for step in steps if step.step == step.n_steps]

    def _predict(self, points: DataFrame, last_steps: list[GradientStep]) -> DataFrame:
        prev_weights = self._learner.weights
        batch_weights = (
            [prev_weights, *last_steps[:-1]] if self._job.predict_first else last_steps
        )
        # Safe to broadcast: one row per batch in this commit, so at most _BATCHES_PER_COMMIT rows.
        weights_df = create_literal_df(
            self._job.spark,
            [
                (step.batch_ms, weights.w_lat, weights.w_lon, prev_weights.intercept)
                for step, weights in zip(last_steps, batch_weights, strict=True)
            ],
            "batch_ms bigint, w_lat double, w_lon double, intercept double",
        )
        text = format_prediction(
            F.col("label"), F.expr(descent.PREDICTS_POSITIVE).cast("double")
        )
        line = lines.encode_line(text, self._job.positions)
        predictions = points.join(F.broadcast(weights_df), "batch_ms").select(
            line, "batch_ms"
        )
        # Rebalance to avoid writing one file per task per batch. Large batches are still split.
        return predictions.hint("rebalance", "batch_ms")

    def _save(self, **changes: object) -> None:
        self._state = replace(self._state, **changes)
        with self._states.publishing(self._state_no + 1) as staging_dir:
            staging_dir.write_json(asdict(self._state))
        self._state_no += 1

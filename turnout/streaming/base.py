"""Shared settings, query lifecycle and idempotent batch writes for streaming jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, fields
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from turnout.settings import Job, setting
from turnout.sources.files import Location
from turnout.sources.logs import StartPosition, open_log
from turnout.streaming.legs import RunSegment, RunSegments

logger = logging.getLogger(__name__)

_STOP_CHECK_SECONDS = 0.2


@dataclass
class StreamJob(Job):
    """A job that runs a single streaming query."""

    progress: str = setting(
        "folder that records how far this job has come; not inside an output"
    )
    interval_seconds: float = setting("length of a batch", 5.0)
    poll_seconds: float | None = setting(
        "time between looks for input, if not the interval", None
    )
    drain: bool = setting("process what has arrived so far, then stop", False)

    def writer(self) -> DataStreamWriter:
        """Build the query from source to sink, without a trigger or checkpoint location."""
        raise NotImplementedError

    def checkpoint(self) -> str:
        return self.progress

    def start(self) -> StreamingQuery:
        """Start the query in the background."""
        self._check_progress_is_apart()
        writer = self.writer().option("checkpointLocation", self.checkpoint())
        if self.drain:
            return writer.trigger(availableNow=True).start()
        seconds = (
            self.interval_seconds if self.poll_seconds is None else self.poll_seconds
        )
        return writer.trigger(processingTime=f"{seconds:.3f} seconds").start()

    def wait(self, query: StreamingQuery, stop: Event | None = None) -> None:
        """Block until the query finishes, is stopped or fails. Log and re-raise any failure."""
        try:
            while not query.awaitTermination(_STOP_CHECK_SECONDS):
                if stop and stop.is_set():
                    break
        except StreamingQueryException as error:
            logger.error("%s failed: %s", type(self).__name__, error)
            raise
        finally:
            query.stop()

    def run(self, stop: Event | None = None) -> None:
        """Run until the input is drained, or until another thread sets ``stop``."""
        self.wait(self.start(), stop)

    @property
    def interval_ms(self) -> int:
        return round(self.interval_seconds * 1000)

    def _check_progress_is_apart(self) -> None:
        progress_dir = Location(self.spark, self.progress)
        for name in (
            field.name for field in fields(self) if field.metadata.get("is_output")
        ):
            path = getattr(self, name)
            if path and Location(self.spark, path).overlaps(progress_dir):
                raise ValueError(
                    f"keep the progress folder apart from the {name} ({path})"
                )


@dataclass
class LogSettings:
    """Settings for reading the message log."""

    log: str = setting("the message log: a path or kafka://host:port/topic")
    start_at: StartPosition = setting(
        "where the first run starts; later runs resume", "newest"
    )
    batch_limit: int | None = setting(
        "most bytes of files, or Kafka records, per batch", None
    )
    until_micros: int | None = setting(
        "drain only what was logged before this epoch time", None
    )


@dataclass
class LogJob(LogSettings, StreamJob):
    """A streaming job that consumes the message log."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.until_micros is not None and not self.drain:
            raise ValueError("only a draining job can read up to a time")

    @property
    def _legs(self) -> RunSegments:
        return RunSegments(open_log(self.spark, self.log), self.progress)

    def leg(self) -> RunSegment:
        return self._legs.ending_at(self.until_micros)

    def checkpoint(self) -> str:
        return self.leg().folder_in(self.progress)

    def run(self, stop: Event | None = None) -> None:
        super().run(stop)
        if not (stop and stop.is_set()):
            self._legs.finish(self.leg())

    def stream_log(self) -> DataFrame:
        log = open_log(self.spark, self.log)
        return self.leg().select(
            log.stream(self.start_at, self.progress, self.batch_limit)
        )

    def records(self) -> DataFrame:
        """Return the record stream, partitioned for parsing when draining."""
        # The maximum batch size is only known up front in drain mode.
        records = self.stream_log()
        return (
            open_log(self.spark, self.log).for_parsing(records)
            if self.drain
            else records
        )


def foreach_batch_with_commit_id(
    df: DataFrame, write_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``write_fn(batch_df, commit_id)`` for each micro-batch.

    ``commit_id`` is unique to the batch and stable across replays. It includes the query ID
    because batch IDs restart when a job is given a new progress directory.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, f"{batch_id:010d}-{query_id}")

    return df.writeStream.foreachBatch(write_batch)

"""Progress logging and offset tracking for monitoring and external tools.

Jobs resume from Spark's own checkpoint. For a file-based log the checkpoint only lists files, so
each batch's offset ranges are stored in a table alongside it.
"""

import itertools
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

from turnout.operators.offsets import (
    OFFSET_RANGES_SCHEMA,
    merge_offset_ranges,
    records_to_offset_ranges,
)
from turnout.sources.outputs import AppendTable
from turnout.streaming.base import LogJob, StreamJob, foreach_batch_with_commit_id

logger = logging.getLogger(__name__)

_RANGES_PER_LOG_LINE = 20
_LAST_EVENTS_TIMEOUT_SECONDS = 10


class OffsetLog:
    """The offset ranges that a job has processed, stored in its progress directory."""

    def __init__(self, job: StreamJob):
        self._table = AppendTable(
            job.spark, f"{job.progress}/offset_ranges", OFFSET_RANGES_SCHEMA
        )
        self._batch_width_ms = job.interval_ms
        self._job_name = type(job).__name__

    def record(self, records: DataFrame, commit_id: str) -> None:
        """Commit the records' offset ranges. Call this only after their output is written."""
        if self._table.has(commit_id):
            return
        ranges = merge_offset_ranges(
            records_to_offset_ranges(records, self._batch_width_ms)
        )
        self._table.append(ranges, commit_id)
        if logger.isEnabledFor(logging.INFO):
            for end_offsets in itertools.batched(
                self._ends(commit_id), _RANGES_PER_LOG_LINE
            ):
                logger.info(
                    "%s committed %s up to %s",
                    self._job_name,
                    commit_id,
                    " ".join(end_offsets),
                )

    def read(self) -> DataFrame:
        """Return one ``OFFSET_RANGES_SCHEMA`` row per batch interval and partition."""
        return merge_offset_ranges(self._table.read())

    def _ends(self, commit_id: str) -> Iterator[str]:
        end_offsets = (
            self._table.read(commit_id)
            .groupBy("log_partition")
            .agg(F.max("until_offset"))
        )
        rows = end_offsets.orderBy("log_partition").toLocalIterator()
        return (f"{partition}:{offset}" for partition, offset in rows)


@dataclass
class OffsetLogJob(LogJob):
    """Record offset ranges without reading message payloads."""

    def writer(self) -> DataStreamWriter:
        positions = self.stream_log().drop("msg_key", "msg_value")
        return foreach_batch_with_commit_id(positions, OffsetLog(self).record)


class ProgressListener(StreamingQueryListener):
    """Logs start, progress and termination events for every query in a session."""

    def __init__(self) -> None:
        self._has_ended: dict[UUID, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self._has_ended[event.runId] = threading.Event()
        logger.info("query %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        logger.info(
            "query %s finished batch %d: %d records in %d ms, now at %s",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            ", ".join(source.endOffset for source in progress.sources),
        )

    def onQueryTerminated(self, event) -> None:
        logger.info(
            "query %s ended %s", event.id, "in error" if event.exception else "normally"
        )
        if event.runId in self._has_ended:
            self._has_ended.pop(event.runId).set()

    def wait_for_last_events(self) -> None:
        """Wait for asynchronous termination events, which would be lost if Python exited first."""
        for terminated in list(self._has_ended.values()):
            terminated.wait(_LAST_EVENTS_TIMEOUT_SECONDS)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Attach a ``ProgressListener`` to the session for the duration of the ``with`` block."""
    listener = ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.wait_for_last_events()
        spark.streams.removeListener(listener)

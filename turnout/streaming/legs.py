"""Read a file-based log in segments (legs), each ending at a log timestamp.

Spark checkpoints only track whole files. To pause a job partway through a file, for example when
simulating a rollout on a recorded log, each segment has its own checkpoint and stores its bounds in
the progress directory. The bounds are pushed down to the Parquet scan, and no data is copied.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.sources.files import Location, VersionedDirectory
from turnout.sources.logs import FileLog, KafkaLog, file_micros


class SegmentBoundary(NamedTuple):
    """Covers records logged before ``logged_micros`` in files written up to ``file_micros``."""

    logged_micros: int
    file_micros: int


class RunSegment(NamedTuple):
    """The records between two boundaries. A job that was never paused has only segment 0."""

    number: int = 0
    after: SegmentBoundary | None = None
    until: SegmentBoundary | None = None

    def folder_in(self, base_dir: str) -> str:
        return f"{base_dir}/leg={self.number}" if self.number else base_dir

    def select(self, records: DataFrame) -> DataFrame:
        if self.until:
            is_earlier = F.col("logged_at") < F.timestamp_micros(
                F.lit(self.until.logged_micros)
            )
            records = records.filter(
                is_earlier & (file_micros() <= self.until.file_micros)
            )
        if self.after:
            is_later = F.col("logged_at") >= F.timestamp_micros(
                F.lit(self.after.logged_micros)
            )
            in_new_file = file_micros() > self.after.file_micros
            records = records.filter(is_later & ~in_new_file).union(
                records.filter(in_new_file)
            )
        return records


class RunSegments:
    """Tracks a job's segments in its progress directory."""

    def __init__(self, log: FileLog | KafkaLog, progress: str):
        self._log = log
        self._progress = Location(log.spark, progress)
        self._versions = VersionedDirectory(log.spark, f"{progress}/legs")

    def ending_at(self, logged_micros: int | None) -> RunSegment:
        """Get or create the segment ending at ``logged_micros``, or an unbounded one for ``None``.

        A new segment can only be created once the previous one has finished.
        """
        latest = self._last()
        latest_end = latest.until.logged_micros if latest.until else None
        if logged_micros == latest_end:
            return latest
        if not isinstance(self._log, FileLog):
            raise ValueError("only a log of files can be read up to a time")
        if latest.until is None and (
            latest.number or (self._progress / "offsets").exists()
        ):
            raise ValueError("this job has already read its log without a bound")
        if latest.until and not self._mark(latest).exists():
            raise ValueError(f"finish reading up to {latest_end} first")
        if latest.until and logged_micros is not None and logged_micros < latest_end:
            raise ValueError(f"this job has already read up to {latest_end}")

        until = None
        if logged_micros is not None:
            until = SegmentBoundary(logged_micros, self._log.newest_file_time() or 0)
        with self._versions.publishing() as staging_dir:
            staging_dir.write_json({"after": latest.until, "until": until})
        return self._last()

    def finish(self, segment: RunSegment) -> None:
        if segment.until:
            self._mark(segment).make_folder()

    def _mark(self, segment: RunSegment) -> Location:
        return self._versions.folder / f"finished-{segment.number}"

    def _last(self) -> RunSegment:
        if not (number := self._versions.current_number()):
            return RunSegment()
        bounds = self._versions[number].read_json()
        return RunSegment(
            number,
            **{
                name: SegmentBoundary(*bound) for name, bound in bounds.items() if bound
            },
        )

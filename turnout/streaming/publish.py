"""Publish the collector's frames to the message log."""

from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout import schemas
from turnout.operators.messages import frames_to_records
from turnout.settings import output, setting
from turnout.sources.files import stream_parquet
from turnout.sources.logs import open_log
from turnout.streaming.base import StreamJob, foreach_batch_with_commit_id


@dataclass
class PublishJob(StreamJob):
    """Append every feed frame to the message log without parsing it."""

    feed: str = setting("Parquet file or folder of the collector's frames")
    log: str = output("the message log: a path or kafka://host:port/topic")
    n_partitions: int = setting("number of partitions of a log of files", 8)
    batch_limit: int | None = setting("most bytes of feed files per batch", None)

    def writer(self) -> DataStreamWriter:
        frames = stream_parquet(
            self.spark, self.feed, schemas.FEED_FRAMES_SCHEMA, self.batch_limit
        )
        partition = F.pmod(F.hash("frame_id"), self.n_partitions)
        records = frames_to_records(frames, partition, logged_at=F.col("received_at"))
        return foreach_batch_with_commit_id(
            records, open_log(self.spark, self.log).append
        )

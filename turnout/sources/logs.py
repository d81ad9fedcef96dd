"""Message log backends: a directory of Parquet files or a Kafka topic.

Both return records matching ``schemas.LOG_RECORDS_SCHEMA``. Kafka requires Spark's Kafka connector
on the classpath.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from turnout import schemas
from turnout.sources.files import (
    Location,
    read_parquet,
    repartition_if_small,
    stream_parquet,
)
from turnout.sources.outputs import AppendTable

StartPosition = Literal["newest", "earliest"]

_KAFKA_SCHEME = "kafka://"
_SEND_TIMEOUT_MS = 10_000
_KAFKA_NEWEST = -1


def file_micros() -> Column:
    """Return the source file's modification time in epoch microseconds.

    Filtering on this column prunes files without opening them.
    """
    return F.unix_micros("_metadata.file_modification_time")


@dataclass(frozen=True)
class FileLog:
    """A log backed by Parquet files. Records are appended as new files."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, schemas.LOG_RECORDS_SCHEMA)

    def stream(
        self, start_at: StartPosition, checkpoint_dir: str, batch_limit: int | None
    ) -> DataFrame:
        """Stream records in micro-batches of at most ``batch_limit`` bytes of input files."""
        records = stream_parquet(
            self.spark, self.path, schemas.LOG_RECORDS_SCHEMA, batch_limit
        )
        cutoff_micros = self._pinned_start(
            start_at, Location(self.spark, checkpoint_dir)
        )
        return (
            records
            if cutoff_micros is None
            else records.filter(file_micros() > cutoff_micros)
        )

    def for_parsing(self, records: DataFrame) -> DataFrame:
        """Repartition records for parallel parsing if the log is currently small."""
        return repartition_if_small(records, self.path, "log_offset")

    def _pinned_start(
        self, start_at: StartPosition, checkpoint_dir: Location
    ) -> int | None:
        """Return the modification time of the last file to skip, or None to read all files.

        Like Kafka's starting offsets, it is persisted on the first run and reused on restart.
        """
        start_file = checkpoint_dir / "start.json"
        if not start_file.exists():
            with checkpoint_dir.publishing("start.json") as staging:
                cutoff_micros = (
                    self.newest_file_time() if start_at == "newest" else None
                )
                staging.write_json({"skip_until_micros": cutoff_micros})
        return start_file.read_json()["skip_until_micros"]

    def newest_file_time(self) -> int | None:
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.agg(F.max(F.unix_micros("modificationTime"))).first()[0]

    @property
    def published(self) -> AppendTable:
        """The log as an append-only table that includes each record's source frame and session."""
        return AppendTable(self.spark, self.path, schemas.PUBLISHED_RECORDS_SCHEMA)

    def append(self, records: DataFrame, commit: str) -> None:
        """Append records exactly once."""
        self.published.append(records, commit)


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic."""

    spark: SparkSession
    brokers: str
    topic: str

    def read(self) -> DataFrame:
        return self._records(self.spark.read)

    def stream(
        self, start_at: StartPosition, checkpoint_dir: str, batch_limit: int | None
    ) -> DataFrame:
        """Stream the topic in micro-batches of at most ``batch_limit`` records.

        The connector itself persists the starting offsets in the checkpoint directory. Readers do
        not share a consumer group, so each consumes the topic independently.
        """
        return self._stream(
            "latest" if start_at == "newest" else "earliest", batch_limit
        )

    def stream_from(
        self, next_offsets: Sequence[int | None], batch_limit: int | None
    ) -> DataFrame:
        """Stream from the given per-partition offsets, where None means the latest offset."""
        offsets = (
            _KAFKA_NEWEST if offset is None else offset for offset in next_offsets
        )
        return self._stream(
            json.dumps({self.topic: dict(enumerate(offsets))}), batch_limit
        )

    def _stream(self, starting_offsets: str, batch_limit: int | None) -> DataFrame:
        limit_options = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": batch_limit}
        )
        return self._records(
            self.spark.readStream, startingOffsets=starting_offsets, **limit_options
        )

    def for_parsing(self, records: DataFrame) -> DataFrame:
        """Return records unchanged.

        ``minPartitions`` already splits few or skewed Kafka partitions into one task per core.
        """
        return records

    def _records(
        self, reader: DataFrameReader | DataStreamReader, **options
    ) -> DataFrame:
        options |= {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return reader.load(format="kafka", **options).select(
            F.col("partition").cast("bigint").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("logged_at"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    def append(self, records: DataFrame, commit: str) -> None:
        """Send record values with at-least-once delivery. Kafka assigns partitions and offsets."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.max.block.ms": _SEND_TIMEOUT_MS,
            "topic": self.topic,
        }
        values_df = records.select(F.col("msg_value").alias("value"))
        values_df.write.save(format="kafka", mode="append", **options)


def open_log(spark: SparkSession, location: str) -> FileLog | KafkaLog:
    """Open a log from a ``kafka://host:port[,host:port]/topic`` URI or a file system path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FileLog(spark, location)
    brokers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaLog(spark, brokers, topic)

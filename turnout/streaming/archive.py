"""Streaming jobs that archive the message log to the document store."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout import schemas
from turnout.functions.times import epoch_day
from turnout.operators import offsets
from turnout.operators.joins import MAX_BROADCAST_ROWS
from turnout.operators.messages import (
    records_to_documents,
    has_fields,
    malformed_reason,
    parse_records,
)
from turnout.operators.versions import deduplicate_records
from turnout.session import cached
from turnout.settings import output, setting
from turnout.sources.files import read_parquet
from turnout.sources.logs import KafkaLog, StartPosition, open_log
from turnout.sources.outputs import AppendTable, MergeTable
from turnout.sources.stores import open_store
from turnout.streaming.bad_records import BadRecordHandlingJob
from turnout.streaming.base import foreach_batch_with_commit_id
from turnout.streaming.progress import OffsetLog

VERSION_KEY = ("rsvp_id", "m_time", "response")
ARCHIVED_VERSIONS_SCHEMA = (
    f"{schemas.ARCHIVED_DOCUMENTS_SCHEMA}, m_time bigint, response string"
)

_SEEN_VERSIONS_SCHEMA = (
    "day_no bigint, version struct<rsvp_id bigint, m_time bigint, response string>"
)
_MAX_LISTED_DAYS = 1000


def _parse_and_validate(
    records: DataFrame, fields: Sequence[str], reason: Column
) -> DataFrame:
    parsed_df = parse_records(records, fields).withColumn("reason", reason)
    return parsed_df.select("*", "message.*").drop("message", "msg_key")


@dataclass
class ArchiveJob(BadRecordHandlingJob):
    """Archive every well-formed message in the log as a document, preserving its original text."""

    archive: str = output(
        "the document store: a path or mongodb://host/database.collection"
    )

    def writer(self) -> DataStreamWriter:
        store = open_store(self.spark, self.archive)
        offset_log = OffsetLog(self)

        def write_batch(batch_df: DataFrame, commit_id: str) -> None:
            with cached(batch_df):
                store.append(
                    records_to_documents(self.usable(batch_df, commit_id)), commit_id
                )
                offset_log.record(batch_df, commit_id)

        return foreach_batch_with_commit_id(
            _parse_and_validate(self.records(), ["rsvp_id"], malformed_reason()),
            write_batch,
        )


@dataclass
class ResumedArchiveJob(ArchiveJob):
    """Resume archiving from the offsets that another consumer committed to the broker."""

    commits: str = setting("Parquet table of the consumers' commit attempts")
    consumer: str = setting("the consumer to take over from", "archiver")
    n_partitions: int = setting(
        "partitions of a Kafka topic, if more than the commits name", 1
    )
    start_at: StartPosition = field(default="earliest", init=False)

    def start_positions(self) -> DataFrame:
        """Return the consumer's offsets as of the first run, so replays read the same records."""
        snapshot = AppendTable(
            self.spark,
            f"{self.progress}/start_positions",
            offsets.COMMITTED_OFFSETS_SCHEMA,
        )
        commits = read_parquet(self.spark, self.commits, schemas.OFFSET_COMMITS_SCHEMA)
        consumer_commits = commits.filter(F.col("consumer") == self.consumer)
        snapshot.append(offsets.get_committed_offsets(consumer_commits), "first")
        return snapshot.read()

    def stream_log(self) -> DataFrame:
        log = open_log(self.spark, self.log)
        start_offsets = self.start_positions()
        if not isinstance(log, KafkaLog):
            return offsets.filter_unread_records(super().stream_log(), start_offsets)
        next_offsets = dict(
            start_offsets.select("log_partition", "next_offset").collect()
        )
        n_partitions = max(self.n_partitions, max(next_offsets, default=0) + 1)
        return log.stream_from(
            list(map(next_offsets.get, range(n_partitions))), self.batch_limit
        )


@dataclass
class DedupJob(BadRecordHandlingJob):
    """Archive each RSVP version once, dropping duplicates no matter how late they arrive."""

    archive: str = output(
        "the document store: a path or mongodb://host/database.collection"
    )

    def writer(self) -> DataStreamWriter:
        reason = F.coalesce(
            malformed_reason(), F.when(~has_fields(["rsvp_id", "m_time"]), "no_version")
        )
        store = open_store(self.spark, self.archive)
        seen_table = MergeTable(
            self.spark,
            f"{self.progress}/seen_versions",
            _SEEN_VERSIONS_SCHEMA,
            lambda versions: versions.sortWithinPartitions("day_no"),
        )
        dedup_keys = {
            "day_no": epoch_day(F.col("m_time")),
            "version": F.struct(*VERSION_KEY),
        }

        def write_batch(batch_df: DataFrame, commit_id: str) -> None:
            with cached(batch_df):
                valid_df = self.usable(batch_df, commit_id).withColumns(dedup_keys)
                with cached(
                    deduplicate_records(valid_df, list(dedup_keys))
                ) as deduped_df:
                    new_df = (
                        _filter_unseen_versions(
                            deduped_df, seen_table.read_uncombined()
                        )
                        if seen_table.exists()
                        else deduped_df
                    )
                    documents = records_to_documents(
                        new_df.select("*", "version.*"), "m_time", "response"
                    )
                    store.append(documents, commit_id)
                    seen_table.merge(new_df.select(*dedup_keys), commit_id)

        return foreach_batch_with_commit_id(
            _parse_and_validate(self.records(), VERSION_KEY, reason), write_batch
        )


def _filter_unseen_versions(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the rows of a cached batch whose versions are not in ``seen_df``.

    Duplicates share the same ``m_time``, so only the days present in the batch are scanned. Unless
    the batch is very large, broadcast joins also avoid shuffling ``seen_df``.
    """
    day_counts = dict(batch_df.groupBy("day_no").count().take(_MAX_LISTED_DAYS + 1))
    seen_df = (
        seen_df.filter(F.col("day_no").isin(list(day_counts)))
        if len(day_counts) <= _MAX_LISTED_DAYS
        else seen_df
    )
    if (
        len(day_counts) <= _MAX_LISTED_DAYS
        and sum(day_counts.values()) <= MAX_BROADCAST_ROWS
    ):
        seen_df = F.broadcast(
            seen_df.join(
                F.broadcast(batch_df.select("version")), "version", "left_semi"
            )
        )
    return batch_df.join(seen_df, ["day_no", "version"], "left_anti")

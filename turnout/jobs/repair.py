"""Jobs that repair the message log and document store after lost sends, failed writes and replays.

Existing records and documents are never modified. Jobs that add data append it to ``additions`` and
reconcile against the union of the source and its additions, which avoids copying the source and
makes reruns idempotent. To repair in place, point ``additions`` at the source.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout import schemas
from turnout.operators import reconcile
from turnout.operators.messages import frames_to_records
from turnout.operators.offsets import get_committed_offsets
from turnout.settings import Job, output, setting
from turnout.sources.files import Location, read_parquet
from turnout.sources.logs import open_log
from turnout.sources.outputs import ReplaceTable
from turnout.sources.stores import open_store


def _new_commit_id() -> str:
    return f"repair-{uuid.uuid4().hex}"


@dataclass
class RepublishJob(Job):
    """Republish frames whose payload is missing from the log."""

    feed: str = setting("Parquet file or folder of the collector's frames")
    log: str = setting("the message log: a path or kafka://host:port/topic")
    additions: str = output("folder for the republished records, or the log itself")

    def run(self) -> None:
        additions = open_log(self.spark, self.additions)
        records = open_log(self.spark, self.log).read()
        if self.additions != self.log and Location(self.spark, self.additions).exists():
            records = records.unionByName(additions.read())
        frames = read_parquet(self.spark, self.feed, schemas.FEED_FRAMES_SCHEMA)

        # Use a new partition so the records don't land behind any consumer's committed offset.
        max_partition = F.coalesce(
            records.agg(F.max("log_partition")).scalar(), F.lit(-1)
        )
        lost_frames = reconcile.find_lost_frames(frames, records)
        additions.append(
            frames_to_records(lost_frames, max_partition + 1, F.current_timestamp()),
            _new_commit_id(),
        )


@dataclass
class BackfillJob(Job):
    """Backfill messages whose offsets were committed but whose write to the store failed."""

    log: str = setting("the message log: a path or kafka://host:port/topic")
    commits: str = setting("Parquet table of the consumers' commit attempts")
    documents: str = setting(
        "the document store: a path or mongodb://host/database.collection"
    )
    additions: str = output("folder for the inserted documents, or the store itself")
    consumer: str = setting("the consumer that should have saved them", "archiver")

    def run(self) -> None:
        additions = open_store(self.spark, self.additions)
        documents = open_store(self.spark, self.documents).read()
        if (
            self.additions != self.documents
            and Location(self.spark, self.additions).exists()
        ):
            documents = documents.unionByName(additions.read())
        commits = read_parquet(self.spark, self.commits, schemas.OFFSET_COMMITS_SCHEMA)
        committed_offsets = get_committed_offsets(
            commits.filter(F.col("consumer") == self.consumer)
        )

        records = open_log(self.spark, self.log).read()
        missing_docs = reconcile.find_missing_documents(
            records, documents, committed_offsets
        )
        additions.append(
            reconcile.assign_unique_ids(missing_docs, documents), _new_commit_id()
        )


@dataclass
class CompactJob(Job):
    """Rewrite the document store, dropping duplicates caused by replays and repeated messages."""

    documents: str = setting(
        "the document store: a path or mongodb://host/database.collection"
    )
    compacted: str = output(
        "folder of the new store, which comes into use only when it is whole"
    )

    def run(self) -> DataFrame:
        deduplicated = reconcile.distinct_documents(
            open_store(self.spark, self.documents).read()
        )
        return ReplaceTable(self.spark, self.compacted).replace(deduplicated)

"""Plans that ingest RSVPs from the feed into the log and document store, and track offsets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import offsets
from turnout.plans.runs import RunContext
from turnout.schemas import POSITION_COLUMNS
from turnout.sources.dataset import read_table
from turnout.sources.logs import FileLog
from turnout.sources.outputs import AppendTable
from turnout.sources.stores import FileStore
from turnout.streaming.archive import (
    ARCHIVED_VERSIONS_SCHEMA,
    VERSION_KEY,
    ArchiveJob,
    DedupJob,
    ResumedArchiveJob,
)
from turnout.streaming.bad_records import ValidateJob
from turnout.streaming.progress import OffsetLog, OffsetLogJob
from turnout.streaming.publish import PublishJob
from turnout.streaming.tables import CurrentRepliesJob


def publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every frame to a new log and return the decoded payloads with their byte sizes."""
    run = RunContext(spark, data_dir, "publish")
    job = PublishJob(
        spark,
        feed=run.table("feed_frames"),
        log=run.folder("log"),
        progress=run.folder("progress"),
        drain=True,
    )
    job.run()
    published = FileLog(spark, job.log).published.read()
    return published.select(
        "frame_id", F.col("msg_value").cast("string").alias("payload"), _n_bytes()
    )


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log and return one document per well-formed record, with its text unchanged."""
    run = RunContext(spark, data_dir, "archive")
    job = ArchiveJob(
        spark,
        archive=run.folder("archive"),
        quarantine=run.folder("quarantine"),
        **run.whole_log(),
    )
    job.run()
    return (
        FileStore(spark, job.archive)
        .archived.read()
        .select(*POSITION_COLUMNS, "rsvp_id", "body")
    )


def archive_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume archiving from committed offsets and tag each row with its partition's start rule."""
    run = RunContext(spark, data_dir, "resume-archive")
    settings = run.whole_log()
    del settings["start_at"]
    job = ResumedArchiveJob(
        spark,
        commits=run.table("offset_commits"),
        archive=run.folder("archive"),
        quarantine=run.folder("quarantine"),
        **settings,
    )
    job.run()
    archived = FileStore(spark, job.archive).archived.read()
    start_rule = F.when(F.col("next_offset").isNull(), "latest").otherwise("committed")
    return offsets.with_next_offset(archived, job.start_positions()).select(
        *POSITION_COLUMNS, start_rule.alias("start_rule"), "body"
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log and return the rejection reason for each quarantined record."""
    run = RunContext(spark, data_dir, "validate")
    job = ValidateJob(
        spark,
        valid_log=run.folder("valid"),
        quarantine=run.folder("quarantine"),
        **run.whole_log(),
    )
    job.run()
    return job.quarantined.read().select(*POSITION_COLUMNS, "reason", _n_bytes())


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated RSVP versions and return each with a source record's log position."""
    run = RunContext(spark, data_dir, "dedup")
    job = DedupJob(
        spark,
        archive=run.folder("archive"),
        quarantine=run.folder("quarantine"),
        **run.whole_log(),
    )
    job.run()
    return (
        AppendTable(spark, job.archive, ARCHIVED_VERSIONS_SCHEMA)
        .read()
        .select(*VERSION_KEY, *POSITION_COLUMNS)
    )


def upsert_current_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the typed archive's RSVPs and return the latest version of each."""
    run = RunContext(spark, data_dir, "current-replies")
    job = CurrentRepliesJob(
        spark,
        typed_archive=run.table("rsvp_archive"),
        table=run.folder("table"),
        **run.whole_log(),
    )
    job.run()
    return job.read()


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the offset range per partition for each 5-second batch."""
    job = OffsetLogJob(spark, **RunContext(spark, data_dir, "offset-log").whole_log())
    job.run()
    return OffsetLog(job).read()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit counts, committed offset and lag for each consumer and partition."""
    return offsets.compute_consumer_lag(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "rsvp_log"),
    )


def _n_bytes() -> Column:
    return F.octet_length("msg_value").cast("bigint").alias("n_bytes")

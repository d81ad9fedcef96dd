"""Reconciliation and maintenance plans for the log and the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.jobs.exports import DocumentsToTableJob
from turnout.jobs.repair import BackfillJob, CompactJob, RepublishJob
from turnout.operators.reconcile import reconcile_store
from turnout.plans.runs import RunContext
from turnout.schemas import POSITION_COLUMNS
from turnout.sources.dataset import read_table, read_records_for_parsing
from turnout.sources.logs import FileLog
from turnout.sources.stores import FileStore


def republish_lost_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish feed frames that are missing from the log and return the published frames."""
    ctx = RunContext(spark, data_dir, "republish")
    job = RepublishJob(
        spark,
        feed=ctx.table("feed_frames"),
        log=ctx.table("rsvp_log"),
        additions=ctx.folder("additions"),
    )
    job.run()
    published_df = FileLog(spark, job.additions).published.read()
    payload = F.col("msg_value").cast("string").alias("payload")
    return published_df.select("frame_id", "session_id", payload)


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each distinct log message's count in the log with its count in the store."""
    return reconcile_store(
        read_records_for_parsing(spark, data_dir),
        read_table(spark, data_dir, "rsvp_documents"),
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill committed but unsaved messages into a working copy of the store; return them."""
    ctx = RunContext(spark, data_dir, "backfill")
    job = BackfillJob(
        spark,
        log=ctx.table("rsvp_log"),
        commits=ctx.table("offset_commits"),
        documents=ctx.table("rsvp_documents"),
        additions=ctx.folder("additions"),
    )
    job.run()
    return (
        FileStore(spark, job.additions)
        .archived.read()
        .select(*POSITION_COLUMNS, "body")
    )


def compact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by body into a new store and return its contents."""
    ctx = RunContext(spark, data_dir, "compact")
    job = CompactJob(
        spark, documents=ctx.table("rsvp_documents"), compacted=ctx.folder("store")
    )
    return job.run()


def documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the store into a typed table partitioned by day and return its main columns."""
    ctx = RunContext(spark, data_dir, "documents-to-table")
    job = DocumentsToTableJob(
        spark, documents=ctx.table("rsvp_documents"), table=ctx.folder("table")
    )
    return job.run().select(
        "doc_id",
        "reply_day",
        "rsvp_id",
        "response",
        F.col("event.eventName").alias("event_name"),
        "group.group_id",
        "group.group_city",
        "group.group_lat",
        "group.group_lon",
        F.col("venue").isNotNull().alias("has_venue"),
    )

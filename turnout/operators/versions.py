"""Reply versioning: each update is a new version with the same ``rsvp_id`` and its own time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.labels import batch_label
from turnout.operators.examples import flatten_archive
from turnout.operators.messages import parse_records
from turnout.schemas import POSITION_COLUMNS

# ``precedence`` breaks ties between versions with the same m_time: the log takes priority over the
# archive, and within each source the later row takes priority.
REPLY_VERSIONS_SCHEMA = """
    rsvp_id bigint, m_time bigint, precedence array<bigint>, response string, guests bigint,
    member_id bigint, group_id bigint, origin string
"""
_CONTENT_COLUMNS = ("response", "guests", "member_id", "group_id")


def extract_archive_versions(archive: DataFrame) -> DataFrame:
    """Convert typed archive rows to ``REPLY_VERSIONS_SCHEMA``."""
    return _versions(flatten_archive(archive), "array(0L, archive_id)", "archive")


def extract_log_versions(records: DataFrame) -> DataFrame:
    """Convert log messages to ``REPLY_VERSIONS_SCHEMA``."""
    fields = (
        "rsvp_id",
        "m_time",
        "response",
        "guests",
        "member.member_id",
        "group.group_id",
    )
    replies = parse_records(records, fields).select(
        "*", *(f"message.{path}" for path in fields)
    )
    return _versions(
        replies, "array(1L, unix_micros(logged_at), log_partition, log_offset)", "log"
    )


def _versions(replies: DataFrame, precedence_expr: str, origin: str) -> DataFrame:
    return replies.dropna(subset=["rsvp_id", "m_time"]).select(
        "rsvp_id",
        "m_time",
        F.expr(precedence_expr).alias("precedence"),
        *_CONTENT_COLUMNS,
        F.lit(origin).alias("origin"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each reply's latest version. Unlike a window, this aggregates before the shuffle."""
    latest_version = F.max(
        F.struct("m_time", "precedence", *_CONTENT_COLUMNS, "origin")
    )
    return (
        versions.groupBy("rsvp_id")
        .agg(latest_version.alias("newest"))
        .select("rsvp_id", "newest.*")
    )


def count_changed_replies(versions: DataFrame) -> DataFrame:
    """Count replies with more than one ``m_time``, grouped by their first and last response.

    ``label_changed`` flags replies that get both labels in training, which keeps all versions.
    """
    version = F.struct("m_time", "precedence", "response")
    first_response = F.col("first_response")
    last_response = F.col("last_response")
    return (
        versions.groupBy("rsvp_id")
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
        .filter("oldest.m_time < newest.m_time")
        .selectExpr(
            "oldest.response AS first_response", "newest.response AS last_response"
        )
        .groupBy(first_response, last_response)
        .agg(F.count("*").alias("n_replies"))
        .withColumn(
            "label_changed",
            (batch_label(first_response) != batch_label(last_response)).eqNullSafe(
                True
            ),
        )
    )


def deduplicate_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate records by key, keeping the first log position and its message.

    Partial aggregation runs before the shuffle, so each task emits a duplicated message only once.
    """
    first_record = F.min(F.struct(*POSITION_COLUMNS, "msg_value")).alias("first")
    return records.groupBy(*keys).agg(first_record).select(*keys, "first.*")

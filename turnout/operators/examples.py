"""Labelled examples for batch training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.functions.labels import batch_label
from turnout.functions.numeric import is_finite
from turnout.operators.messages import TRAINING_FIELDS, with_parsed_message
from turnout.schemas import FEATURE_COLUMNS, MESSAGE_SCHEMA, prune_schema


def flatten_archive(archive: DataFrame) -> DataFrame:
    """Flatten the typed archive's group and member structs. Unused fields are pruned on read."""
    return archive.select(
        "archive_id",
        "rsvp_id",
        "m_time",
        "response",
        "guests",
        "group_info.*",
        "member_info.*",
    )


def label_replies(replies: DataFrame) -> DataFrame:
    """Keep the replies that have a city, both coordinates and a response, and label them.

    Unlike ``dropna``, this keeps NaN coordinates: they are invalid rather than missing.
    """
    for name in ("group_city", *FEATURE_COLUMNS, "response"):
        replies = replies.filter(F.col(name).isNotNull())
    return replies.withColumn("label", batch_label(F.col("response")))


def has_finite_location() -> Column:
    return is_finite(F.col("group_lat")) & is_finite(F.col("group_lon"))


def extract_archive_examples(archive: DataFrame) -> DataFrame:
    """Extract labelled replies with finite coordinates from the typed archive."""
    return label_replies(flatten_archive(archive)).filter(has_finite_location())


def extract_message_examples(
    df: DataFrame, text: Column, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Extract labelled examples from a JSON message column, preserving the input columns."""
    parsed = with_parsed_message(df, text, prune_schema(schema, TRAINING_FIELDS))
    replies = parsed.select(*df.columns, "message.group.*", "message.response")
    return label_replies(replies).filter(has_finite_location())


def count_labels_by_location(examples: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the positive (``n_pos``) and negative (``n_neg``) examples at each location.

    The coordinates are the only features, so these counts are sufficient for fitting and ranking.
    Map-side aggregation handles skew: even a group with a third of all replies is reduced to one
    row per task before the shuffle.
    """
    return examples.groupBy(*keys, *FEATURE_COLUMNS).agg(
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
    )


def sum_label_counts() -> list[Column]:
    """Return aggregate expressions that sum ``n_pos`` and ``n_neg``."""
    return [F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")]

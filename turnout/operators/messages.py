"""Parse, validate and filter reply messages. All functions support streaming DataFrames."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.functions.json_text import is_json, parse_json_object, decode_utf8
from turnout.functions.labels import online_label
from turnout.schemas import (
    DECLARED_MESSAGE_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    iter_field_paths,
    prune_schema,
)

# Required fields per job: scoring needs every top-level field, training needs four leaf fields,
# and the online learner needs only the coordinates.
TOP_LEVEL_FIELDS = tuple(MESSAGE_SCHEMA.names)
COORDINATE_FIELDS = ("group.group_lat", "group.group_lon")
TRAINING_FIELDS = ("group.group_city", *COORDINATE_FIELDS, "response")

# Aliases for leaf fields whose names would be unclear after flattening.
_FLAT_NAMES = {
    "event.eventID": "event_id",
    "event.eventName": "event_name",
    "event.eventURL": "event_url",
    "event.time": "event_time",
    "venue.lat": "venue_lat",
    "venue.lon": "venue_lon",
}

_PARTITION_BITS, _OFFSET_BITS = 16, 47


def decode_record_value() -> Column:
    """Decode a log record's value as UTF-8, returning null if it is invalid."""
    return decode_utf8(F.col("msg_value"))


def with_parsed_message(
    df: DataFrame, text: Column, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Add the struct column ``message``, which is null unless the text is a single JSON object."""
    # The optimizer inlines a projected expression into every filter that uses it, which would
    # re-parse the JSON each time. Wrapping it in a generator (explode) evaluates it only once.
    return df.withColumn("message", F.explode(F.array(parse_json_object(text, schema))))


def parse_records(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse only the given fields of each log record into a ``message`` column."""
    return with_parsed_message(
        records, decode_record_value(), prune_schema(MESSAGE_SCHEMA, fields)
    )


def has_fields(fields: Iterable[str]) -> Column:
    """Check that all given ``message`` fields are non-null. An empty object counts as non-null."""
    return reduce(
        operator.and_, (F.col(f"message.{path}").isNotNull() for path in fields)
    )


def has_integer_response() -> Column:
    """Check whether a parsed record's ``response`` is an integer, its originally declared type."""
    # Parsed as strings, 1 and "1" are identical. Re-parse only the few integer-like responses.
    looks_like_integer = F.col("message.response").rlike("^-?[0-9]+$")
    reparsed = parse_json_object(
        decode_record_value(), prune_schema(DECLARED_MESSAGE_SCHEMA, ["response"])
    )
    return F.when(looks_like_integer, reparsed["response"]).isNotNull()


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten each record into its position, a ``well_formed`` flag and a column per leaf field."""
    leaf_cols = [
        F.col(f"message.{path}").alias(_FLAT_NAMES.get(path, path.rpartition(".")[2]))
        for path, data_type in iter_field_paths(MESSAGE_SCHEMA)
        if not isinstance(data_type, StructType)
    ]
    well_formed = F.col("message").isNotNull().alias("well_formed")
    return with_parsed_message(records, decode_record_value()).select(
        *POSITION_COLUMNS, well_formed, *leaf_cols
    )


def malformed_reason() -> Column:
    """Return the reason a record failed to parse as a JSON object, or null if it parsed."""
    return (
        F.when(F.col("message").isNotNull(), F.lit(None))
        .when(F.col("msg_value").isNull(), "null_value")
        .when(decode_record_value().isNull(), "not_utf8")
        .when(is_json(decode_record_value()), "not_object")
        .otherwise("not_json")
    )


def with_labelled_point(records: DataFrame) -> DataFrame:
    """Add each record's ``label``, ``group_lat`` and ``group_lon`` for the online learner.

    ``reason`` holds the rejection reason, or null if the record yields a labelled point.
    """
    reason = (
        F.when(F.col("message").isNull(), malformed_reason())
        .when(F.col("message.group").isNull(), "no_group")
        .when(~has_fields(COORDINATE_FIELDS), "no_coordinates")
    )
    return parse_records(records, (*COORDINATE_FIELDS, "response")).select(
        *records.columns,
        online_label(F.col("message.response")).alias("label"),
        "message.group.*",
        reason.alias("reason"),
    )


def extract_labelled_points(records: DataFrame) -> DataFrame:
    """Add the label and coordinates to each record, dropping rejected records."""
    return with_labelled_point(records).filter(F.col("reason").isNull()).drop("reason")


def frames_to_records(
    frames: DataFrame, partition: Column, logged_at: Column
) -> DataFrame:
    """Convert frames to ``schemas.PUBLISHED_RECORDS_SCHEMA``.

    The collector's ``frame_id`` is used as the offset. It is unique and monotonically increasing,
    so tasks need no shared counter and offsets are stable across replays.
    """
    return frames.select(
        partition.cast("bigint").alias("log_partition"),
        F.col("frame_id").alias("log_offset"),
        logged_at.alias("logged_at"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("payload").cast("binary").alias("msg_value"),
        "frame_id",
        "session_id",
    )


def records_to_documents(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert well-formed records with ``rsvp_id`` to ``schemas.ARCHIVED_DOCUMENTS_SCHEMA``.

    Documents are keyed by partition and offset. ``doc_id`` is a surrogate key that is stable across
    replays: the bit-packed pair, or a negative hash if the pair does not fit into 63 bits.
    """
    partition, offset = map(F.col, POSITION_COLUMNS)
    can_pack = partition.between(0, 2**_PARTITION_BITS - 1) & offset.between(
        0, 2**_OFFSET_BITS - 1
    )
    packed = F.shiftleft(partition, _OFFSET_BITS) + offset
    doc_id = F.when(can_pack, packed).otherwise(
        F.xxhash64(*POSITION_COLUMNS).bitwiseOR(-(2**63))
    )
    body = F.col("msg_value").cast("string").alias("body")
    return records.select(
        doc_id.alias("doc_id"), body, *POSITION_COLUMNS, "rsvp_id", *extra_cols
    )


def count_by_null_filters(records: DataFrame) -> DataFrame:
    """Count the records by which of the jobs' null filters they pass."""
    passes_top_level = has_fields(TOP_LEVEL_FIELDS)
    return (
        parse_records(records, TOP_LEVEL_FIELDS + TRAINING_FIELDS)
        .groupBy(
            passes_top_level.alias("passes_top_level"),
            (passes_top_level & has_integer_response()).alias("passes_as_declared"),
            has_fields(TRAINING_FIELDS).alias("passes_leaves"),
            has_fields(COORDINATE_FIELDS).alias("passes_online"),
        )
        .agg(F.count("*").alias("n_records"))
    )

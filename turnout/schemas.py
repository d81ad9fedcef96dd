"""Schemas for RSVP messages and the tables shared between jobs."""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_message_schema(response: DataType, member_name: DataType) -> StructType:
    # Field names match the feed's JSON keys exactly.
    return _build_struct(
        event=_build_struct(
            eventID=_TEXT, eventName=_TEXT, eventURL=_TEXT, time=_INTEGER
        ),
        group=_build_struct(
            group_city=_TEXT,
            group_country=_TEXT,
            group_id=_INTEGER,
            group_lat=_NUMBER,
            group_lon=_NUMBER,
            group_name=_TEXT,
            group_state=_TEXT,
        ),
        guests=_INTEGER,
        member=_build_struct(member_id=_INTEGER, member_name=member_name),
        m_time=_INTEGER,
        response=response,
        rsvp_id=_INTEGER,
        venue=_build_struct(
            lat=_NUMBER, lon=_NUMBER, venue_id=_INTEGER, venue_name=_TEXT
        ),
        visibility=_TEXT,
    )


MESSAGE_SCHEMA = _build_message_schema(response=_TEXT, member_name=_TEXT)

# The originally declared schema mistypes two string fields as integers, so nearly all of their
# values parse as null. It is kept to measure the resulting data loss.
DECLARED_MESSAGE_SCHEMA = _build_message_schema(response=_INTEGER, member_name=_INTEGER)

POSITION_COLUMNS = ("log_partition", "log_offset")
FEATURE_COLUMNS = ("group_lat", "group_lon")
PARAMETER_COLUMNS = ("coef_lat", "coef_lon", "intercept")
DEGREE_LIMITS = {"group_lat": 90, "group_lon": 180}

FEED_FRAMES_SCHEMA = (
    "frame_id bigint, session_id bigint, received_at timestamp, payload string"
)

LOG_RECORDS_SCHEMA = """
    log_partition bigint, log_offset bigint, logged_at timestamp, msg_key string, msg_value binary
"""
PUBLISHED_RECORDS_SCHEMA = f"{LOG_RECORDS_SCHEMA}, frame_id bigint, session_id bigint"

DOCUMENTS_SCHEMA = "doc_id bigint, body string"
ARCHIVED_DOCUMENTS_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, log_partition bigint, log_offset bigint, rsvp_id bigint"
)

TYPED_ARCHIVE_SCHEMA = """
    archive_id bigint,
    event_info struct<event_id string, event_name string, event_url string, event_time bigint>,
    group_info struct<
        group_city string, group_country string, group_id bigint, group_lat double,
        group_lon double, group_name string, group_state string
    >,
    guests bigint,
    member_info struct<member_id bigint, member_name string>,
    m_time bigint,
    response string,
    rsvp_id bigint,
    venue_info struct<lat double, lon double, venue_id bigint, venue_name string>,
    visibility string
"""

OFFSET_COMMITS_SCHEMA = """
    commit_id bigint, consumer string, log_partition bigint, next_offset bigint,
    committed_at timestamp, failure string
"""

MODEL_REGISTRY_SCHEMA = """
    model_id bigint, saved_at timestamp, coef_lat double, coef_lon double, intercept double,
    threshold double
"""


def iter_field_paths(schema: StructType) -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and data type of every struct and leaf field, parents first."""
    for field in schema:
        yield field.name, field.dataType
        if isinstance(field.dataType, StructType):
            for path, data_type in iter_field_paths(field.dataType):
                yield f"{field.name}.{path}", data_type


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a schema to the given dotted paths so that a parser can skip all other fields.

    A struct selected without any of its fields is kept as an empty struct, which still shows
    whether the object is present.
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).extend([subpath] if subpath else [])
    pruned_fields = {}
    for name, subpaths in subpaths_by_field.items():
        data_type = schema[name].dataType
        pruned_fields[name] = (
            prune_schema(data_type, subpaths)
            if isinstance(data_type, StructType)
            else data_type
        )
    return _build_struct(**pruned_fields)

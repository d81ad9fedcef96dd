"""Reader for typed RSVP tables in either of the two supported schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnout.schemas import MESSAGE_SCHEMA, TYPED_ARCHIVE_SCHEMA
from turnout.sources.files import Location, resolve_current_path, read_parquet

_COMMON_COLUMNS = {"guests", "m_time", "response", "rsvp_id"}
_ARCHIVE_COLUMNS = _COMMON_COLUMNS | {"archive_id", "group_info", "member_info"}
_CONVERTED_COLUMNS = _COMMON_COLUMNS | {"doc_id", "group", "member"}


def read_typed_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed archive, or a table converted from documents, as ``TYPED_ARCHIVE_SCHEMA``.

    Raise ``ValueError`` if the table matches neither schema, since it would read as all-null rows.
    """
    if any(Location(spark, resolve_current_path(spark, path)).file_sizes()):
        columns = set(read_parquet(spark, path).columns)
        if columns >= _CONVERTED_COLUMNS:
            # Both schemas have the same fields in the same order, and differ only in names.
            df = read_parquet(spark, path, f"doc_id bigint, {MESSAGE_SCHEMA.toDDL()}")
            mapping = zip(
                df.columns, StructType.fromDDL(TYPED_ARCHIVE_SCHEMA), strict=True
            )
            return df.select(
                *(df[source].cast(f.dataType).alias(f.name) for source, f in mapping)
            )
        if missing := _ARCHIVE_COLUMNS - columns:
            raise ValueError(
                f"{path} is no table of typed replies: it lacks {sorted(missing)}"
            )
    return read_parquet(spark, path, TYPED_ARCHIVE_SCHEMA)

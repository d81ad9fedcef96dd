"""Readers for a deployment's data directory, which stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from turnout import schemas
from turnout.sources.files import read_parquet
from turnout.sources.logs import FileLog
from turnout.sources.stores import FileStore

TABLE_SCHEMAS = {
    "feed_frames": schemas.FEED_FRAMES_SCHEMA,
    "rsvp_log": schemas.LOG_RECORDS_SCHEMA,
    "rsvp_documents": schemas.DOCUMENTS_SCHEMA,
    "rsvp_archive": schemas.TYPED_ARCHIVE_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMITS_SCHEMA,
    "saved_models": schemas.MODEL_REGISTRY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_records_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    log = FileLog(spark, table_path(data_dir, "rsvp_log"))
    return log.for_parsing(log.read())


def read_documents_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    store = FileStore(spark, table_path(data_dir, "rsvp_documents"))
    return store.for_parsing(store.read())

"""Document stores backed by a Parquet directory or a MongoDB collection.

Both return documents with ``schemas.DOCUMENTS_SCHEMA``. MongoDB requires its Spark connector
on the classpath.
"""

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import schemas
from turnout.operators.messages import with_parsed_message
from turnout.sources.files import (
    resolve_current_path,
    read_parquet,
    repartition_if_small,
)
from turnout.sources.outputs import AppendTable

_MONGO_SCHEMES = ("mongodb://", "mongodb+srv://")
_WHOLE_DOCUMENT_PIPELINE = [
    {"$project": {"doc_id": 1, "body": 1, "whole": "$$ROOT"}},
    {"$unset": "whole._id"},
]


@dataclass(frozen=True)
class FileStore:
    """Documents stored as JSON text in Parquet files."""

    spark: SparkSession
    path: str

    def _current_path(self) -> str:
        """Return the path of the latest version, since compaction writes versioned copies."""
        return resolve_current_path(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, schemas.DOCUMENTS_SCHEMA)

    def for_parsing(self, documents: DataFrame) -> DataFrame:
        """Repartition the documents if needed so that parsing uses all cores."""
        return repartition_if_small(documents, self._current_path(), "doc_id")

    @property
    def archived(self) -> AppendTable:
        """The store as a table that includes each document's source log position."""
        return AppendTable(
            self.spark, self._current_path(), schemas.ARCHIVED_DOCUMENTS_SCHEMA
        )

    def append(self, documents: DataFrame, commit_id: str) -> None:
        """Append documents exactly once."""
        self.archived.append(documents, commit_id)


@dataclass(frozen=True)
class MongoStore:
    """Documents stored in the collection at ``mongodb://host/database.collection``."""

    spark: SparkSession
    uri: str = field(repr=False)

    def read(self) -> DataFrame:
        """Read a collection written by ``append``, or a collection of raw messages.

        Each document is fetched whole as JSON text to preserve the type of every value. With schema
        inference, a single string latitude would make the connector read all latitudes as strings.
        """
        raw_df = self.spark.read.load(
            schema="_id string, doc_id string, body string, whole string",
            **{
                "aggregation.pipeline": json.dumps(_WHOLE_DOCUMENT_PIPELINE),
                **self._connection,
            },
        )
        stored_id = F.when(
            F.col("body").isNotNull(), F.col("doc_id").try_cast("bigint")
        )
        body = F.when(stored_id.isNotNull(), F.col("body")).otherwise(F.col("whole"))
        doc_id = F.coalesce(stored_id, F.xxhash64("_id"))
        return raw_df.select(doc_id.alias("doc_id"), body.alias("body"))

    def for_parsing(self, documents: DataFrame) -> DataFrame:
        """Return the documents unchanged, as the connector has already partitioned them."""
        return documents

    def append(self, documents: DataFrame, commit_id: str) -> None:
        """Upsert documents by log position, so that replaying a batch creates no duplicates.

        Fields in the message schema are stored typed and nested, so that any reader can query
        them. ``body`` preserves the original text, including all other fields.
        """
        keyed_df = with_parsed_message(documents, F.col("body")).select(
            F.concat_ws(":", *schemas.POSITION_COLUMNS).alias("_id"),
            "message.*",
            *documents.drop(*schemas.MESSAGE_SCHEMA.names).columns,
        )
        keyed_df.write.save(mode="append", operationType="replace", **self._connection)

    @property
    def _connection(self) -> dict[str, str]:
        return {"format": "mongodb", "connection.uri": self.uri}


def open_store(spark: SparkSession, location: str) -> FileStore | MongoStore:
    """Return a ``MongoStore`` for a MongoDB connection string, otherwise a ``FileStore``."""
    if location.startswith(_MONGO_SCHEMES):
        return MongoStore(spark, location)
    return FileStore(spark, location)

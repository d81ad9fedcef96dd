"""Byte-for-byte reconciliation of the feed, the log and the document store.

Messages are compared by SHA-256 digest, so 32 bytes per message are shuffled instead of the full
payload. Both sides are unioned and aggregated rather than joined, which reduces any number of
duplicates of a message to one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.joins import broadcast_if_small
from turnout.operators.messages import records_to_documents, parse_records
from turnout.operators.offsets import with_next_offset
from turnout.schemas import POSITION_COLUMNS
from turnout.session import materialize


def find_lost_frames(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Return the frames whose payload does not match the value of any log record."""
    frame_digests = frames.select(_digest("payload"), F.lit(False).alias("logged"))
    record_digests = records.select(_digest("msg_value"), F.lit(True).alias("logged"))
    unmatched_digests = (
        frame_digests.unionByName(record_digests)
        .groupBy("digest")
        .agg(F.bool_or("logged").alias("logged"))
        .filter(~F.col("logged"))
        .select("digest")
    )
    keyed_frames = frames.select("*", _digest("payload"))
    return keyed_frames.join(
        broadcast_if_small(unmatched_digests), "digest", "left_semi"
    ).drop("digest")


def reconcile_store(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare the logged and stored counts of each distinct well-formed message in the log."""
    well_formed = parse_records(records, []).filter(F.col("message").isNotNull())
    n_logged = F.col("n_logged")
    n_stored = F.col("n_stored")
    status = (
        F.when(n_stored == 0, "missing")
        .when(n_stored < n_logged, "short")
        .when(n_stored == n_logged, "matched")
        .otherwise("surplus")
    )
    return _count_logged_and_stored(well_formed, documents).withColumn("status", status)


def find_missing_documents(
    records: DataFrame, documents: DataFrame, consumer_offsets: DataFrame
) -> DataFrame:
    """Return one document for each distinct message that was consumed but never stored."""
    consumed = with_next_offset(records, consumer_offsets).filter(
        F.col("log_offset") < F.col("next_offset")
    )
    missing = (
        _count_logged_and_stored(consumed, documents)
        .filter(F.col("n_stored") == 0)
        .select(*POSITION_COLUMNS)
    )
    # Fetch and parse only the missing values.
    candidates = records.join(
        broadcast_if_small(missing), list(POSITION_COLUMNS), "left_semi"
    )
    well_formed = parse_records(candidates, ["rsvp_id"]).filter(
        F.col("message").isNotNull()
    )
    return records_to_documents(well_formed.select("*", "message.rsvp_id"))


def assign_unique_ids(new_docs: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Assign unique ids to new documents, avoiding stored ids anywhere in the id range.

    Ids are hashes of the log position. The rare collisions are resolved by rehashing.
    """
    next_id = F.xxhash64("doc_id", *POSITION_COLUMNS)
    new_docs = materialize(new_docs.withColumn("doc_id", next_id))
    while True:
        collisions = (
            new_docs.select("doc_id", F.lit(True).alias("is_new"))
            .unionByName(stored_docs.select("doc_id", F.lit(False).alias("is_new")))
            .groupBy("doc_id")
            .agg((F.bool_or("is_new") & (F.count("*") > 1)).alias("is_taken"))
            .filter("is_taken")
        )
        if collisions.isEmpty():
            return new_docs
        doc_id = F.when(F.col("is_taken"), next_id).otherwise(F.col("doc_id"))
        rehashed = new_docs.join(collisions, "doc_id", "left").withColumn(
            "doc_id", doc_id
        )
        new_docs = materialize(rehashed.drop("is_taken"))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by body, keeping the smallest id and counting the copies."""
    return (
        documents.groupBy("body")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
        .select("doc_id", "body", "n_copies")
    )


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256)).alias("digest")


def _count_logged_and_stored(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the first log position, ``n_logged`` and ``n_stored`` per distinct record value."""
    record_digests = records.select(
        _digest("msg_value"), F.struct(*POSITION_COLUMNS).alias("position")
    )
    return (
        record_digests.unionByName(
            documents.select(_digest("body")), allowMissingColumns=True
        )
        .groupBy("digest")
        .agg(
            F.min("position").alias("first"),
            F.count("position").alias("n_logged"),
            F.count_if(F.col("position").isNull()).alias("n_stored"),
        )
        .filter(F.col("n_logged") > 0)
        .select("first.*", "n_logged", "n_stored")
    )

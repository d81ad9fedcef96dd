"""Committed offsets, consumer lag and per-batch offset ranges."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.times import window_start_ms
from turnout.operators.joins import (
    MAX_INLINE_ROWS,
    broadcast_if_small,
    cross_join_small,
)
from turnout.session import materialize

COMMITTED_OFFSETS_SCHEMA = """
    consumer string, log_partition bigint, n_commits bigint, n_failed bigint, next_offset bigint,
    last_attempt_at timestamp
"""
OFFSET_RANGES_SCHEMA = """
    batch_ms bigint, log_partition bigint, from_offset bigint, until_offset bigint, n_records bigint
"""


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return a ``COMMITTED_OFFSETS_SCHEMA`` row per consumer and partition with a commit attempt.

    The latest successful commit is used, even if an earlier one had a higher offset, because that
    is where the broker would resume the consumer.
    """
    commit_order = F.when(
        F.col("failure").isNull(), F.struct("committed_at", "commit_id")
    )
    return commits.groupBy("consumer", "log_partition").agg(
        F.count("*").alias("n_commits"),
        F.count("failure").alias("n_failed"),
        F.max_by("next_offset", commit_order).alias("next_offset"),
        F.max("committed_at").alias("last_attempt_at"),
    )


def with_next_offset(df: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Add one consumer's ``next_offset`` for each row's partition, or null if it has none."""
    offsets = broadcast_if_small(
        committed_offsets.select("log_partition", "next_offset")
    )
    return df.join(offsets, "log_partition", "left")


def filter_unread_records(
    records: DataFrame,
    committed_offsets: DataFrame,
    max_inline_rows: int = MAX_INLINE_ROWS,
) -> DataFrame:
    """Return the records one consumer would read after a restart. Supports streaming DataFrames.

    In a partition with no committed offset the consumer starts from the latest offset, as of its
    last commit attempt in any partition.

    Offsets are inlined in the filter so that predicate pushdown skips consumed records. Above
    ``max_inline_rows`` partitions, only the minimum offset is inlined and a join applies the rest.
    """
    restart_micros, min_offset = committed_offsets.agg(
        F.max(F.unix_micros("last_attempt_at")), F.min("next_offset")
    ).first()
    partition = F.col("log_partition")
    offset = F.col("log_offset")
    is_new = F.col("logged_at") > F.timestamp_micros(
        F.lit(restart_micros).cast("bigint")
    )
    valid_offsets = committed_offsets.select("log_partition", "next_offset").dropna()
    start_offsets = dict(valid_offsets.take(max_inline_rows + 1))
    if len(start_offsets) <= max_inline_rows:
        predicates = (
            (partition == p) & (offset >= start) for p, start in start_offsets.items()
        )
        return records.filter(
            reduce(
                operator.or_, predicates, ~partition.isin(list(start_offsets)) & is_new
            )
        )
    candidates = with_next_offset(
        records.filter((offset >= min_offset) | is_new), committed_offsets
    )
    is_unread = F.coalesce(offset >= F.col("next_offset"), is_new)
    return candidates.filter(is_unread).select(*records.columns)


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute commit counts, offsets and lag for each consumer and known partition.

    Offsets have gaps, so lag is a count of unread records rather than a difference of offsets.
    """
    keys = ["consumer", "log_partition"]
    committed_offsets = materialize(get_committed_offsets(commits))
    end_offsets = (
        records.select("log_partition", "log_offset")
        .unionByName(
            committed_offsets.select("log_partition"), allowMissingColumns=True
        )
        .groupBy("log_partition")
        .agg(_next_offset(F.max("log_offset")).alias("end_offset"))
    )
    unread_counts = (
        records.join(
            broadcast_if_small(committed_offsets.select(*keys, "next_offset")),
            "log_partition",
        )
        .filter(F.col("log_offset") >= F.col("next_offset"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_unread"))
    )
    return (
        cross_join_small(end_offsets, committed_offsets.select("consumer").distinct())
        .join(committed_offsets, keys, "left")
        .join(unread_counts, keys, "left")
        .fillna(0, ["n_commits", "n_failed", "n_unread"])
        .withColumn(
            "n_unread", F.when(F.col("next_offset").isNotNull(), F.col("n_unread"))
        )
        .select(*keys, "n_commits", "n_failed", "next_offset", "end_offset", "n_unread")
    )


def records_to_offset_ranges(records: DataFrame, batch_interval_ms: int) -> DataFrame:
    """Map each record to an ``OFFSET_RANGES_SCHEMA`` row, assigned to a batch by arrival time."""
    return records.select(
        window_start_ms(F.col("logged_at"), batch_interval_ms).alias("batch_ms"),
        "log_partition",
        F.col("log_offset").alias("from_offset"),
        _next_offset(F.col("log_offset")).alias("until_offset"),
        F.lit(1).alias("n_records"),
    )


def merge_offset_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ``OFFSET_RANGES_SCHEMA`` rows into one per batch and partition."""
    return ranges.groupBy("batch_ms", "log_partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("n_records").alias("n_records"),
    )


def _next_offset(offset: Column) -> Column:
    """Return ``offset + 1``, capped at the maximum bigint to avoid overflow."""
    return F.coalesce(F.try_add(offset, F.lit(1)), offset)

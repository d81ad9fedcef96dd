"""Bucketed shuffle for entries of a few bytes each, with up to one entry per word in the corpus.

Per-row overhead would be several times the size of an entry, so all entries from one chunk of
documents that map to the same bucket are packed into a single row, with one binary column per field.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    iter_chunks,
    mix_hash,
    find_runs,
)

# A key owner is a document part, identified by (doc_id, part), with its key count. The summed
# fields are its input row count, its allowance of spare keys and its number of shared keys.
_COUNT_FIELDS = ("n_rows", "n_spare", "n_shared")
_OWNER_DTYPE = np.dtype(
    [("doc_id", "<i8"), *((name, "<i4") for name in ("part", "n_keys", *_COUNT_FIELDS))]
)
_KEY_FIELDS = ("keys", "doc_ids", "parts", "repeated", "owners")
_MAX_TASKS_PER_CORE = 32

KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def choose_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Choose enough buckets to meet the target bucket size, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / bucket_size)
    )


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket using its upper 32 bits."""
    return (((hashes >> 32) * n_buckets) >> 32).astype(np.min_scalar_type(n_buckets))


def packed_schema(*fields: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def pack_buckets(
    *entry_groups: tuple[np.ndarray, dict[str, np.ndarray]]
) -> pa.RecordBatch:
    """Pack entries into one row per bucket. Each group is ``(bucket ids, {field: values})``."""
    unique_buckets = np.unique(np.concatenate([buckets for buckets, _ in entry_groups]))
    columns = {"bucket": unique_buckets.astype(np.int32)}
    for buckets, fields in entry_groups:
        order = np.argsort(buckets, kind="stable")
        offsets = np.append(
            np.searchsorted(buckets[order], unique_buckets), len(buckets)
        )
        for name, values in fields.items():
            columns[name] = binary_array(
                values[order].tobytes(), offsets * values.itemsize
            )
    return pa.record_batch(columns)


def unpack_field(rows: pa.Table, field: str, dtype: DTypeLike) -> np.ndarray:
    return np.frombuffer(get_bytes_and_offsets(rows[field])[0], dtype)


def map_buckets(
    packed: DataFrame,
    n_buckets: int,
    bucket_fn: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to the rows of each bucket.

    A large corpus can have more buckets than shuffle partitions. Each task then processes several
    buckets, but holds only one in memory at a time.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_slices = (
            batch.slice(start, length)
            for batch in batches
            for start, length in zip(*find_runs(batch["bucket"].to_numpy()))
        )
        for _, rows in itertools.groupby(
            bucket_slices, lambda batch: batch["bucket"][0].as_py()
        ):
            yield bucket_fn(pa.Table.from_batches(rows))

    n_cores = packed.sparkSession.sparkContext.defaultParallelism
    partitioned = packed.repartitionById(
        min(n_buckets, _MAX_TASKS_PER_CORE * n_cores), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )


def make_key_owners(
    doc_ids: np.ndarray, parts: np.ndarray, n_keys: ArrayLike, n_spare: ArrayLike = 0
) -> np.ndarray:
    owners = np.zeros(len(doc_ids), _OWNER_DTYPE)
    owners["doc_id"], owners["part"] = doc_ids, parts
    owners["n_keys"], owners["n_spare"], owners["n_rows"] = n_keys, n_spare, 1
    return owners


def count_shared_keys(
    docs: DataFrame, keys_of: KeyExtractor, text_bytes_per_bucket: int, list_all: bool
) -> DataFrame:
    """Count the keys in each document part that occur more than once in the corpus.

    ``keys_of`` maps a chunk of ``docs`` to owners (see ``make_key_owners``) and their 64-bit keys,
    in owner order. Returns ``doc_id, part, n_shared`` for owners with at least one shared key. With
    ``list_all``, returns every owner and adds ``n_spare`` and ``n_rows`` (its input row count).

    Only 32 bits of a key are compared within its bucket, so collisions may slightly inflate
    ``n_shared``, but it never undercounts. Keys are deduplicated within each chunk before the
    shuffle to avoid bucket skew.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = choose_bucket_count(docs.sparkSession, n_bytes, text_bytes_per_bucket)
    partition_fn = partial(_partition_keys, keys_of, n_buckets, list_all)
    packed = docs.mapInArrow(partition_fn, packed_schema(*_KEY_FIELDS))
    partial_counts = map_buckets(
        packed,
        n_buckets,
        partial(_count_shared_in_bucket, n_buckets),
        packed_schema("owners"),
    )
    schema = ", ".join(
        ["doc_id long", *(f"{name} int" for name in ("part", *_COUNT_FIELDS))]
    )
    owner_counts = map_buckets(
        partial_counts, n_buckets, _aggregate_owner_counts, schema
    )
    return owner_counts if list_all else owner_counts.drop("n_rows", "n_spare")


def _partition_keys(
    keys_of: KeyExtractor,
    n_buckets: int,
    list_all: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        owners, keys = keys_of(chunk)
        owner_indices = np.repeat(np.arange(len(owners)), owners["n_keys"])
        is_duplicate = _duplicate_mask(keys)
        owners["n_shared"] = np.bincount(
            owner_indices[is_duplicate], minlength=len(owners)
        )
        singleton_keys = keys[~is_duplicate]
        owner_indices = owner_indices[~is_duplicate]
        duplicate_keys = np.unique(keys[is_duplicate])
        output_owners = owners if list_all else owners[owners["n_shared"] > 0]
        salted_hashes = mix_hash(
            output_owners["doc_id"] + np.arange(len(output_owners))
        )
        entries = {
            "keys": singleton_keys.astype(np.uint32),
            "doc_ids": owners["doc_id"][owner_indices],
            "parts": owners["part"][owner_indices],
        }
        yield pack_buckets(
            (assign_buckets(singleton_keys, n_buckets), entries),
            (
                assign_buckets(duplicate_keys, n_buckets),
                {"repeated": duplicate_keys.astype(np.uint32)},
            ),
            (assign_buckets(salted_hashes, n_buckets), {"owners": output_owners}),
        )


def _count_shared_in_bucket(n_buckets: int, rows: pa.Table) -> pa.RecordBatch:
    """Count shared keys per owner within one bucket, then rebucket the partial counts by owner."""
    keys = unpack_field(rows, "keys", np.uint32)
    is_shared = _duplicate_mask(
        np.append(keys, unpack_field(rows, "repeated", np.uint32))
    )[: len(keys)]
    doc_ids = unpack_field(rows, "doc_ids", np.int64)[is_shared]
    parts = unpack_field(rows, "parts", np.int32)[is_shared]
    starts, n_shared = find_runs(doc_ids, parts)
    shared_counts = make_key_owners(doc_ids[starts], parts[starts], 0)
    shared_counts["n_rows"], shared_counts["n_shared"] = 0, n_shared
    owners = _sum_by_owner(
        np.append(unpack_field(rows, "owners", _OWNER_DTYPE), shared_counts)
    )
    owner_hashes = mix_hash(mix_hash(owners["doc_id"]) + mix_hash(owners["part"]))
    return pack_buckets((assign_buckets(owner_hashes, n_buckets), {"owners": owners}))


def _aggregate_owner_counts(rows: pa.Table) -> pa.RecordBatch:
    owners = _sum_by_owner(unpack_field(rows, "owners", _OWNER_DTYPE))
    return pa.record_batch(
        {name: owners[name].copy() for name in ("doc_id", "part", *_COUNT_FIELDS)}
    )


def _sum_by_owner(owners: np.ndarray) -> np.ndarray:
    owners = owners[np.lexsort((owners["part"], owners["doc_id"]))]
    starts, _ = find_runs(owners["doc_id"], owners["part"])
    sums = owners[starts]
    for name in _COUNT_FIELDS:
        sums[name] = np.add.reduceat(owners[name], starts)
    return sums


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of keys that appear more than once."""
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_duplicate

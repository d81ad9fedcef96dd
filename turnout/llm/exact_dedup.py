"""Exact deduplication using Patricia tries.

1. Map-side combine: each task inserts its full texts into a trie whose terminal nodes hold the
   preferred id and the row count. When the trie exceeds its memory budget, its largest subtree is
   spilled to the shuffle. Even a heavily skewed text is thus emitted at most once per spill.
2. Merge: the terminals are partitioned by a hash of length and content, and merged in a second
   trie. They are sorted by subtree, so only one subtree per partition is in memory at a time.
3. Each terminal's result is propagated back to its documents, without the text.

Hashes are only used for partitioning. Texts are compared for equality byte by byte.
"""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.arrays import iter_chunks
from turnout.llm.tables import (
    broadcast_if_small,
    join_as_struct,
    materialize,
    text_or_empty,
)
from turnout.llm.trie import PatriciaTrie

TRIE_BYTES = 64 * 2**20

# A row represents a document or, if group_size is set, a terminal node from a map task.
_COMMON_FIELDS = [
    (name, pa.int64()) for name in ("terminal_no", "row_no", "doc_id", "group_size")
]
_SPILL_SCHEMA = pa.schema(
    [*_COMMON_FIELDS, ("route", pa.int64()), ("key", pa.binary())]
)
_MERGED_SCHEMA = pa.schema([*_COMMON_FIELDS, ("text_sha256", pa.string())])


@dataclass
class _DuplicateGroup:
    """Aggregation state for one text. ``owner`` is the minimum priority key, ending in the id."""

    owner: tuple
    size: int
    route: int
    terminal_nos: list[int]

    def as_rows(self, **extra_fields: object) -> Iterator[dict]:
        *_, row_no, doc_id = self.owner
        row = {
            "row_no": row_no,
            "doc_id": doc_id,
            "group_size": self.size,
            **extra_fields,
        }
        return (
            {"terminal_no": terminal_no, **row} for terminal_no in self.terminal_nos
        )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Among rows with byte-identical text, the one with the smallest or largest id is kept. Null and
    empty texts are treated as equal, and null ids rank last. Repeated rows all count towards
    ``group_size``, and exactly one row per group is marked ``kept``, even when ids tie.
    """
    sign = {"smallest": 1, "largest": -1}[keep]
    content = text_or_empty().cast("binary")
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"),
        _route(content).alias("route"),
        content.alias("content"),
    )
    merged = (
        # Sort so that row and terminal numbers are deterministic across task retries.
        hashed_docs.sortWithinPartitions("doc_id", "route", "content")
        .mapInArrow(
            partial(_deduplicate_partition, sign, trie_bytes),
            from_arrow_schema(_SPILL_SCHEMA),
        )
        .repartition("route")
        .sortWithinPartitions(F.pmod("route", 256))
        .mapInArrow(partial(_merge, sign), from_arrow_schema(_MERGED_SCHEMA))
    )
    is_group_row = F.col("group_size").isNotNull()
    group_result = F.when(
        is_group_row, F.struct("row_no", "doc_id", "group_size", "text_sha256")
    )
    return (
        merged.withColumn(
            "owner", F.max(group_result).over(Window.partitionBy("terminal_no"))
        )
        .where(~is_group_row)
        .select(
            "doc_id",
            F.col("owner.doc_id").alias("keep_id"),
            "owner.group_size",
            (F.col("row_no") == F.col("owner.row_no")).alias("kept"),
            "owner.text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each text, with all its columns."""
    duplicates = materialize(
        find_exact_duplicates(docs, keep)
        .where(~F.col("kept"))
        .select(
            F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias("copy"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("ties"),
        )
        .distinct(),
        "exact-copies",
    )
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    join_key = {"copy": F.struct(F.col("doc_id").cast("long").alias("doc_id"), digest)}
    kept_docs = join_as_struct(
        docs, join_key, broadcast_if_small(duplicates), "left_anti"
    ).select("row.*")
    tied_keys = duplicates.where("ties")
    if tied_keys.isEmpty():
        return kept_docs
    tied_docs = join_as_struct(
        docs, join_key, broadcast_if_small(tied_keys), "left_semi"
    )
    return kept_docs.union(tied_docs.dropDuplicates(["copy"]).select("row.*"))


def _route(content: Column) -> Column:
    """Hash length and content into a partition key, whose low byte selects the trie subtree."""
    return F.xxhash64(F.octet_length(content), content)


def _upsert_group(
    trie: PatriciaTrie, key: bytes, route: int, priority: tuple, size: int
) -> _DuplicateGroup:
    node = trie.terminal(key)
    if node.value is None:
        node.value = _DuplicateGroup(priority, 0, route, [])
    node.value.owner = min(node.value.owner, priority)
    node.value.size += size
    return node.value


def _priority_key(sign: int, doc_id: int | None, row_no: int) -> tuple:
    return doc_id is None, sign * (doc_id or 0), row_no, doc_id


def _deduplicate_partition(
    sign: int, trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()
    row_counter = itertools.count(TaskContext.get().partitionId() << 33)

    def spill(target_bytes: int) -> Iterator[pa.RecordBatch]:
        while trie.n_bytes > target_bytes:
            [(largest_subtree, _)] = trie.subtree_bytes.most_common(1)
            rows = [
                row
                for key, group in trie.pop_subtree(largest_subtree)
                for row in group.as_rows(route=group.route, key=key)
            ]
            yield pa.RecordBatch.from_pylist(rows, _SPILL_SCHEMA)

    for chunk in iter_chunks(batches, trie_bytes // 16):
        doc_rows = []
        for doc_id, route, content in zip(*chunk.to_pydict().values()):
            row_no = next(row_counter)
            key = bytes([route % 256]) + content
            group = _upsert_group(
                trie, key, route, _priority_key(sign, doc_id, row_no), 1
            )
            [terminal_no] = group.terminal_nos = group.terminal_nos or [row_no]
            doc_rows.append(
                {
                    "terminal_no": terminal_no,
                    "row_no": row_no,
                    "doc_id": doc_id,
                    "route": row_no,
                }
            )
        yield pa.RecordBatch.from_pylist(doc_rows, _SPILL_SCHEMA)
        yield from spill(trie_bytes)
    yield from spill(0)


def _merge(sign: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
    for merged in itertools.batched(_merge_subtrees(sign, rows), 10_000):
        yield pa.RecordBatch.from_pylist(merged, _MERGED_SCHEMA)


def _merge_subtrees(sign: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Merge terminal rows into final group results, passing document rows through unchanged."""
    trie = PatriciaTrie()
    for subtree, subtree_rows in itertools.groupby(
        rows, lambda row: row["route"] % 256
    ):
        for row in subtree_rows:
            if row["group_size"] is None:
                yield row
                continue
            priority = _priority_key(sign, row["doc_id"], row["row_no"])
            group = _upsert_group(
                trie, row["key"], row["route"], priority, row["group_size"]
            )
            group.terminal_nos.append(row["terminal_no"])
        if trie.n_bytes:
            for key, group in trie.pop_subtree(subtree):
                yield from group.as_rows(
                    text_sha256=hashlib.sha256(key[1:]).hexdigest()
                )

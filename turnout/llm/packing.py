"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Documents in one sequence attend to each other. Duplicates in a sequence teach the model to copy,
and documents from the same source reduce batch diversity, so both are treated as conflicts.

Pieces are hash-partitioned into groups of a few thousand, which distributes even a skewed source or
cluster evenly. Each group is packed independently. Pieces that are long or have many conflicts are
packed first, because they would not fit into any open bin later.
"""

import bisect
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turnout.llm.tables import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 4096

_DUPLICATES_PER_BUNDLE = 64
_PIECE_COLUMNS = ("doc_id", "piece", "token_start", "n_tokens", "source", "cluster_id")


def pack_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign every token of ``(doc_id, n_tokens, source, cluster_id)`` to exactly one bin.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Returns one
    row per piece: ``doc_id, piece, token_start, n_tokens, source, cluster_id, bin_id, bin_offset``.
    No bin contains two pieces with the same source or the same cluster.

    A null source or cluster never conflicts, so an all-null column disables that constraint. A
    document with a null or non-positive length yields one piece with 0 tokens and no bin. Duplicate
    rows and rows with a null id are packed normally. Ties are broken by the smaller id and the
    older bin, and the result is independent of input partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    n_pieces = F.greatest(F.ceil(F.col("length") / capacity), F.lit(1))
    doc_sizes = materialize(
        docs.groupBy("doc_id", length, "source", "cluster_id").count(), "token-counts"
    )
    total_pieces = doc_sizes.agg(F.sum(n_pieces * F.col("count"))).first()[0] or 1

    token_start = F.col("piece") * capacity
    bundle_starts = F.sequence(
        F.lit(0), F.col("count") - 1, F.lit(_DUPLICATES_PER_BUNDLE)
    )
    pieces = (
        doc_sizes.withColumn("piece", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
        .withColumn("first_copy", F.explode(bundle_starts))
        .withColumns(
            {
                "token_start": token_start,
                "n_tokens": F.least(F.col("length") - token_start, F.lit(capacity)),
                "count": F.least(
                    F.col("count") - F.col("first_copy"), F.lit(_DUPLICATES_PER_BUNDLE)
                ),
            }
        )
    )
    group_id = F.pmod(
        F.xxhash64(*_PIECE_COLUMNS, "first_copy"),
        math.ceil(total_pieces / pieces_per_group),
    )
    schema = (
        pieces.select(*_PIECE_COLUMNS)
        .schema.add("bin_id", LongType())
        .add("bin_offset", LongType())
    )
    return (
        pieces.select(*_PIECE_COLUMNS, "count", group_id.alias("group"))
        .groupBy("group")
        .applyInArrow(lambda table: _pack_group(capacity, table), schema)
    )


def pack_best_fit(
    sizes: list[int],
    source_bitmaps: list[int],
    cluster_bitmaps: list[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Return the bin id and offset of each piece, given its size and conflict bitmaps.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough
    space and skips bins whose source or cluster bitmap overlaps the piece's.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins, assignments = 0, []
    for size, source, cluster in zip(sizes, source_bitmaps, cluster_bitmaps):
        for i in range(bisect.bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[i]
            if not (bin_sources & source or bin_clusters & cluster):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            bin_sources = 0
            bin_clusters = 0
            n_bins += 1
        assignments.append((bin_id, capacity - remaining))
        if remaining > size:
            updated_bin = (
                remaining - size,
                bin_id,
                bin_sources | source,
                bin_clusters | cluster,
            )
            bisect.insort(open_bins, updated_bin)
    return assignments


def _build_conflict_bitmaps(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's bitmap and conflict count. Only repeated non-null values get a bit."""
    codes = (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    n_conflicts = np.bincount(codes) - 1
    n_conflicts[0] = 0
    bitmaps = np.zeros(len(n_conflicts), object)
    bitmaps[n_conflicts > 0] = [
        1 << bit for bit in range(np.count_nonzero(n_conflicts))
    ]
    return bitmaps[codes], n_conflicts[codes]


def _pack_group(capacity: int, bundles: pa.Table) -> pa.Table:
    expanded = bundles.take(np.arange(len(bundles)).repeat(bundles["count"]))
    pieces = expanded.sort_by([(name, "ascending") for name in _PIECE_COLUMNS])
    sizes = pieces["n_tokens"].to_numpy()
    source_bitmaps, n_source_conflicts = _build_conflict_bitmaps(pieces["source"])
    cluster_bitmaps, n_cluster_conflicts = _build_conflict_bitmaps(pieces["cluster_id"])
    priority = sizes / capacity + (n_source_conflicts + n_cluster_conflicts) / len(
        pieces
    )
    order = np.argsort(-priority, kind="stable")
    order = order[sizes[order] > 0]
    packed = pack_best_fit(
        *(
            values[order].tolist()
            for values in (sizes, source_bitmaps, cluster_bitmaps)
        ),
        capacity
    )

    local_bin_ids, offsets = assignments = np.zeros((2, len(pieces)), np.int64)
    assignments[:, order] = np.transpose(packed)
    bin_ids = pieces["group"].to_numpy() << 32 | local_bin_ids
    return (
        pieces.select(_PIECE_COLUMNS)
        .append_column("bin_id", pa.array(bin_ids, mask=sizes == 0))
        .append_column("bin_offset", pa.array(offsets, mask=sizes == 0))
    )

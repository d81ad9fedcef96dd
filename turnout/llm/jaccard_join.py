"""Exact n-gram Jaccard similarity self-join using parity sketches (see ``parity``).

1. Prefilter: a document with enough unique signatures (sketch blocks) cannot have a match. This
   eliminates most documents.
2. Index: the remaining texts are deduplicated and bucketed by their rarest signatures. Similar
   texts share at least one bucket.
3. Verify: texts that share a bucket are partitioned into tiles of bounded size. Each tile filters
   its candidates by sketch Hamming distance, verifies the rest, and returns a spanning forest.

Texts already in the same component are never compared. Very large groups of near-duplicates are
first merged in a few linear-cost passes, which avoids generating all their pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.arrays import iter_chunks
from turnout.llm.buckets import count_shared_keys, make_key_owners
from turnout.llm.components import EDGE_SCHEMA, connected_components
from turnout.llm.parity import ShingleSets, SimilarityConfig
from turnout.llm.tables import (
    Store,
    broadcast_if_small,
    select_id_and_text,
    join_as_struct,
    salted_join,
    scratch_tables,
    materialize,
    with_block,
)

BLOCK_SHINGLES = 250_000

_TEXT_BYTES_PER_BUCKET = 12 * 2**20
# Fixed overhead added to each text's shingle count, to bound the number of texts per block.
_SHINGLES_PER_TEXT = 100
# Buckets larger than this many blocks are hot, and benefit from a linear-cost pass first.
_HOT_BUCKET_BLOCKS = 4
# In the prefilter, ``part`` is encoded as 4 * the shingle set size + one of these tags.
_OWN_BAND, _WITHOUT_ID, _GUEST = range(3)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each input row.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the
    shingle size yields a single shingle of all its words. A text with no words matches nothing.
    ``component_id`` is the smallest id in the connected component of similar texts. Rows with the
    same id share a component. Rows with a null id are not compared and have a null component.

    ``block_shingles`` bounds task memory and does not affect the result.
    """
    texts = select_id_and_text(docs)
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        extract_keys = partial(_extract_prefilter_keys, similarity)
        key_counts = store(
            count_shared_keys(
                texts, extract_keys, _TEXT_BYTES_PER_BUCKET, list_all=True
            )
        )
        is_candidate = (F.col("n_shared") > F.col("n_spare")) | (F.col("n_rows") > 1)
        candidate_ids = broadcast_if_small(
            key_counts.filter(is_candidate).select("doc_id")
        )
        nodes, duplicate_edges = _deduplicate_texts(
            texts.join(candidate_ids, "doc_id", "left_semi"), store
        )
        edge_dfs = _find_similarity_edges(nodes, similarity, block_shingles, store)
        components = connected_components(
            reduce(DataFrame.union, edge_dfs, duplicate_edges), store
        )

        tag = F.col("part") % 4
        shingle_counts = key_counts.filter(tag != _GUEST).select(
            F.when(tag != _WITHOUT_ID, F.col("doc_id")).alias("doc_id"),
            F.shiftright("part", 2).cast("long").alias("n_shingles"),
            F.explode(F.sequence(F.lit(1), "n_rows")),
        )
        result = shingle_counts.join(
            components, F.col("doc_id") == F.col("member"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        return materialize(result, "near-copies")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return, unchanged, the rows whose id is null or the smallest in their component."""
    duplicates = find_near_duplicates(docs, similarity).filter(
        F.col("doc_id") != F.col("component_id")
    )
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"))
    return join_as_struct(
        docs, {"doc_id": F.col("doc_id")}, duplicate_ids, "left_anti"
    ).select("row.*")


def _extract_prefilter_keys(
    similarity: SimilarityConfig, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    sets = ShingleSets(docs["text"], similarity)
    signatures = sets.signatures()
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()
    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    parts = 4 * sets.sizes + np.where(has_id, _OWN_BAND, _WITHOUT_ID)
    rows = signatures.rows
    empty_rows = np.flatnonzero(sets.sizes == 0)
    key_owners = make_key_owners(
        doc_ids[rows],
        np.where(signatures.is_guest, 4 * sets.sizes[rows] + _GUEST, parts[rows]),
        n_keys=signatures.counts,
        n_spare=signatures.counts - signatures.n_needed,
    )
    return (
        np.append(
            key_owners, make_key_owners(doc_ids[empty_rows], parts[empty_rows], 0)
        ),
        signatures.values,
    )


def _deduplicate_texts(texts: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return a ``node`` per distinct text with its smallest id, and edges from its duplicates."""
    has_words = F.col("text").rlike(r"[^ \t-\r]")
    hashed_texts = store(
        texts.filter(has_words).withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    nodes = store(
        hashed_texts.groupBy("digest", "text")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    duplicate_groups = nodes.filter(F.col("n_rows") > 1).select(
        "digest", "n_rows", "doc_id"
    )
    members = hashed_texts.select("digest", F.col("doc_id").alias("a"))
    return nodes, salted_join(members, duplicate_groups, ["digest"], "a").selectExpr(
        "a", "doc_id AS b"
    )


def _find_similarity_edges(
    nodes: DataFrame, similarity: SimilarityConfig, block_shingles: int, store: Store
) -> list[DataFrame]:
    """Return DataFrames of verified edges that give the same components as all similar pairs."""

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return (
            tiles.join(nodes.select("node", "text"), "node")
            .groupBy(
                F.least("block", "other_block"), F.greatest("block", "other_block")
            )
            .applyInArrow(lambda tile: _join_tile(similarity, tile), EDGE_SCHEMA)
        )

    postings = store(_select_rarest_blocks(nodes, similarity, store))
    weight = F.col("size") + _SHINGLES_PER_TEXT
    edge_dfs, prev_n_hot_components = [], float("inf")
    while True:
        postings = store(_filter_unresolved_buckets(postings, store))
        primary_buckets = store(
            postings.groupBy("node", "component", "size").agg(
                F.max(F.struct("volume", "signature")).alias("home")
            )
        )
        hot_nodes = primary_buckets.filter(
            F.col("home.volume") > _HOT_BUCKET_BLOCKS * block_shingles
        )
        n_hot_components = hot_nodes.select("component").distinct().count()
        if not 0 < 2 * n_hot_components <= prev_n_hot_components:
            break
        # Compare each hot node within one block of its largest bucket, re-randomized on each pass.
        randomized = hot_nodes.withColumn(
            "draw", F.xxhash64(F.lit(len(edge_dfs)), "node")
        )
        blocks = store(
            with_block(randomized, weight, block_shingles, ["home", "draw"], store)
        )
        edge_dfs.append(
            store(compare_tiles(_tiles(postings, blocks, across_blocks=False)))
        )
        merged = connected_components(edge_dfs[-1], store).withColumnRenamed(
            "member", "component"
        )
        postings = store(
            postings.join(merged, "component", "left").withColumn(
                "component", F.coalesce("component_id", "component")
            )
        )
        prev_n_hot_components = n_hot_components

    blocks = store(
        with_block(
            primary_buckets,
            weight,
            block_shingles,
            ["home", "component", "node"],
            store,
        )
    )
    return [*edge_dfs, compare_tiles(_tiles(postings, blocks, across_blocks=True))]


def _select_rarest_blocks(
    nodes: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return postings for each sketch's ``n_needed`` rarest signatures, omitting unshared ones."""
    signatures = store(
        nodes.select("node", "doc_id", "text").mapInArrow(
            partial(_compute_signatures, similarity),
            "node long, component long, size long, is_guest boolean, n_spare long, signature long",
        )
    )
    counts = signatures.groupBy("signature").agg(F.count("*").alias("n_rows"))
    shared_signatures = store(counts.filter(F.col("n_rows") > 1))
    frequency_window = Window.partitionBy("node", "is_guest").orderBy(
        F.desc("n_rows"), "signature"
    )
    return (
        salted_join(signatures, shared_signatures, ["signature"], "node")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") > F.col("n_spare"))
        .select("signature", "node", "component", "size")
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for nodes in iter_chunks(batches):
        sets = ShingleSets(nodes["text"], similarity)
        signatures = sets.signatures()
        sketches = {
            "node": nodes["node"].to_numpy()[signatures.rows],
            "component": nodes["doc_id"].to_numpy()[signatures.rows],
            "size": sets.sizes[signatures.rows],
            "is_guest": signatures.is_guest,
            "n_spare": signatures.counts - signatures.n_needed,
        }
        columns = {
            name: np.repeat(values, signatures.counts)
            for name, values in sketches.items()
        }
        yield pa.record_batch(columns | {"signature": signatures.values.view(np.int64)})


def _filter_unresolved_buckets(postings: DataFrame, store: Store) -> DataFrame:
    """Keep postings whose bucket spans multiple components, and add the bucket's ``volume``.

    Near-duplicates share many buckets, so buckets with identical members are deduplicated.
    """
    postings = postings.select("signature", "node", "component", "size")
    buckets = postings.groupBy("signature").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("size") + _SHINGLES_PER_TEXT).alias("volume"),
        (F.min("component") < F.max("component")).alias("is_open"),
        F.min("node").alias("first_member"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    unresolved_buckets = store(
        buckets.filter("is_open")
        .groupBy("first_member", "members", "n_rows", "volume")
        .agg(F.min("signature").alias("signature"))
        .drop("first_member", "members")
    )
    return salted_join(postings, unresolved_buckets, ["signature"], "node").drop(
        "n_rows"
    )


def _tiles(postings: DataFrame, blocks: DataFrame, across_blocks: bool) -> DataFrame:
    """Assign texts to tiles, replicating each text once per block it must be compared against."""
    block_postings = postings.join(
        broadcast_if_small(blocks.select("node", "block")), "node"
    )
    if across_blocks:
        sole_component = F.when(
            F.min("component") == F.max("component"), F.min("component")
        )
        signature_blocks = (
            block_postings.groupBy("signature", "block")
            .agg(sole_component.alias("sole_component"))
            .groupBy("signature", "sole_component")
            .agg(F.collect_list("block").alias("blocks"))
        )
        tile_postings = (
            block_postings.join(signature_blocks, "signature")
            .filter(~F.col("component").eqNullSafe(F.col("sole_component")))
            .withColumn("other_block", F.explode("blocks"))
        )
    else:
        tile_postings = block_postings.withColumn("other_block", F.col("block"))
    return tile_postings.groupBy("node", "component", "block", "other_block").agg(
        F.collect_list("signature").alias("signatures")
    )


def _join_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Run the similarity join within a single block or between two blocks."""
    sets = ShingleSets(tile["text"], similarity)
    texts = tile["text"].cast(pa.large_binary())
    sketches = sets.folded_sketches()
    blocks = tile["block"].to_numpy()
    is_single_block = blocks.min() == blocks.max()
    components = tile["component"].to_numpy().copy()
    edges = []
    for row, candidates in enumerate(
        _iter_earlier_candidates(tile["signatures"].to_pylist())
    ):
        candidates = candidates[components[candidates] != components[row]]
        candidates = candidates[is_single_block | (blocks[candidates] != blocks[row])]
        max_distances = similarity.max_difference(
            sets.sizes[candidates] + sets.sizes[row]
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[distances <= max_distances]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            difference = len(
                np.setxor1d(sets[row], sets[candidate], assume_unique=True)
            )
            if difference > similarity.max_difference(
                sets.sizes[row] + sets.sizes[candidate]
            ):
                continue
            if similarity.holds_for(texts[row].as_py(), texts[candidate].as_py()):
                edges.append((components[row], components[candidate]))
                components[components == components[row]] = components[candidate]
                candidates = candidates[components[candidates] != components[row]]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _iter_earlier_candidates(
    signatures_by_row: list[list[int]],
) -> Iterator[np.ndarray]:
    """For each row, yield the indices of earlier rows that share a signature with it."""
    bitmap_by_signature: dict[int, int] = {}
    for row, signatures in enumerate(signatures_by_row):
        candidate_bitmap, row_bit = 0, 1 << row
        for signature in signatures:
            bitmap = bitmap_by_signature.get(signature, 0)
            candidate_bitmap |= bitmap
            bitmap_by_signature[signature] = bitmap | row_bit
        packed_bits = np.frombuffer(
            candidate_bitmap.to_bytes(row // 8 + 1, "little"), np.uint8
        )
        yield np.flatnonzero(np.unpackbits(packed_bits, count=row, bitorder="little"))

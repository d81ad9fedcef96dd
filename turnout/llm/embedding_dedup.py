"""Near-duplicate detection on embeddings, partitioned into spherical k-means cells.

Identical vectors are first deduplicated into a single point. Each point is then assigned to the
cells of its nearest centroids (multi-probe), so neighbours across a cell boundary are still
compared. Each cell is split into blocks, and each pair of blocks (a tile) is compared with one
matrix multiplication. A tile emits neighbour counts and a spanning forest instead of every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.arrays import list_array
from turnout.llm.components import connected_components, find_local_components
from turnout.llm.tables import (
    Store,
    sample_by_hash,
    salted_join,
    scratch_tables,
    materialize,
)

_POINTS_PER_MATMUL = 1024


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into k-means cells.

    One centroid is used per ``points_per_cell`` points of the most frequent label, up to
    ``max_cells``. Centroids are fitted on a sample of ``sample_per_cell`` points per cell. Raising
    ``probes`` improves recall, and probing every cell makes the search exact. ``block_points``
    bounds task memory and does not affect the result.
    """

    points_per_cell: int = 256
    max_cells: int = 4096
    sample_per_cell: int = 32
    n_iterations: int = 8
    probes: int = 5
    block_points: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.93, config: CellConfig = CellConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``(vec_id, embedding, label)`` row.

    Two vectors are linked if they have the same label and dimension, share a cell, and have a
    double-precision cosine similarity of at least ``min_cosine``. ``n_links`` is the number of
    other rows linked directly, and ``component_id`` is the smallest id in the connected component.
    The row with that id is marked ``kept``.

    A row has no links if its id or label is null, or if its vector is null, all zeros, or contains
    a null or non-finite element. Rows with a null id are kept and have a null component. Duplicate
    rows count as linked to each other, and rows with the same id belong to the same component.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    ).eqNullSafe(True)
    hash_cols = (
        F.xxhash64(F.lit(seed), "label", "embedding").alias(seed) for seed in "ab"
    )
    vectors = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.struct(*hash_cols).alias("digest"),
    )
    with scratch_tables(embeddings.sparkSession, "embedding-dedup") as store:
        points = store(
            vectors.groupBy("digest", "label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows"))
            .withColumn("point", F.monotonically_increasing_id())
        )
        matches = store(
            _tiles(points, config, store)
            .groupBy("label", "length", "cell", "low_block", "high_block")
            .applyInArrow(
                lambda tile: _compare_tile(min_cosine, tile),
                "point long, n_near long, a long, b long",
            )
        )
        degrees = matches.groupBy("point").agg(F.sum("n_near").alias("n_near"))
        point_stats = store(
            points.drop("label", "embedding").join(degrees, "point", "left")
        )
        n_links = F.coalesce("n_near", F.lit(0)) + F.col("n_rows") - 1
        valid_rows = store(
            salted_join(
                vectors.select("vec_id", "digest"), point_stats, ["digest"], "vec_id"
            ).select("vec_id", "first_id", n_links.alias("n_links"))
        )
        edges = matches.select("a", "b").union(valid_rows.select("vec_id", "first_id"))
        components = connected_components(edges, store).withColumnRenamed(
            "member", "vec_id"
        )

        invalid_rows = embeddings.filter(~is_valid).select(
            F.col("vec_id").cast("long"), F.lit(0)
        )
        component_id = F.coalesce("component_id", "vec_id")
        result = (
            valid_rows.drop("first_id")
            .union(invalid_rows)
            .join(components, "vec_id", "left")
            .withColumn("component_id", component_id)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )
        return materialize(result, "near-vectors")


def spherical_k_means(
    unit_vectors: np.ndarray, n_cells: int, n_iterations: int
) -> np.ndarray:
    """Fit unit-norm centroids to unit vectors, which must already be in random order."""
    centroids = unit_vectors[:n_cells].copy()
    for _ in range(n_iterations):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0],
            unit_vectors,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    chunks = np.array_split(unit_vectors, len(unit_vectors) // _POINTS_PER_MATMUL + 1)
    return np.concatenate(
        [
            np.argpartition(chunk @ centroids.T, -k)[:, -k:].astype(np.int32)
            for chunk in chunks
        ]
    )


def _units(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize embeddings of the same dimension, rescaling them first to avoid overflow."""
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    return ((int(dim), rows.filter(dims == dim)) for dim in np.unique(dims))


def _fit_centroids(points: DataFrame, config: CellConfig) -> dict[int, np.ndarray]:
    """Fit centroids for each embedding dimension found in a sample of the points."""
    max_label_count = (
        points.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    n_cells = min(math.ceil(max_label_count / config.points_per_cell), config.max_cells)
    sample = sample_by_hash(points, "digest", n_cells * config.sample_per_cell)
    return {
        dim: spherical_k_means(_units(rows), n_cells, config.n_iterations)
        for dim, rows in _group_by_dimension(sample.select("embedding").toArrow())
    }


def _assign_cells(
    centroids: Broadcast, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim, points in _group_by_dimension(batch):
            dim_centroids = centroids.value.get(dim, np.zeros((1, dim)))
            nearest = _find_nearest_centroids(_units(points), dim_centroids, probes)
            counts = np.full(len(points), nearest.shape[1])
            yield points.append_column("cells", list_array(nearest.ravel(), counts))


def _tiles(points: DataFrame, config: CellConfig, store: Store) -> DataFrame:
    """Assign points to tiles, replicating each point once per block in each of its cells."""
    centroids = points.sparkSession.sparkContext.broadcast(
        _fit_centroids(points, config)
    )
    points = points.drop("digest").withColumn("length", F.size("embedding"))
    schema = points.withColumn("cells", F.lit(None).cast("array<int>")).schema
    assigned = store(
        points.mapInArrow(partial(_assign_cells, centroids, config.probes), schema)
    )
    members = assigned.withColumnRenamed("n_rows", "weight").withColumn(
        "cell", F.explode("cells")
    )
    cell_keys = ["label", "length", "cell"]
    cell_sizes = store(members.groupBy(cell_keys).agg(F.count("*").alias("n_rows")))
    n_blocks = F.ceil(F.col("n_rows") / config.block_points)
    return (
        salted_join(members, cell_sizes, cell_keys, "point")
        .withColumn("block", F.pmod(F.xxhash64("cell", "point"), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn("low_block", F.least("block", "other_block"))
        .withColumn("high_block", F.greatest("block", "other_block"))
        .drop("n_rows", "other_block")
    )


def _compare_tile(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Return each linked point's weighted degree and an edge to its component root in the tile."""
    unit_vectors = _units(tile)
    blocks = tile["block"].to_numpy()
    cell, low, high = (
        tile[name][0].as_py() for name in ("cell", "low_block", "high_block")
    )
    left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if low == high:
        is_match = np.triu(is_match, 1)

    # To avoid double counting, count each pair only in the lowest-numbered cell it shares.
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    has_match = is_match.any(axis=1)
    left, is_match = left[has_match], is_match[has_match]
    for left_cells in np.where(cells[left] < cell, cells[left], -1).T:
        for right_cells in cells[right].T:
            is_match &= left_cells[:, None] != right_cells

    a, b = (side[indices] for side, indices in zip((left, right), np.nonzero(is_match)))
    weights = tile["weight"].to_numpy()
    ids = tile["first_id"].to_numpy()
    degrees = np.bincount(a, weights[b], len(tile)) + np.bincount(
        b, weights[a], len(tile)
    )
    linked, roots = find_local_components(a, b)
    return pa.table(
        {
            "point": tile["point"].to_numpy()[linked],
            "n_near": degrees[linked].astype(np.int64),
            "a": ids[linked],
            "b": ids[roots],
        }
    )

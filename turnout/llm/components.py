"""Connected components by iterative edge contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.tables import Store

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "a long, b long"


def connected_components(
    edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each vertex (``member``) with the smallest id in its component, ignoring self-loops.

    Each task contracts its partition of the ``(a, b)`` edges into trees. Trees that share a vertex
    are connected in the next level's much smaller graph, until no edges remain. Edges are range
    partitioned, so those of a high-degree vertex are split across tasks like any other range.
    """
    edges = store(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    min_tasks = edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    while n_edges := edges.count():
        n_tasks = max(math.ceil(n_edges / edges_per_task), 1 if levels else min_tasks)
        endpoint_hashes = [
            F.xxhash64(F.lit(len(levels)), endpoint) for endpoint in ("a", "b")
        ]
        level = store(
            edges.repartitionByRange(
                n_tasks, F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
            )
            .mapInArrow(_contract_edges, "member long, root long")
            .groupBy("member")
            .agg(
                F.min("root").alias("component_id"),
                F.collect_set("root").alias("roots"),
            )
        )
        levels.append(level.drop("roots"))
        edges = (
            level.select(
                F.col("component_id").alias("a"), F.explode("roots").alias("b")
            )
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )

    components = levels.pop() if levels else edges.toDF("member", "component_id")
    for level in reversed(levels):
        parent_components = components.toDF("component_id", "smallest")
        components = level.join(parent_components, "component_id", "left").select(
            "member", F.coalesce("smallest", "component_id").alias("component_id")
        )
    return components


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertex ids in edges ``(a, b)`` and the smallest id in each vertex's component."""
    vertex_ids, endpoint_indices = np.unique(np.append(a, b), return_inverse=True)
    roots = np.arange(len(vertex_ids))
    a, b = endpoint_indices.reshape(2, -1)
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return vertex_ids, vertex_ids[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        vertex_ids, roots = find_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"member": vertex_ids, "root": roots})
